"""Helpers for running NumPy code over a text column in slices of bounded size."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import apply_defaults

# Limits on what a task processes at once. An oversized text gets its own slice and is never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SOURCE_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for text processing without overriding existing settings.

    Limits the Arrow batch size and adds the source root to the Python workers' ``PYTHONPATH``,
    so that a checkout runs without being installed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(4 * SLICE_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _SOURCE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _SOURCE_ROOT])
    return apply_defaults(spark)


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def apply_text_udf(
    func: Callable,
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole UTF-8 encoded texts, treating null as empty.

    ``func`` receives a list of texts and one Arrow array per column in ``extra_cols``. It returns
    one value per text or, for a struct, a dictionary of such sequences.
    """

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = (
            func(
                texts[row_slice].to_pylist(), *(column[row_slice] for column in columns)
            )
            for row_slice in text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([_as_array(result) for result in results])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(utf8(text), *extra_cols)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices bounded by byte size and row count."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), slice_bytes, SLICE_ROWS)


def bounded_slices(sizes: np.ndarray, max_size: int, max_items: int) -> Iterator[slice]:
    """Yield slices within ``max_size`` and ``max_items``; an oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop_by_size = np.searchsorted(
            ends, ends[start] - sizes[start] + max_size, "right"
        )
        stop = int(np.clip(stop_by_size, start + 1, start + max_items))
        yield slice(start, stop)
        start = stop


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _as_array(result) -> pa.Array:
    if isinstance(result, Mapping):
        return pa.StructArray.from_arrays(
            [*map(_as_array, result.values())], list(result)
        )
    return result if isinstance(result, pa.Array) else pa.array(result)
