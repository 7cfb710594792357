"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.filesystem import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folders_to_release: ContextVar[list[ManagedFolder]] = ContextVar("to_release")


def scratch_folder(spark: SparkSession) -> str:
    """Return a new folder under the cluster's checkpoint directory, removed at application exit."""
    return _create_scratch_folder(spark).path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, for DataFrames that are reused.

    The result is stored as Parquet, so later passes get column pruning, predicate pushdown and
    accurate size statistics for join planning. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark)
    _folders_to_release.get([]).append(folder)
    path = f"{folder.path}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` wrote in this block or decorated function.

    Intended for jobs that write out all their results, so nothing reads those folders afterwards.
    """
    created_folders: list[ManagedFolder] = []
    token = _folders_to_release.set(created_folders)
    try:
        yield
    finally:
        _folders_to_release.reset(token)
        for folder in created_folders:
            folder.remove()


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_checkpoint_dir(spark).rstrip('/')}/orderlens-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()
