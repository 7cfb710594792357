"""Ingest the CSV exports into the raw layer."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import apply_defaults, run_concurrently
from orderlens.sources import filesystem
from orderlens.sources.csv_exports import read_header, read_raw_csv
from orderlens.sources.raw import EXPORT_COLUMNS, require_columns
from orderlens.sources.scratch import releasing_scratch
from orderlens.sources.tables import Namespace

RAW_NAMESPACE = "raw"

EXPORT_FILES = {table: f"{table}.csv" for table in EXPORT_COLUMNS}


@releasing_scratch()
def ingest_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    namespace: str = RAW_NAMESPACE,
    files: Mapping[str, str] = EXPORT_FILES,
) -> dict[str, DataFrame]:
    """Overwrite one all-string raw table per export, and return the stored tables by name.

    ``files`` maps each table to its file or directory in ``data_dir``. A partial raw layer would
    silently produce incorrect models, so nothing is written if an export is missing or lacks a
    required column. Tables from a previous load are replaced all together or not at all.
    """
    raw = Namespace.named(apply_defaults(spark), warehouse, namespace)
    paths = {table: f"{data_dir}/{file}" for table, file in files.items()}
    missing_paths = [
        path for path in paths.values() if not filesystem.exists(spark, path)
    ]
    if missing_paths:
        raise FileNotFoundError(f"Missing exports: {', '.join(missing_paths)}")

    def read_all(reader: Callable) -> dict:
        return dict(
            zip(
                paths,
                run_concurrently(spark, *(partial(reader, table) for table in paths)),
            )
        )

    headers = read_all(lambda table: read_header(spark, paths[table]))
    require_columns(headers)
    exports = read_all(
        lambda table: read_raw_csv(spark, paths[table], header=headers[table])
    )
    return raw.replace_all(exports)
