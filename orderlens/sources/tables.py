"""Parquet tables and the namespaces that hold them.

Spark deletes a table's data before overwriting it, so replacement data is first staged in full
next to the table, under ``_writes``. Readers see the old data until staging completes and the new
data afterwards, using the staged copy while the table itself is being rewritten. The same folder
holds write start markers, so that a table whose first write never completed is rejected.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename, dirname

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.session import run_concurrently
from orderlens.sources import filesystem
from orderlens.sources.scratch import materialize, releasing_scratch

TABLE_SUFFIX = ".parquet"

_WRITE_MODES = ("append", "fail", "replace")
_WRITES = "_writes"
_READY = "_READY"
_COPIED = "_COPIED"

# Parquet uses statistics to skip whole pages, so smaller pages let lookups read less data.
_CLUSTERED_PAGE_ROWS = 1000

_PLAIN_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class TableExistsError(FileExistsError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class EmptyTableError(ValueError):
    """Raised when a table that must contain rows is empty."""


class IncompleteTableError(OSError):
    """Raised when a table's write has started but not completed."""


def table_path(folder: str, table: str) -> str:
    """Return a table's path within ``folder``: either a single Parquet file or a folder of them."""
    return f"{folder}/{table}{TABLE_SUFFIX}"


def write_table(rows: DataFrame, target: str, if_exists: str = "replace") -> DataFrame:
    """Write ``rows`` to ``target`` and return the stored table.

    ``if_exists`` is ``replace``, ``append`` or ``fail``. Appended rows must match the table's
    column names and types. A rejected write leaves the table unchanged.
    """
    spark = rows.sparkSession
    target = target.rstrip("/")
    if if_exists not in _WRITE_MODES:
        raise ValueError(
            f"if_exists must be one of {list(_WRITE_MODES)}, not {if_exists!r}"
        )
    if if_exists == "replace" or not filesystem.exists(spark, target):
        _replace(spark, _parent_folder(target), {basename(target): rows}, _overwrite)
    elif if_exists == "fail":
        raise TableExistsError(target)
    else:
        _recover_replacements(spark, _parent_folder(target), [basename(target)])
        _validate_append_schema(rows, target)
        filesystem.table_writer(rows).parquet(target, "append")
    return spark.read.schema(rows.schema).parquet(target)


@releasing_scratch()
def write_clustered(
    rows: DataFrame,
    target: str,
    partition_by: str | None,
    sort_by: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    compute_once: bool = False,
) -> DataFrame:
    """Write ``rows`` as sorted files partitioned by ``partition_by``, and return the stored table.

    Within a partition each file covers a disjoint range of ``sort_by``, so lookups can skip files
    using Parquet statistics. Range partitioning also spreads a very large partition over many
    tasks. End ``sort_by`` with a unique column to spread skewed sort keys as well.

    ``derived`` maps columns to expressions over the other columns; they are dropped before the
    shuffle and recomputed after it. To sample range boundaries, Spark runs the last stage of
    ``rows`` twice, unless ``compute_once`` is set to materialize them in scratch storage first.
    """
    partition_cols = [partition_by] if partition_by else []
    # Data that replaces an existing table is already materialized by staging.
    should_materialize = compute_once and not filesystem.exists(
        rows.sparkSession, target
    )

    def overwrite(rows: DataFrame, path: str) -> None:
        # Save the schema: partition folder names record neither the column's type nor its position.
        _write_start_marker(
            rows.sparkSession,
            path,
            rows.schema.toNullable().toDDL() if partition_cols else "",
        )
        cluster_cols = [*partition_cols, *sort_by]
        base_df = rows.drop(*(derived or ()))
        if should_materialize:
            base_df = materialize(
                base_df, **filesystem.parquet_compression_options(rows.sparkSession)
            )
        sorted_df = base_df.repartitionByRange(*cluster_cols).sortWithinPartitions(
            *cluster_cols
        )
        if derived:
            sorted_df = sorted_df.withColumns(dict(derived)).select(*rows.columns)
        (
            filesystem.table_writer(sorted_df)
            .option("partitionOverwriteMode", "static")
            .option("parquet.page.row.count.limit", _CLUSTERED_PAGE_ROWS)
            .parquet(path, "overwrite", partition_cols)
        )

    _replace(
        rows.sparkSession, _parent_folder(target), {basename(target): rows}, overwrite
    )
    return read_table(rows.sparkSession, target, schema=rows.schema)


def read_table(
    spark: SparkSession,
    target: str,
    columns: Sequence[str] | None = None,
    require_rows: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table, optionally selecting ``columns``. Pass ``schema`` to skip schema inference.

    Raises ``IncompleteTableError`` instead of returning a partially written table.
    """
    path = target = target.rstrip("/")
    if filesystem.exists(spark, f"{_parent_folder(target)}/{_WRITES}"):
        staged_paths = (
            f"{load_path}/{basename(target)}"
            for load_path in _list_pending_loads(spark, _parent_folder(target))
        )
        path = next(
            (
                candidate
                for candidate in staged_paths
                if filesystem.exists(spark, candidate)
            ),
            target,
        )
        start_marker = filesystem.read_text(spark, _start_marker_path(path))
        if start_marker is not None and not filesystem.exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise IncompleteTableError(f"The write of {target} did not finish")
        if start_marker and schema is None:
            schema = StructType.fromDDL(start_marker)
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    elif schema is not None and df.columns != schema.names:
        df = df.select(*schema.names)
    if require_rows:
        require_non_empty(df, target)
    return df


def require_non_empty(rows: DataFrame, description: str) -> None:
    """Raise ``EmptyTableError`` unless there is at least one row."""
    if rows.isEmpty():
        raise EmptyTableError(f"{description} has no rows")


@dataclass(frozen=True)
class Namespace:
    """A folder of tables, created when the first table is written."""

    spark: SparkSession
    folder: str

    @classmethod
    def named(cls, spark: SparkSession, warehouse: str, name: str) -> "Namespace":
        """The namespace ``name``, a plain identifier, of the warehouse in the given folder."""
        return cls(spark, f"{warehouse}/{_validate_identifier(name)}")

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return table_path(self.folder, _validate_identifier(table))

    def write(
        self, table: str, rows: DataFrame, if_exists: str = "replace"
    ) -> DataFrame:
        """Write one table without affecting the others, and return the stored table."""
        filesystem.make_folder(self.spark, self.folder)
        return write_table(rows, self.path(table), if_exists)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace several tables and return the stored tables."""
        tables_by_filename = {
            basename(self.path(table)): df for table, df in tables.items()
        }
        _replace(self.spark, self.folder, tables_by_filename, _overwrite)
        with_schema = self.spark.read.schema
        return {
            name: with_schema(df.schema).parquet(self.path(name))
            for name, df in tables.items()
        }

    def read(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        require_rows: bool = False,
    ) -> DataFrame:
        """Read one table; see ``read_table``."""
        return read_table(self.spark, self.path(table), columns, require_rows)

    def tables(self) -> list[str]:
        """Return the sorted names of all fully written tables."""
        folders = filesystem.list_completed_writes(self.spark, self.folder)
        return sorted(
            f.removesuffix(TABLE_SUFFIX) for f in folders if f.endswith(TABLE_SUFFIX)
        )

    def publish(self, database: str) -> None:
        """Register every table as the SQL view ``database.table``."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(database)}"
        )
        for table in self.tables():
            location = self.path(table).replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM parquet.`{location}`"
            )


def _replace(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    overwrite: Callable[[DataFrame, str], None],
) -> None:
    def write_all(
        dfs: Mapping[str, DataFrame], parent: str, write_fn: Callable
    ) -> None:
        run_concurrently(
            spark, *(partial(write_fn, dfs[name], f"{parent}/{name}") for name in dfs)
        )

    _recover_replacements(spark, folder, list(tables))
    if not any(filesystem.exists(spark, f"{folder}/{name}") for name in tables):
        return write_all(tables, folder, overwrite)
    staging_folder = filesystem.ManagedFolder(
        spark, f"{folder}/{_WRITES}/load-{uuid.uuid4().hex}"
    )
    try:
        write_all(tables, staging_folder.path, _overwrite)
    except BaseException:
        staging_folder.remove()
        raise
    filesystem.make_folder(spark, f"{staging_folder.path}/{_READY}")
    staged_tables = {
        name: read_table(spark, f"{staging_folder.path}/{name}") for name in tables
    }
    write_all(staged_tables, folder, overwrite)
    filesystem.make_folder(spark, f"{staging_folder.path}/{_COPIED}")
    staging_folder.remove()


def _recover_replacements(
    spark: SparkSession, folder: str, wanted: Sequence[str]
) -> None:
    """Complete any interrupted but fully staged replacement that includes a table in ``wanted``.

    Replacements of other tables are skipped, since they may still be in progress.
    """
    for load_path in _list_pending_loads(spark, folder):
        if set(
            staged_names := filesystem.list_completed_writes(spark, load_path)
        ) & set(wanted):
            for name in staged_names:
                _overwrite(read_table(spark, f"{load_path}/{name}"), f"{folder}/{name}")
            filesystem.make_folder(spark, f"{load_path}/{_COPIED}")


def _list_pending_loads(spark: SparkSession, folder: str) -> list[str]:
    load_paths = map(
        dirname, filesystem.glob_paths(spark, f"{folder}/{_WRITES}/load-*/{_READY}")
    )
    return [
        path for path in load_paths if not filesystem.exists(spark, f"{path}/{_COPIED}")
    ]


def _overwrite(rows: DataFrame, path: str) -> None:
    _write_start_marker(rows.sparkSession, path, "")
    filesystem.table_writer(rows).parquet(path, "overwrite")


def _write_start_marker(spark: SparkSession, path: str, schema: str) -> None:
    filesystem.write_text(spark, _start_marker_path(path), schema)


def _start_marker_path(path: str) -> str:
    return f"{_parent_folder(path)}/{_WRITES}/{basename(path)}.begun"


def _parent_folder(path: str) -> str:
    return dirname(path) or "."


def _validate_append_schema(rows: DataFrame, target: str) -> None:
    """Raise ``ValueError`` if the schema of ``rows`` does not match the existing table.

    Spark appends files of any schema, and a later scan reads mismatched columns as null.
    """
    if not filesystem.exists(rows.sparkSession, target):
        return
    try:
        existing_df = read_table(rows.sparkSession, target)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if sorted(existing_df.dtypes) != sorted(rows.dtypes):
        raise ValueError(
            f"{target} has the columns {existing_df.dtypes}, not {rows.dtypes}"
        )


def _validate_identifier(name: str) -> str:
    if not _PLAIN_IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name
