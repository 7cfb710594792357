"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import csv
import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.plans.catalog import QUERIES
from orderlens.plans.sql import build_statement
from orderlens.sources.raw import EXPORT_COLUMNS, SCHEMAS
from orderlens.sources.scratch import materialize

START = datetime(2023, 1, 2, 12)


def format_timestamp(days: float = 0, seconds: int = 0) -> str:
    """Return a raw timestamp string at the given offset from ``START`` (a Monday at noon)."""
    return str(START + timedelta(days, seconds))


def order(order_id: str, day: float = 0, **overrides) -> dict:
    """Build a raw on-time order purchased on ``day``; ``customer_id`` defaults to ``order_id``."""
    return {
        "order_id": order_id,
        "customer_id": order_id,
        "order_status": "delivered",
        "order_purchase_timestamp": format_timestamp(day),
        "order_approved_at": format_timestamp(day + 0.25),
        "order_delivered_carrier_date": format_timestamp(day + 2),
        "order_delivered_customer_date": format_timestamp(day + 8),
        "order_estimated_delivery_date": format_timestamp(day + 10),
        **overrides,
    }


def update(update_id: int, hour: int, record: dict) -> dict:
    """Build a change feed record."""
    return {
        "update_id": update_id,
        "changed_at": START + timedelta(hours=hour),
        **record,
    }


def customer(customer_id: str, user_id: str | None, state: str | None = "AA") -> dict:
    """Build a raw customer record."""
    return {
        "customer_id": customer_id,
        "customer_unique_id": user_id,
        "customer_state": state,
    }


def payment(
    order_id: str, value: str | None, payment_type: str | None = "credit_card"
) -> dict:
    """Build a raw payment record."""
    return {"order_id": order_id, "payment_type": payment_type, "payment_value": value}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw marketplace tables as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, ())), output_dir / f"{name}.parquet"
        )
    assert not tables
    return str(output_dir)


@contextmanager
def running_ahead(
    spark: SparkSession, data_dir: str, names: Sequence[str], ahead: int = 5
):
    """Yield a function that returns a query's materialized result and prefetches the next few.

    A query on small tables leaves most cores idle, so running several at once cuts total runtime.
    """
    futures = {}

    def get_result(name: str) -> DataFrame:
        for query_name in names[names.index(name) :][:ahead]:
            if query_name not in futures:
                futures[query_name] = pool.submit(run_query, query_name)
        return futures[name].result()

    def run_query(name: str) -> DataFrame:
        return materialize(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(ahead) as pool:
        yield get_result


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(build_statement(name), data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_named_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_named_sql`` as a pandas DataFrame."""
    return run_named_sql(name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict from a unique key to one column value, or a tuple of several."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.columns == expected.column_names
    actual_data = actual.toArrow()
    sort_keys = [(name, "ascending") for name in actual.columns]
    arrow_can_sort = not any(map(pa.types.is_nested, actual_data.schema.types))
    if (
        arrow_can_sort
        and actual_data.sort_by(sort_keys).columns
        == expected.sort_by(sort_keys).columns
    ):
        return
    actual_rows = _sorted_rows(actual_data)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for actual_data, expected_data in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_data, expected_data)
        ), f"\n{actual_data}\ninstead of\n{expected_data}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def floats_last_sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=floats_last_sort_key
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted


def write_csv_exports(data_dir: str, output_dir: Path) -> str:
    """Write the eight marketplace exports as CSV using the standard library's ``csv`` module."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in EXPORT_COLUMNS.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())
    return str(output_dir)
