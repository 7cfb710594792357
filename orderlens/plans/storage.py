"""Query plans for parsing, writing and scanning tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import create_local_dataframe
from orderlens.functions.measures import TOTAL_TYPE, money_total
from orderlens.functions.parsing import read_money
from orderlens.jobs.ingest import RAW_NAMESPACE
from orderlens.jobs.models import analytics_namespace
from orderlens.jobs.quality import QUALITY_NAMESPACE
from orderlens.plans.marketplace import Marketplace
from orderlens.sources import csv_records, tables
from orderlens.sources.raw import EXPORT_COLUMNS, RawTables
from orderlens.sources.scratch import scratch_folder
from orderlens.sources.tables import Namespace

logger = logging.getLogger(__name__)


def read_raw_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse review CSV records into string columns, rejecting any file with a malformed record.

    Rejected files are logged and listed in the ``rejected_files`` table under ``target``.
    """
    records = RawTables.in_folder(spark, data_dir).review_records
    fields = EXPORT_COLUMNS["raw_order_reviews"]
    quality = Namespace.named(spark, target or scratch_folder(spark), QUALITY_NAMESPACE)
    rejected = quality.write(
        "rejected_files", csv_records.rejected_files(records, len(fields))
    )
    for row in rejected.toLocalIterator():
        logger.warning("Rejected %s: %d malformed records, the first with id %d", *row)
    accepted = records.join(rejected, "file_name", "left_anti").select(records.columns)
    return csv_records.parse_records(accepted, "record_text", fields)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the shipping deadlines from the raw order items, failing if the table is empty."""
    columns = ["order_id", "order_item_id", "seller_id", "shipping_limit_date"]
    path = tables.table_path(data_dir, "raw_order_items")
    return tables.read_table(spark, path, columns, require_rows=True)


def write_table_modes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Smoke-test the write modes on a new storage location using a copy of the payments.

    Returns table metrics after each of the four steps: create, append, fail-if-exists and replace.
    """
    payments = RawTables.in_folder(spark, data_dir).payments
    raw = Namespace.named(spark, target or scratch_folder(spark), RAW_NAMESPACE)
    table = "raw_order_payments_trial"
    metrics = [
        F.count("*"),
        F.count_distinct("order_id"),
        money_total(read_money("payment_value")),
    ]
    results = []
    for step_no, mode in enumerate(("fail", "append", "fail", "replace"), start=1):
        try:
            table_df, written = raw.write(table, payments, mode), True
        except tables.TableExistsError:
            table_df, written = raw.read(table), False
        results.append((step_no, mode, written, *table_df.agg(*metrics).first()))
    return create_local_dataframe(
        spark,
        results,
        "step_no int, write_mode string, written boolean, "
        f"row_count bigint, distinct_orders bigint, total_value {TOTAL_TYPE}",
    )


def write_clustered(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the orders OBT clustered by month, user and time; aggregate by month and delay class."""
    path = analytics_namespace(spark, target or scratch_folder(spark)).path(
        "orders_obt_clustered"
    )
    obt = Marketplace(spark, data_dir).orders_obt
    tables.write_clustered(
        obt, path, "purchase_month", ["user_id", "purchase_ts", "order_id"]
    )
    columns = ["purchase_month", "delivery_status", "user_id", "gmv", "purchase_ts"]
    clustered_df = tables.read_table(spark, path, columns, schema=obt.schema)
    return clustered_df.groupBy("purchase_month", "delivery_status").agg(
        F.count("*").alias("orders"),
        F.count_distinct("user_id").alias("users"),
        money_total("gmv").alias("gmv"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.max("purchase_ts").alias("last_purchase_ts"),
    )
