"""The raw layer: marketplace exports as tables, with every exported column stored as a string."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens.session import apply_defaults
from orderlens.sources import filesystem
from orderlens.sources.tables import IncompleteTableError, read_table, table_path

# The eight exports that make up a complete raw layer, with their columns.
EXPORT_COLUMNS = {
    "raw_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_photos_qty",
        "product_weight_g",
    ),
    "raw_sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}


def _text_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# Schemas of the exports and the feeds (order updates, order closures and unparsed review records).
SCHEMAS = {
    **{
        table: StructType(_text_fields(*columns))
        for table, columns in EXPORT_COLUMNS.items()
    },
    "order_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            *_text_fields(*EXPORT_COLUMNS["raw_orders"]),
        ]
    ),
    "order_closures": StructType(
        [StructField("closure_id", LongType()), *_text_fields("order_id", "closed_at")]
    ),
    "review_csv_records": StructType(
        [
            StructField("record_id", LongType()),
            *_text_fields("file_name", "record_text"),
        ]
    ),
}

# Exported columns that no model or analysis requires. If missing, they are read as null.
OPTIONAL_COLUMNS = frozenset(
    {
        "customer_zip_code_prefix",
        "customer_city",
        "seller_zip_code_prefix",
        "seller_city",
        "payment_sequential",
        "payment_installments",
        "product_photos_qty",
        "product_weight_g",
        "review_id",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    }
)


class MissingColumnsError(ValueError):
    """Raw tables or exports lack required columns; ``missing`` holds a sorted list per table."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        names = (
            f"{table}.{name}" for table, columns in missing.items() for name in columns
        )
        super().__init__(f"Missing columns: {', '.join(names)}")
        self.missing = missing


def require_columns(columns_by_table: Mapping[str, Sequence[str]]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that the given tables lack."""
    missing = {
        table: sorted(set(SCHEMAS[table].names) - OPTIONAL_COLUMNS - set(columns))
        for table, columns in columns_by_table.items()
        if table in SCHEMAS
    }
    if any(missing.values()):
        raise MissingColumnsError(
            {table: names for table, names in missing.items() if names}
        )


def open_raw_table(
    spark: SparkSession, folder: str, name: str, is_feed: bool = False
) -> DataFrame:
    """Read a raw table, failing on missing required columns instead of reading them as null.

    Only feeds are allowed to have no data files.
    """
    path = table_path(folder, name)
    df = read_table(spark, path, schema=SCHEMAS[name])
    if (stored_columns := filesystem.read_parquet_columns(df)) is not None:
        require_columns({name: stored_columns})
    elif name in EXPORT_COLUMNS and not is_feed:
        raise IncompleteTableError(f"{path} holds no Parquet file")
    return df


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table ``{name}``.")


class RawTables:
    """Provides the raw tables by name, loading each lazily on first access.

    ``loader`` maps a table name to a DataFrame: ``RawTables(spark.table)`` reads from a catalog.
    """

    orders = _table("raw_orders")
    customers = _table("raw_customers")
    items = _table("raw_order_items")
    payments = _table("raw_order_payments")
    reviews = _table("raw_order_reviews")
    products = _table("raw_products")
    sellers = _table("raw_sellers")
    translation = _table("category_translation")
    updates = _table("order_updates")
    closures = _table("order_closures")
    review_records = _table("review_csv_records")

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Return the raw tables stored in ``folder`` as ``<name>.parquet``."""
        apply_defaults(spark)
        return cls(partial(open_raw_table, spark, folder))

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)
