"""Streaming ingestion of review CSV records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.frames import union_by_name
from orderlens.functions.parsing import read_whole
from orderlens.sources.csv_records import is_well_formed, parse_records
from orderlens.sources.raw import SCHEMAS
from orderlens.sources.tables import read_table, table_path
from orderlens.streaming.monitor import start_query

_RECORD_SCHEMA = SCHEMAS["review_csv_records"]
_REVIEW_SCHEMA = SCHEMAS["raw_order_reviews"]


class ReviewIngest:
    """Parses valid records into a reviews table and quarantines malformed records unchanged.

    Both tables are append-only Spark file sinks, which log committed batches and so write each
    row exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, feed_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the feed from the last checkpoint, with one query per table."""
        is_valid = is_well_formed("record_text", len(_REVIEW_SCHEMA))
        tables = {
            "reviews": parse_records(
                feed_df.filter(is_valid), "record_text", _REVIEW_SCHEMA.names
            ),
            "quarantine": feed_df.filter(~is_valid),
        }
        return [
            start_query(
                df.writeStream.format("parquet").option(
                    "path", table_path(self.folder, table)
                ),
                f"{self.folder}/{table}_checkpoint",
                interval,
            )
            for table, df in tables.items()
        ]

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return the per-file ingestion summary."""
        for query in self.start(feed_df):
            query.awaitTermination()
        return self.ledger()

    def reviews(self) -> DataFrame:
        """Return the loaded records with their record ID, source file and parsed string fields."""
        schema = StructType(
            [_RECORD_SCHEMA["record_id"], _RECORD_SCHEMA["file_name"], *_REVIEW_SCHEMA]
        )
        return read_table(self.spark, table_path(self.folder, "reviews"), schema=schema)

    def quarantine(self) -> DataFrame:
        """Return the malformed records."""
        return read_table(
            self.spark, table_path(self.folder, "quarantine"), schema=_RECORD_SCHEMA
        )

    def ledger(self) -> DataFrame:
        """Return each file's loaded, quarantined and scored counts and its first bad record ID."""
        score = read_whole("review_score").alias("score")
        loaded_df = self.reviews().select(
            "file_name", F.col("record_id").alias("loaded_id"), score
        )
        malformed_df = self.quarantine().selectExpr("file_name", "record_id AS bad_id")
        return (
            union_by_name([loaded_df, malformed_df])
            .groupBy("file_name")
            .agg(
                F.count("loaded_id").alias("loaded_records"),
                F.count("bad_id").alias("quarantined_records"),
                F.count("score").alias("scored_records"),
                F.min("bad_id").alias("first_bad_record_id"),
            )
        )
