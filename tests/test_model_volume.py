"""Limits on shuffle volume and output size when building, ranking and validating the models."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens.frames import create_local_dataframe
from orderlens.jobs.models import (
    LAYOUTS,
    Models,
    _ClusteredNamespace,
    build_order_model,
)
from orderlens.jobs.quality import summarize_models
from orderlens.operators.quality.model_reports import dq_first_order_definition
from orderlens.operators.ranking import with_ntiles
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import write_clustered, write_table
from tests.support import assert_same_table
from tests.test_batch_reads import rows_read_by_stage, rows_shuffled_by_stage

NUM_ROWS = 10_000


def bytes_shuffled_by_stage(spark, log_dir: Path):
    return rows_read_by_stage(
        spark, log_dir, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_order_model_is_joined_once_and_clustered_without_duration_columns(
    spark, awkward_market, tmp_path
):
    obt_df = build_order_model(RawTables.in_folder(spark, awkward_market))
    analytics = _ClusteredNamespace(spark, str(tmp_path / "analytics"))
    shuffle_read_metric = "Shuffle Read Metrics", "Total Records Read"
    with bytes_shuffled_by_stage(spark, tmp_path / "wide") as baseline_bytes:
        write_clustered(obt_df, str(tmp_path / "plain"), *LAYOUTS["orders_obt"])
    with (
        bytes_shuffled_by_stage(spark, tmp_path / "narrow") as optimized_bytes,
        rows_shuffled_by_stage(spark, tmp_path / "written") as rows_written,
        rows_read_by_stage(
            spark, tmp_path / "fetched", *shuffle_read_metric
        ) as rows_read,
    ):
        stored_df = analytics.write("orders_obt", obt_df)
    assert (
        rows_read.total() == rows_written.total()
        and optimized_bytes.total() < baseline_bytes.total()
    )
    assert_same_table(stored_df, obt_df)
    assert_same_table(analytics.write("orders_obt", obt_df), obt_df)
    for file in Path(analytics.path("orders_obt")).glob("*/*.parquet"):
        user_ids = (
            pq.read_table(file, partitioning=None)["user_id"].drop_null().to_pylist()
        )
        assert user_ids == sorted(user_ids)


def test_model_summary_counts_distinct_keys_exactly_without_shuffling_them(
    spark, tmp_path
):
    edge_cases = [
        (None, None),
        (None, None),
        ("a", None),
        (None, "a"),
        ("a", "a"),
        ("a", "a"),
        ("", ""),
    ]
    ids_df = spark.range(NUM_ROWS).selectExpr("sha2(string(id), 256)", "'x'")
    keys_df = materialize(
        create_local_dataframe(
            spark, edge_cases, "user_id string, category string"
        ).union(ids_df)
    )
    model_df = keys_df.selectExpr(
        "*",
        "user_id AS order_id",
        "category AS order_item_id",
        "1 gmv",
        "1 price",
        "1 monetary",
    )
    models = Models(*[model_df] * 5, user_rfm=materialize(model_df.limit(0)))
    with bytes_shuffled_by_stage(spark, tmp_path / "log") as bytes_shuffled:
        summary_rows = summarize_models(models).collect()
    assert [row.distinct_keys for row in summary_rows] == [
        *(NUM_ROWS + n for n in (3, 5, 3, 5, 3)),
        0,
    ]
    assert max(bytes_shuffled.values()) < 20 * NUM_ROWS


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_suspect_first_orders_are_joined_on_order_id(spark, tmp_path):
    def build_orders(*extra_rows: tuple):
        valid_df = spark.range(NUM_ROWS).selectExpr(
            "concat('u', id)", "concat('o', id)", "id"
        )
        schema = "user_id string, order_id string, purchase_ts bigint"
        return materialize(
            create_local_dataframe(spark, extra_rows, schema).union(valid_df)
        )

    obt_df = build_orders(
        ("second buyer", "o1", 1), (None, "anonymous", 5), ("late", "undated", None)
    )
    first_order_df = build_orders(
        (None, "anonymous", 5),
        ("late", "undated", None),
        ("lost", "gone", 1),
        ("blank", None, 1),
        ("borrower", "o2", 2),
        ("u3", "o3", 4),
    ).toDF("user_id", "first_order_id", "first_purchase_ts")
    with rows_shuffled_by_stage(spark, tmp_path / "log") as rows_shuffled:
        (report_row,) = dq_first_order_definition(first_order_df, obt_df).collect()
    assert report_row.asDict() == {
        "first_order_missing_in_obt": 2,
        "first_order_fk_mismatch": 3,
        "first_order_not_min_purchase_ts": 1,
        "first_order_tie_break_mismatch": 0,
    }
    assert rows_shuffled.total() < 3.1 * NUM_ROWS


def test_ntiles_shuffle_values_shared_across_measures_once(spark, tmp_path):
    num_partitions, num_values = 10, 1000
    measures = (f"id % {num_values} AS {name}" for name in "abc")
    df = spark.range(
        num_partitions * num_values, numPartitions=num_partitions
    ).selectExpr("id", *measures)
    with rows_shuffled_by_stage(spark, tmp_path / "log") as rows_shuffled:
        scored_df = with_ntiles(df, {"x": "a", "y": "b", "z": "c"}, "id")
    assert max(rows_shuffled.values()) <= num_partitions * num_values
    assert (
        scored_df.filter(f"x = y AND y = z AND z = a * 5 div {num_values} + 1").count()
        == df.count()
    )


def test_writes_compress_ids_by_default_and_respect_session_codec(
    spark, configure, tmp_path
):
    def list_parquet_files(table: str) -> list[Path]:
        return list((tmp_path / table).glob("*.parquet"))

    ids_df = spark.range(NUM_ROWS).selectExpr("md5(string(id)) AS id")
    write_table(ids_df, str(tmp_path / "plain"))
    write_clustered(ids_df, str(tmp_path / "clustered"), None, ["id"])
    for table in ("plain", "clustered"):
        assert (
            0
            < sum(file.stat().st_size for file in list_parquet_files(table))
            < 0.7 * 32 * NUM_ROWS
        )

    configure({"spark.sql.parquet.compression.codec": "gzip"})
    write_table(ids_df, str(tmp_path / "chosen"))
    assert (
        pq.read_metadata(list_parquet_files("chosen")[0])
        .row_group(0)
        .column(0)
        .compression
        == "GZIP"
    )
