"""Tests for ingestion, the studies and the end-to-end pipeline, via the library API and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens import cli
from orderlens.jobs import studies, warehouse
from orderlens.jobs.ingest import ingest_raw
from orderlens.jobs.models import Models
from orderlens.operators.stats.logistic import FitError
from orderlens.plans.marketplace import Marketplace
from orderlens.sources.csv_records import NULL_TOKENS
from orderlens.sources.raw import EXPORT_COLUMNS, MissingColumnsError
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import EmptyTableError, Namespace
from tests.support import (
    assert_same_table,
    run_named_sql,
    order,
    run_named_sql_as_pandas,
    write_csv_exports,
    write_tables,
)

STUDY_TABLES = {
    "delivery_study": [
        "classification_report",
        "delay_score_correlation",
        "fulfillment_cliff",
        "headline",
        "model_summary",
        "model_terms",
        "numeric_profile",
        "roc_curve",
    ],
    "repurchase_study": [
        "headline",
        "ltv_sample",
        "numeric_profile",
        "state_delay_t_tests",
        "top_state_delay_ci",
    ],
    "category_study": [
        "category_repurchase_rates",
        "hook_category_screen",
        "top_repurchaser_categories",
    ],
    "seller_study": [
        "breach_concentration",
        "profit_sensitivity",
        "review_queue",
        "segment_summary",
        "seller_segments",
        "seller_stats",
    ],
}


@pytest.fixture(scope="module")
def exports(typical_market, tmp_path_factory) -> str:
    return write_csv_exports(typical_market, tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def as_loaded(typical_market, tmp_path_factory) -> str:
    """Write the expected raw tables, with empty strings and null tokens converted to nulls."""

    def normalize_nulls(name: str):
        for row in pq.read_table(f"{typical_market}/{name}.parquet").to_pylist():
            yield {c: v for c, v in row.items() if v not in ("", *NULL_TOKENS)}

    tables = {name: normalize_nulls(name) for name in EXPORT_COLUMNS}
    return write_tables(tmp_path_factory.mktemp("loaded"), **tables)


@pytest.fixture(scope="module")
def finished(spark, exports, tmp_path_factory) -> str:
    """Build a warehouse by interrupting the first run before the studies, then rerunning it."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))

    def interrupt_run(*_):
        assert Namespace.named(spark, warehouse_dir, "quality").tables() == ["dq_gate"]
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "run_studies", interrupt_run)
        warehouse.run_warehouse(spark, exports, warehouse_dir)
    assert cli.main(["run", "--exports", exports, "--warehouse", warehouse_dir]) == 0
    return warehouse_dir


@pytest.mark.parametrize("table", EXPORT_COLUMNS)
def test_raw_tables_match_exports(spark, finished, as_loaded, table):
    actual = Namespace.named(spark, finished, "raw").read(table)
    assert_same_table(actual, pq.read_table(f"{as_loaded}/{table}.parquet"))


@pytest.mark.parametrize("model", Models._fields)
def test_stored_models_match_sql(spark, finished, as_loaded, model):
    actual = Namespace.named(spark, finished, "analytics").read(model)
    assert_same_table(actual, run_named_sql(model, as_loaded))


def test_orders_obt_is_partitioned_by_month(finished):
    assert (
        len([*Path(finished, "analytics/orders_obt.parquet").glob("purchase_month=*")])
        >= 24
    )


def test_studies_write_expected_tables(spark, finished):
    assert {
        s: Namespace.named(spark, finished, s).tables() for s in STUDY_TABLES
    } == STUDY_TABLES


def test_headline_metrics_match_sql(spark, finished, as_loaded):
    def run_reference_sql(name: str):
        return run_named_sql_as_pandas(name, as_loaded)

    (actual,) = Namespace.named(spark, finished, "summary").read("headline").collect()
    raw_count = sum(
        pq.read_table(f"{as_loaded}/{t}.parquet").num_rows for t in EXPORT_COLUMNS
    )
    statuses = list(run_reference_sql("dq_gate").status)
    obt = run_reference_sql("orders_obt")
    assert actual[:3] == (raw_count, len(obt), obt.gmv.sum())
    assert actual[3:6] == (
        statuses.count("fail"),
        statuses.count("warn"),
        "fail" not in statuses,
    )
    assert actual.spearman == pytest.approx(
        run_reference_sql("delay_score_correlation").spearman[0]
    )
    assert actual.repurchase_rate == pytest.approx(
        run_reference_sql("repurchase_rate").repurchase_rate[0]
    )
    top_hook = run_reference_sql("hook_category_screen").query("screen_rank == 1")
    assert actual.top_hook_category == top_hook.category.item()
    sellers = run_reference_sql("breach_concentration").iloc[0]
    assert actual[-3:] == (
        sellers.active_sellers,
        sellers.bad_sellers,
        sellers.exposure,
    )


def test_gate_command_returns_exit_code_1_on_failed_checks(finished, capsys):
    assert cli.main(["gate", "--warehouse", finished]) == 1
    assert "invalid_review_score_domain" in capsys.readouterr().out


def test_query_command_runs_on_ingested_raw_layer(spark, finished, as_loaded, tmp_path):
    output = str(tmp_path / "cliff")
    cli.main(
        ["query", "fulfillment_cliff", "--data", f"{finished}/raw", "--output", output]
    )
    assert_same_table(
        spark.read.parquet(output), run_named_sql("fulfillment_cliff", as_loaded)
    )


def test_query_command_reports_missing_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_orders=[order("o")])
    file = tmp_path / "raw_orders.parquet"
    pq.write_table(pq.read_table(file).rename_columns({"order_status": "status"}), file)
    with pytest.raises(ValueError, match="raw_orders.order_status"):
        cli.main(["query", "fulfillment_cliff", "--data", data_dir])
    with pytest.raises(MissingColumnsError, match="raw_orders.order_status"):
        Marketplace(spark, data_dir).orders_with("reviews")


def test_ingest_with_missing_columns_preserves_previous_load(spark, tmp_path):
    # Synthetic exports.
    base_dir = str(tmp_path)
    files = {"raw_sellers": "sellers.csv", "raw_products": "products.csv"}
    (tmp_path / "sellers.csv").write_text("seller_state,seller_id\nAA,1\n")
    (tmp_path / "products.csv").write_text("product_id,product_category_name\n1,\n")
    ingest_raw(spark, base_dir, base_dir, files=files)

    (tmp_path / "sellers.csv").write_text("seller_id,Seller_State\n2,BB\n")
    (tmp_path / "products.csv").write_text("product_id\n2\n")
    with pytest.raises(
        MissingColumnsError, match="sellers.seller_state, raw_products.product_cat"
    ):
        ingest_raw(spark, base_dir, base_dir, files=files)
    assert Marketplace(spark, f"{base_dir}/raw").raw.sellers.collect() == [
        ("1", None, None, "AA")
    ]


def test_list_command_prints_available_queries(capsys):
    assert cli.main(["list"]) == 0
    assert "seller_review_queue" in capsys.readouterr().out


def test_all_missing_exports_are_reported_and_nothing_is_written(
    spark, exports, tmp_path
):
    files = {
        "raw_orders": "raw_orders.csv",
        "raw_sellers": "gone.csv",
        "raw_products": "lost.csv",
    }
    with pytest.raises(FileNotFoundError, match="gone.csv.*lost.csv"):
        warehouse.run_warehouse(spark, exports, str(tmp_path), files)
    with pytest.raises(ValueError, match="plain identifier"):
        ingest_raw(spark, exports, str(tmp_path), namespace="raw; drop")
    assert not list(tmp_path.iterdir())


def test_ingest_fails_on_malformed_csv(spark, tmp_path):
    # Synthetic export whose record has one more field than the header.
    Path(tmp_path, "t.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="Malformed CSV record"):
        ingest_raw(spark, str(tmp_path), str(tmp_path), files={"t": "t.csv"})
    assert Namespace.named(spark, str(tmp_path), "raw").tables() == []


def test_studies_reject_empty_models(spark, empty_market, tmp_path):
    market = Marketplace(spark, empty_market)
    with pytest.raises(EmptyTableError):
        studies.delivery_study(market.orders_obt, str(tmp_path))
    with pytest.raises(EmptyTableError):
        studies.repurchase_study(market.user_metrics, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_delivery_study_propagates_fit_error(spark, tmp_path):
    reviews = [{"order_id": "o", "review_score": "5"}]
    data_dir = write_tables(
        tmp_path, raw_orders=[order("o")], raw_order_reviews=reviews
    )
    obt = materialize(Marketplace(spark, data_dir).orders_obt)
    with pytest.raises(FitError):
        studies.delivery_study(obt, str(tmp_path / "study"))
    assert "headline" not in Namespace(spark, str(tmp_path / "study")).tables()


# Deliberately corrupted synthetic exports.
@pytest.mark.parametrize(
    "damaged", ["id,city\n2,x,y\n", 'id,city\n2,"x\n', "city,id\nx,2\n"]
)
def test_ingest_with_corrupt_export_preserves_previous_load(spark, tmp_path, damaged):
    base_dir = str(tmp_path)
    files = {"cities": "cities", "states": "states.csv"}
    (tmp_path / "cities").mkdir()
    (tmp_path / "cities/first.csv").write_text("id,city\n1,Avon\n")
    (tmp_path / "states.csv").write_text("state\nAA\n")
    ingest_raw(spark, base_dir, base_dir, files=files)

    (tmp_path / "cities/second.csv").write_text(damaged)
    (tmp_path / "states.csv").write_text("state\nBB\n")
    with pytest.raises(Exception, match="Malformed CSV|never closed|header"):
        ingest_raw(spark, base_dir, base_dir, files=files)
    raw = Namespace.named(spark, base_dir, "raw")
    assert raw.read("cities").collect() == [("1", "Avon")]
    assert raw.read("states").collect() == [("AA",)]
