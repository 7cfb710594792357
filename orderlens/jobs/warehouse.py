"""End-to-end warehouse pipeline, from CSV exports to headline metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.frames import combine_summaries, create_local_dataframe, union_by_name
from orderlens.functions.measures import money_total
from orderlens.jobs import studies
from orderlens.jobs.ingest import EXPORT_FILES, ingest_raw
from orderlens.jobs.models import Models, analytics_namespace, materialize_models
from orderlens.jobs.quality import QUALITY_NAMESPACE, QualityGateResult, run_gate
from orderlens.operators.sellers import breach_concentration
from orderlens.session import run_concurrently
from orderlens.sources.raw import RawTables
from orderlens.sources.tables import Namespace


def run_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    files: Mapping[str, str] = EXPORT_FILES,
) -> DataFrame:
    """Run ingestion, modeling, quality checks and studies, each on persisted upstream output.

    Returns the persisted row of headline metrics. A failed quality gate doesn't stop the run; it
    sets ``trusted`` to false.
    """
    loaded = ingest_raw(spark, data_dir, warehouse, files=files)
    raw = RawTables(loaded.__getitem__)
    models = materialize_models(raw, analytics_namespace(spark, warehouse))
    gate_result = check_models(spark, raw, models, warehouse)
    delivery, repurchase, categories, sellers = run_studies(
        spark, raw, models, warehouse
    )
    headline = combine_summaries(
        union_by_name(table.select() for table in loaded.values()).selectExpr(
            "count(*) AS raw_rows"
        ),
        models.orders_obt.agg(
            F.count("*").alias("orders"), money_total("gmv").alias("gmv")
        ),
        create_local_dataframe(
            spark,
            [
                (
                    len(gate_result.failures),
                    len(gate_result.warnings),
                    gate_result.passed,
                )
            ],
            "gate_failures bigint, gate_warnings bigint, trusted boolean",
        ),
        delivery.select("spearman", "auc"),
        repurchase.select("repurchase_rate"),
        categories.filter("screen_rank = 1").selectExpr(
            "category AS top_hook_category"
        ),
        breach_concentration(sellers).select(
            "active_sellers", "bad_sellers", "exposure"
        ),
    )
    return Namespace.named(spark, warehouse, "summary").write("headline", headline)


def check_models(
    spark: SparkSession, raw: RawTables, models: Models, warehouse: str
) -> QualityGateResult:
    """Run the quality gate on the materialized models and write its results to the warehouse."""
    return run_gate(
        raw,
        models.orders_obt,
        models.items_atomic,
        models.user_first_order,
        models.first_order_categories,
        models.user_metrics,
        Namespace.named(spark, warehouse, QUALITY_NAMESPACE),
    )


def run_studies(
    spark: SparkSession, raw: RawTables, models: Models, warehouse: str
) -> list[DataFrame]:
    """Run the delivery, repurchase, category and seller studies, each in its own namespace."""
    obt = models.orders_obt
    bridge = models.first_order_categories
    return run_concurrently(
        spark,
        lambda: studies.delivery_study(obt, f"{warehouse}/delivery_study"),
        lambda: studies.repurchase_study(
            models.user_rfm, f"{warehouse}/repurchase_study"
        ),
        lambda: studies.category_study(
            models.user_metrics, bridge, f"{warehouse}/category_study"
        ),
        lambda: studies.seller_study(
            obt, raw.items, raw.sellers, f"{warehouse}/seller_study"
        ),
    )
