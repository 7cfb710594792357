"""Data quality gate, model summaries and quarantine of unparseable values."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.frames import prepend_labels, union_by_name
from orderlens.functions.measures import TOTAL_TYPE, money_total
from orderlens.jobs.models import Models
from orderlens.operators.quality import checks, model_reports, raw_audits
from orderlens.sources.key_filter import split_by_bloom_filter
from orderlens.sources.raw import RawTables
from orderlens.sources.scratch import releasing_scratch
from orderlens.sources.tables import Namespace

logger = logging.getLogger(__name__)

QUALITY_NAMESPACE = "quality"

# Model name -> (grain columns, amount column).
_GRAINS = {
    "orders_obt": (["order_id"], "gmv"),
    "items_atomic": (["order_id", "order_item_id"], "price"),
    "user_first_order": (["user_id"], None),
    "first_order_categories": (["user_id", "category"], None),
    "user_metrics": (["user_id"], "monetary"),
    "user_rfm": (["user_id"], "monetary"),
}


class UnparseableValuesError(ValueError):
    """Raised in strict mode when raw values can't be parsed."""


@dataclass(frozen=True)
class QualityGateResult:
    """Persisted check results, with the names of the checks that failed or warned."""

    checks: DataFrame
    failures: tuple[str, ...]
    warnings: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """True if no check failed."""
        return not self.failures


@releasing_scratch()
def run_gate(
    raw: RawTables,
    obt: DataFrame,
    atomic: DataFrame,
    first_order: DataFrame,
    bridge: DataFrame,
    metrics: DataFrame,
    quality: Namespace,
) -> QualityGateResult:
    """Run all checks on the given models, write them to ``dq_gate`` and return the result."""
    item_keys, _ = _GRAINS["items_atomic"]
    reports = [
        model_reports.dq_obt_report(obt, raw.orders, raw.payments),
        model_reports.dq_first_order_report(obt, first_order, bridge),
        metrics.selectExpr("count(*) AS metrics_rows"),
        checks.dq_unique(atomic, item_keys).toDF("duplicate_item_keys"),
    ]
    checks_df = quality.write("dq_gate", model_reports.dq_gate(reports))
    statuses = sorted(checks_df.select("check_name", "status").collect())
    result = QualityGateResult(
        checks_df,
        failures=tuple(name for name, status in statuses if status == "fail"),
        warnings=tuple(name for name, status in statuses if status == "warn"),
    )
    if result.passed:
        logger.info("The quality gate passed with %d warnings", len(result.warnings))
    else:
        logger.warning("The quality gate failed on: %s", ", ".join(result.failures))
    return result


def summarize_models(models: Models) -> DataFrame:
    """Return each model's row count, column count, distinct key count and total amount."""

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        grain, amount_col = _GRAINS[name]
        totals_df = model.agg(
            F.count("*").alias("row_count"),
            (money_total(amount_col) if amount_col else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("total_amount"),
        )
        return totals_df.select(
            F.lit(name).alias("model_name"),
            "row_count",
            F.lit(len(model.columns)).alias("column_count"),
            (F.col("row_count") - _count_duplicates(model, grain).scalar()).alias(
                "distinct_keys"
            ),
            "total_amount",
        )

    return union_by_name(
        summarize_model(name, model) for name, model in models._asdict().items()
    )


def summarize_model_changes(
    before: Models, after: Models, full_models: Models | None = None
) -> DataFrame:
    """Return each model's added, removed and changed key counts, and final row count and amount.

    If ``full_models`` holds the complete final models, ``before`` and ``after`` may omit
    unchanged rows.
    """

    def diff_model(name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        # Only line items can have an unbounded number of rows per key.
        counts_df = checks.diff_by_key(
            old_df, new_df, _GRAINS[name][0], hot_keys=name == "items_atomic"
        )
        return prepend_labels(counts_df, model_name=name)

    changes_df = union_by_name(map(diff_model, Models._fields, before, after))
    totals_df = summarize_models(full_models or after).select(
        "model_name", "row_count", "total_amount"
    )
    return changes_df.join(totals_df, "model_name")


def quarantine_unparseable_values(
    raw: RawTables, quality: Namespace, strict: bool = False
) -> DataFrame:
    """Quarantine unparseable values for repair. If ``strict``, then raise if any were found."""
    table = "unreadable_values"
    quarantined_df = quality.write(table, raw_audits.dq_unreadable_values(raw))
    if strict and not quarantined_df.isEmpty():
        count = quarantined_df.count()
        raise UnparseableValuesError(
            f"{count} unreadable values, listed in {quality.path(table)}"
        )
    return quarantined_df


def _count_duplicates(model: DataFrame, grain: list[str]) -> DataFrame:
    """Return the exact count of rows beyond the first per key, treating null as a key value.

    A key with a unique hash can't be a duplicate, so only the remaining keys are shuffled in full.
    """
    hashed_df = model.select(*grain, F.xxhash64(*grain).alias("key_hash"))
    duplicate_hashes_df = hashed_df.groupBy("key_hash").count().filter("count > 1")
    candidates_df, _ = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, ["key_hash"]
    )
    return candidates_df.agg(F.count("*") - F.count_distinct(F.struct(*grain)))
