"""Marketplace business rules shared by the models, studies and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses, matched exactly.
DELIVERED = "delivered"
SHIPPED = "shipped"
OPEN_STATUSES = ("created", "approved", SHIPPED)
CLOSED_STATUSES = ("canceled", "unavailable")

# Delay categories, and the threshold in days above which a delay is severe.
ON_TIME = "OnTime"
LATE_SMALL = "Late_Small"
LATE_SEVERE = "Late_Severe"
SEVERE_AFTER_DAYS = 3

# The rating scale, and the highest score that counts as a bad review.
REVIEW_SCALE = (1, 2, 3, 4, 5)
MAX_BAD_SCORE = 2

# The voucher payment type, and the placeholder for a missing category or payment method.
VOUCHER = "voucher"
UNKNOWN = "unknown"


def delivery_status(
    delay_days_col: str, severe_after_days: float = SEVERE_AFTER_DAYS
) -> Column:
    """Classify a delivery delay. A null delay counts as severe, as it can't be confirmed small."""
    delay = F.col(delay_days_col)
    return (
        F.when(delay <= 0, ON_TIME)
        .when(delay <= severe_after_days, LATE_SMALL)
        .otherwise(LATE_SEVERE)
    )


def bad_review(max_bad_score: int = MAX_BAD_SCORE) -> Column:
    """Return 1 if ``review_score`` is at most ``max_bad_score``, 0 if higher, null if missing."""
    return (F.col("review_score") <= max_bad_score).cast("int")


def is_open() -> Column:
    """Return whether an order has an open ``order_status`` and a null ``delivered_ts``."""
    return F.col("order_status").isin(*OPEN_STATUSES) & F.isnull("delivered_ts")


def coalesce_unknown(column: str) -> Column:
    """Replace nulls with ``unknown``, preserving the column name."""
    return F.coalesce(column, F.lit(UNKNOWN)).alias(column)
