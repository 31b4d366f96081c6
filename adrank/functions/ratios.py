"""Click-through rate as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ctr(clicks: Column | str, impressions: Column | str) -> Column:
    """clicks / impressions, unsmoothed.

    +Infinity when there are clicks but no impressions (such products rank
    first), NULL when both are zero (ranked last), and it may exceed 1. The
    division sits inside a guarded CASE so ANSI mode never sees a zero divisor.
    """
    clicks = F.col(clicks) if isinstance(clicks, str) else clicks
    impressions = F.col(impressions) if isinstance(impressions, str) else impressions
    return (
        F.when(impressions > 0, clicks.cast("double") / impressions.cast("double"))
        .when(clicks > 0, F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )
