"""Approximate distinct users, amount quantiles and heavy-hitter users.

All three are mergeable summaries that Spark combines map-side: HyperLogLog++
registers for distinct counts, Greenwald-Khanna summaries for quantiles, and
per-user partial counts for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.operators.materialize import materialize

# Relative standard deviation of the distinct-user sketch (HyperLogLog++,
# 2^14 registers).  Small counts use its linear-counting range, which is
# nearly exact.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(accepted_windows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """paymentMethod, windowStart, approxUsers (estimated distinct non-null userIds)."""
    return accepted_windows.groupBy("paymentMethod", "windowStart").agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("approxUsers"))


def approx_amount_quantiles(accepted: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """paymentMethod, p50, p90, p99: amounts that occur in the data, rank error
    at most n / accuracy."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (accepted.groupBy("paymentMethod").agg(q.alias("_q"))
            .select("paymentMethod", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_hitter_users(accepted: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users whose share of accepted rows is at least ``min_share``.

    Per-user counts are aggregated with map-side combining, so a user holding a
    large share of rows is pre-counted in every task.  The grand total comes from
    the per-user table (one scalar to the driver), and the share threshold is a
    filter on that table.
    """
    per_user = materialize(accepted.where(F.col("userId").isNotNull())
                           .groupBy("userId").agg(F.count(F.lit(1)).alias("_n")))
    total = per_user.agg(F.sum("_n")).first()[0] or 0
    # Rows with a null userId count toward all accepted rows, not toward any user.
    nulls = accepted.where(F.col("userId").isNull()).count()
    total += nulls
    if total == 0:
        return per_user.select("userId", F.lit(0.0).alias("share")).limit(0)
    return (per_user.select("userId", (F.col("_n") / F.lit(float(total))).alias("share"))
            .where(F.col("share") >= min_share))
