"""Per-method totals and per-minute counts, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.money import cents, sum_amounts
from payrail.functions.timefmt import hour_start, plus_seconds
from payrail.operators.routing import is_failed
from payrail.schemas import WINDOW_SECONDS


def total_amount_by_method(accepted: DataFrame) -> DataFrame:
    """All-time sum of accepted amounts per method (late, copies and negatives in)."""
    return sum_amounts(accepted, ["paymentMethod"])


def total_amount_by_method_cents(accepted: DataFrame) -> DataFrame:
    """As total_amount_by_method, each amount rounded half-up to cents, exact decimal(18,2);
    null when the total does not fit."""
    return accepted.groupBy("paymentMethod").agg(
        F.try_sum(cents(F.col("amount"))).try_cast("decimal(18,2)").alias("totalAmount"))


def tx_count_per_minute(flagged: DataFrame) -> DataFrame:
    """Count of accepted, non-late rows per method and one-minute window."""
    return (flagged.where(~F.col("late"))
            .groupBy("paymentMethod", "windowStart")
            .agg(F.count(F.lit(1)).alias("txCount"))
            .select("paymentMethod", "windowStart",
                    plus_seconds(F.col("windowStart"), WINDOW_SECONDS).alias("windowEnd"),
                    "txCount"))


def late_row_report(flagged: DataFrame) -> DataFrame:
    """Per method and window: accepted, counted (not late) and late rows."""
    return flagged.groupBy("paymentMethod", "windowStart").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(~F.col("late"), 1)).alias("counted"),
        F.count(F.when(F.col("late"), 1)).alias("late"))


def amount_per_minute(accepted_windows: DataFrame) -> DataFrame:
    return sum_amounts(accepted_windows, ["paymentMethod", "windowStart"], {"txCount": F.count(F.lit(1))})


def hourly_totals(accepted: DataFrame) -> DataFrame:
    return sum_amounts(accepted.withColumn("hourStart", hour_start(F.col("record_ts"))),
                       ["paymentMethod", "hourStart"], {"txCount": F.count(F.lit(1))})


def failure_rate_per_minute(valid_windows: DataFrame) -> DataFrame:
    """Failed and accepted valid rows per method and window, and the failed share."""
    agg = valid_windows.groupBy("paymentMethod", "windowStart").agg(
        F.count(F.when(is_failed(), 1)).alias("failed"),
        F.count(F.when(~is_failed(), 1)).alias("accepted"))
    return failure_share(agg)


def failure_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("failedShare", F.col("failed") / (F.col("failed") + F.col("accepted")))


def user_minute_activity(accepted_windows: DataFrame) -> DataFrame:
    """Exact distinct users per method and window.

    Distinct counting is done as a two-step aggregate (by window and user, then
    by window), so a window holding most rows does not gather them in one task.
    """
    per_user = accepted_windows.groupBy("paymentMethod", "windowStart", "userId").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("paymentMethod", "windowStart").agg(
        F.sum("n").alias("txCount"), F.count("userId").alias("distinctUsers"))


def rolling_ten_minute_count(counts: DataFrame, span_minutes: int = 10) -> DataFrame:
    """For each counted window, the method's count over it and the nine before.

    Expressed as a range frame over epoch minutes; missing windows count zero.
    Counts hold one row per (method, minute), so a method's partition is bounded
    by the minutes of the time span, not by the row count.
    """
    minute = (F.unix_seconds(F.col("windowStart")) / 60).cast("bigint")
    frame = (Window.partitionBy("paymentMethod").orderBy("_minute")
             .rangeBetween(-(span_minutes - 1), 0))
    return (counts.withColumn("_minute", minute)
            .select("paymentMethod", "windowStart", "txCount",
                    F.sum("txCount").over(frame).alias("trailingCount")))


def busiest_minutes(counts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` windows with the most counted rows per method (ties: earlier first)."""
    order = Window.partitionBy("paymentMethod").orderBy(F.col("txCount").desc(), F.col("windowStart"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("paymentMethod", F.col("rank").cast("int"), "windowStart", "txCount"))


def minute_count_gaps(counts: DataFrame) -> DataFrame:
    """Minutes with no counted row strictly between a method's first and last window.

    Each window looks at the next one of its method; the missing minutes between
    them are generated from that pair, so work is proportional to the gaps.  A gap is
    cut into days first, so that a gap of decades does not become one huge row.
    """
    nxt = Window.partitionBy("paymentMethod").orderBy("windowStart")
    pairs = counts.select("paymentMethod", "windowStart",
                          F.lead("windowStart").over(nxt).alias("_next"))
    gaps = pairs.where(F.col("_next") > plus_seconds(F.col("windowStart"), 60))
    days = gaps.select(
        "paymentMethod", "_next",
        F.explode(F.sequence(plus_seconds(F.col("windowStart"), 60), plus_seconds(F.col("_next"), -60),
                             F.expr("INTERVAL 24 HOURS"))).alias("_from")).repartition("paymentMethod", "_from")
    last = F.least(plus_seconds(F.col("_next"), -60), plus_seconds(F.col("_from"), 86_400 - 60))
    return days.select("paymentMethod", F.explode(
        F.sequence("_from", last, F.expr("INTERVAL 1 MINUTE"))).alias("windowStart"))


def method_mix_per_hour(accepted: DataFrame) -> DataFrame:
    """Per UTC hour of record time and method: accepted rows and amount, and the
    method's share of the hour's rows and amount.

    The hour totals come from a window over the (hour, method) table, which has
    one row per hour and method whatever the row count.
    """
    per = sum_amounts(accepted.withColumn("hourStart", hour_start(F.col("record_ts"))),
                      ["hourStart", "paymentMethod"], {"txCount": F.count(F.lit(1))}, out="_amt")
    hour = Window.partitionBy("hourStart")
    return per.select(
        "hourStart", "paymentMethod", "txCount", F.col("_amt").cast("double").alias("totalAmount"),
        (F.col("txCount") / F.sum("txCount").over(hour)).alias("rowShare"),
        F.try_divide("_amt", F.sum("_amt").over(hour)).alias("amountShare"))
