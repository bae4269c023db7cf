"""Operational reports over classified and routed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.money import money_sum, sum_amounts
from payrail.functions.timefmt import minute_start
from payrail.operators.routing import is_failed
from payrail.schemas import LABEL_EMPTY, LABEL_MALFORMED, LABEL_OK, ROUTE_DEAD_LETTER


def routing_reconciliation(classified: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per source: rows, emptyRows, malformedRows, deadLetters, accepted, late, counted.

    Both inputs are aggregated per source first (two tiny tables) and then
    joined, so no row-level join is needed.
    """
    ok = F.col("label") == LABEL_OK
    by_label = classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == LABEL_EMPTY, 1)).alias("emptyRows"),
        F.count(F.when(F.col("label") == LABEL_MALFORMED, 1)).alias("malformedRows"),
        F.count(F.when(ok & is_failed(), 1)).alias("deadLetters"),
        F.count(F.when(ok & ~is_failed(), 1)).alias("accepted"))
    by_late = flagged.groupBy("source").agg(
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(~F.col("late"), 1)).alias("counted"))
    return (by_label.join(by_late, "source", "left")
            .select("source", "rows", "emptyRows", "malformedRows", "deadLetters", "accepted",
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
                    F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted")))


def status_breakdown(valid: DataFrame) -> DataFrame:
    """Rows and amounts per method and raw status, with the route each status takes."""
    return (sum_amounts(valid, ["paymentMethod", "status"], {"rows": F.count(F.lit(1))})
            .withColumn("route", F.when(is_failed(), F.lit(ROUTE_DEAD_LETTER)).otherwise(F.lit("accepted"))))


def total_amount_by_user(accepted: DataFrame) -> DataFrame:
    return sum_amounts(accepted, ["userId", "paymentMethod"], {"txCount": F.count(F.lit(1))})


def top_users_by_amount(accepted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users by accepted spend over both methods (ties: userId ascending).

    Spend is aggregated per user with map-side combining; the top-k is then a
    global ordering of that per-user table, which Spark runs as a per-partition
    top-k followed by a merge of ``top`` rows per partition.
    """
    per_user = (accepted.where(F.col("userId").isNotNull())
                .groupBy("userId")
                .agg(money_sum(F.col("amount")).alias("_amt"),
                     F.count(F.lit(1)).alias("txCount")))
    best = per_user.orderBy(F.col("_amt").desc(), F.col("userId")).limit(top)
    order = Window.orderBy(F.col("_amt").desc(), F.col("userId"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "userId",
                       F.col("_amt").cast("double").alias("totalAmount"), "txCount")


def amount_by_card_network(card_accepted: DataFrame) -> DataFrame:
    return sum_amounts(card_accepted, ["paymentDetail"], {"txCount": F.count(F.lit(1))})


def duplicate_transaction_ids(valid: DataFrame) -> DataFrame:
    """transactionIds delivered under two or more distinct (source, seq) positions.

    Copies are collapsed per (transactionId, source, seq) first, then counted
    per transactionId; both steps combine map-side.
    """
    positions = (valid.where(F.col("transactionId").isNotNull())
                 .groupBy("transactionId", "source", "seq").agg(F.lit(1).alias("_one")))
    return (positions.groupBy("transactionId")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq"))
            .where(F.col("deliveries") >= 2))


def redelivered_records(envelopes: DataFrame) -> DataFrame:
    """(source, seq) pairs stored in more than one row, whatever the payload."""
    return (envelopes.groupBy("source", "seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def failed_payments_by_user(valid: DataFrame) -> DataFrame:
    failed = is_failed()
    return valid.groupBy("userId", "paymentMethod").agg(
        F.count(F.when(failed, 1)).alias("failed"),
        F.coalesce(money_sum(F.when(failed, F.col("amount"))), F.lit(0.0))
        .alias("failedAmount"),
        F.count(F.when(~failed, 1)).alias("accepted"))


def clock_skew_by_method(accepted: DataFrame) -> DataFrame:
    """record_ts minus payload timestamp in milliseconds, per method."""
    skew = (F.unix_micros("record_ts") - F.unix_micros("timestamp")) / F.lit(1000.0)
    return (accepted.where(F.col("timestamp").isNotNull())
            .select("paymentMethod", skew.alias("_skew"))
            .groupBy("paymentMethod")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_skew").alias("minSkewMs"),
                 F.max("_skew").alias("maxSkewMs"), F.avg("_skew").alias("avgSkewMs")))


def payload_defect_summary(quarantined: DataFrame) -> DataFrame:
    return (quarantined.groupBy("source", "reason", minute_start(F.col("record_ts")).alias("windowStart"))
            .agg(F.count(F.lit(1)).alias("rows")))


def late_share_by_partition(flagged: DataFrame) -> DataFrame:
    """Per source, topic partition and UTC hour of record time: accepted rows,
    late rows and the late share.

    A partition whose share stands out points at a lagging producer or broker
    partition rather than at general clock disorder.
    """
    from payrail.functions.timefmt import hour_start

    return (flagged.groupBy("source", "topic_partition", hour_start(F.col("record_ts")).alias("hourStart"))
            .agg(F.count(F.lit(1)).alias("accepted"), F.count(F.when(F.col("late"), 1)).alias("late"))
            .withColumn("lateShare", F.col("late") / F.col("accepted")))


def redelivery_share_by_partition(envelopes: DataFrame) -> DataFrame:
    """Per source and topic partition: stored rows, distinct records (seq) and the
    share of rows that are re-delivered copies.

    Distinct records are counted as a two-step aggregate (per seq, then per
    partition), so a record delivered very many times is combined map-side.
    """
    per_seq = envelopes.groupBy("source", "topic_partition", "seq").agg(F.count(F.lit(1)).alias("_n"))
    return (per_seq.groupBy("source", "topic_partition")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("records"))
            .withColumn("redeliveredShare", (F.col("rows") - F.col("records")) / F.col("rows")))


def failure_streaks_by_user(valid: DataFrame) -> DataFrame:
    """Runs of consecutive declined payments per user (non-null, verbatim) and
    method in arrival order: streak start and end seq and record time, declined
    records (distinct seq), deliveries (rows, copies included) and amount.

    A declined row's streak is identified by how many accepted rows of the same
    user and method arrived before it: that running count only changes between
    streaks.  The running count is the distributed running sum (equal-depth seq
    buckets, no per-user sort of all rows), after which streaks are a grouped
    aggregate with map-side combining.
    """
    from payrail.operators.materialize import materialize
    from payrail.operators.running import running_by_seq

    rows = materialize(valid.where(F.col("userId").isNotNull())
                       .select("userId", "paymentMethod", "seq", "record_ts", "amount", "status"))
    accepted_so_far = running_by_seq(rows, ["userId", "paymentMethod"],
                                     F.when(is_failed(), 0).otherwise(1), "_accepted")
    failed = rows.where(is_failed()).join(accepted_so_far, ["userId", "paymentMethod", "seq"])
    return (failed.groupBy("userId", "paymentMethod", "_accepted")
            .agg(F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq"),
                 F.min("record_ts").alias("firstRecordTs"), F.max("record_ts").alias("lastRecordTs"),
                 F.count_distinct("seq").alias("declined"), F.count(F.lit(1)).alias("deliveries"),
                 money_sum(F.col("amount")).alias("declinedAmount"))
            .drop("_accepted"))
