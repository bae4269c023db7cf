"""The queries, each a function of (spark, data_root) returning a DataFrame.

They read the stored feeds (card_feed, wallet_feed) and request tables
(total_requests, count_requests) under ``data_root``.  Queries that write an
output write it under a fresh folder of the shared checkpoint root and return
the output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.config import new_work_dir
from payrail.functions.timefmt import hour_start
from payrail.operators import aggregates as A
from payrail.operators import decode as D
from payrail.operators import graph as G
from payrail.operators import lookups as L
from payrail.operators import reports as R
from payrail.operators import sketches as S
from payrail.operators.encode import encode_unified, roundtrip_differences
from payrail.operators.materialize import materialize
from payrail.operators.model import score_failures, train_failure_model
from payrail.operators.routing import is_failed, method_branch, status_branch
from payrail.operators.running import running_by_seq
from payrail.operators.windows import assign_record_time, flag_late
from payrail.plans.base import Feeds
from payrail.schemas import CARD, GPAY, SOURCE_CARD, SOURCE_GPAY, UNIFIED_COLUMNS
from payrail.sinks.outputs import write_and_read

# ---------------------------------------------------------------- sources, JSON


def source_card(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """The card topic as envelope rows (seq, key, value, record_ts), copies included."""
    return Feeds(spark, root, staged).card_envelope().select("seq", "key", "value", "record_ts")


def source_wallet(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """The wallet topic as envelope rows (seq, key, value, record_ts), copies included."""
    return Feeds(spark, root, staged).wallet_envelope().select("seq", "key", "value", "record_ts")


def json_payload_check(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """seq, source, label for every feed row: ok, empty or malformed."""
    f = Feeds(spark, root, staged)
    return (D.payload_check(f.card_envelope(), SOURCE_CARD)
            .unionByName(D.payload_check(f.wallet_envelope(), SOURCE_GPAY)))


def json_decode_card(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Typed card transactions from payloads labelled ok (fields verbatim, amount double, timestamp to microseconds)."""
    return D.decode_card(Feeds(spark, root, staged).card_envelope())


def json_decode_wallet(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Typed wallet transactions from payloads labelled ok."""
    return D.decode_wallet(Feeds(spark, root, staged).wallet_envelope())


def normalize_card(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Card transactions in the unified schema: method CARD, reference = card number, detail = card network."""
    return D.normalize_card(D.decode_card(Feeds(spark, root, staged).card_envelope()))


def normalize_wallet(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Wallet transactions in the unified schema: method GPAY, reference = payer handle, detail = reference id."""
    return D.normalize_wallet(D.decode_wallet(Feeds(spark, root, staged).wallet_envelope()))


def merge_transactions(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Both normalized feeds as one multiset (UNION ALL): copies and repeated ids stay."""
    return D.merge_transactions(normalize_card(spark, root, staged=staged),
                                normalize_wallet(spark, root, staged=staged))


def json_encode_unified(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted rows as keyed JSON records: seq, key, value."""
    return encode_unified(Feeds(spark, root, staged).accepted())


def json_roundtrip_check(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """(seq, field) for every accepted row field that changes through encode/decode."""
    return roundtrip_differences(Feeds(spark, root, staged).accepted())


def payload_quarantine(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Empty and malformed feed rows with the reason, written to their own output."""
    rows = D.quarantine(Feeds(spark, root, staged).classified())
    return write_and_read(rows, new_work_dir(spark, "quarantine"))


def payload_defect_summary(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Quarantined payloads counted per source, reason and minute of record time."""
    return R.payload_defect_summary(D.quarantine(Feeds(spark, root, staged).classified()))

# ---------------------------------------------------------------- routing


def split_by_status(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Every valid row with its branch: 'failed' for status exactly FAILED, else 'accepted'."""
    return Feeds(spark, root, staged).valid().select("seq", "paymentMethod", "status",
                                             status_branch().alias("branch"))


def split_by_method(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted rows with their method branch, 'card' or 'gpay'."""
    return (Feeds(spark, root, staged).accepted()
            .select("seq", "paymentMethod", method_branch().alias("branch"))
            .where(F.col("branch").isNotNull()))


def rekey_by_method(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted rows keyed by payment method, as fed to the per-method aggregates."""
    return Feeds(spark, root, staged).accepted().select(
        "seq", F.col("paymentMethod").alias("key"), "paymentMethod", "amount", "record_ts")


def _write_unified(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    return write_and_read(rows.select(*UNIFIED_COLUMNS), new_work_dir(spark, name))


def dead_letter_output(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Failed rows of both feeds in the unified schema, written and read back."""
    return _write_unified(spark, Feeds(spark, root, staged).failed(), "dead-letters")


def unified_output(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted rows of both methods in the unified schema, written and read back."""
    return _write_unified(spark, Feeds(spark, root, staged).accepted(), "unified")


def card_output(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted card rows in the unified schema, written and read back."""
    acc = Feeds(spark, root, staged).accepted()
    return _write_unified(spark, acc.where(F.col("paymentMethod") == CARD), "card")


def wallet_output(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted wallet rows in the unified schema, written and read back."""
    acc = Feeds(spark, root, staged).accepted()
    return _write_unified(spark, acc.where(F.col("paymentMethod") == GPAY), "gpay")


def unified_archive_by_hour(spark: SparkSession, root: str, staged: str | None = None,
                            archive: str | None = None) -> DataFrame:
    """Accepted rows archived under paymentMethod=/recordHour= folders of ``archive``
    (default: a new folder).  A rerun replaces the folders that it has rows for."""
    rows = (Feeds(spark, root, staged).accepted().select(*UNIFIED_COLUMNS)
            .withColumn("recordHour", hour_start(F.col("record_ts"))))
    return write_and_read(rows, archive or new_work_dir(spark, "archive"),
                          partition_by=["paymentMethod", "recordHour"]).select(
        *UNIFIED_COLUMNS, "recordHour")

# ---------------------------------------------------------------- time and lateness


def assign_record_time_query(spark: SparkSession, root: str,
                             staged: str | None = None) -> DataFrame:
    """Accepted rows with their one-minute window of record time (never payload time)."""
    return assign_record_time(Feeds(spark, root, staged).accepted()).select(
        "seq", "paymentMethod", "record_ts", "windowStart", "windowEnd")


def late_records(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted rows flagged late by the shared arrival-order clock."""
    return Feeds(spark, root, staged).flagged().select("seq", "paymentMethod", "windowStart", "late")


def tx_count_per_minute(spark: SparkSession, root: str, staged: str | None = None,
                        late_policy: str = "strict") -> DataFrame:
    """Accepted, non-late rows counted per method and one-minute window.

    ``late_policy`` is "strict" (the arrival-order rule with one shared clock)
    or "keep" (every accepted row counts).  Event-time watermark counts need a
    stream and are stream_counts_watermark.
    """
    f = Feeds(spark, root, staged)
    if late_policy == "strict":
        return A.tx_count_per_minute(f.flagged())
    if late_policy == "keep":
        kept = assign_record_time(f.accepted()).withColumn("late", F.lit(False))
        return A.tx_count_per_minute(kept)
    raise ValueError(f"late_policy must be 'strict' or 'keep', not {late_policy!r}")


def late_row_report(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Per method and window: accepted rows, counted rows and late rows."""
    return A.late_row_report(Feeds(spark, root, staged).flagged())


def backfill_counts_range(spark: SparkSession, root: str, start: str = "2026-03-02 08:00:00",
                          end: str = "2026-03-02 14:00:00", table: str | None = None, staged: str | None = None) -> DataFrame:
    """Recompute per-minute counts for windows in [start, end) and replace only
    that range in the count table (lateness judged over the whole input).

    The count table has a folder per day.  Only the days that the range touches are
    written again, with their counts outside the range as they were.  A day that has no
    counts left keeps one row without a window, since an overwrite skips empty folders.
    Without ``table`` a fresh count table is written first and the range replaced in it.
    """
    from payrail.sinks.outputs import read_if_exists, read_table, write_table

    counts = A.tx_count_per_minute(Feeds(spark, root, staged).flagged())
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    within = (F.col("windowStart") >= lo) & (F.col("windowStart") < hi)
    day = lambda time: F.date_format(time, "yyyyMMdd").cast("int")
    part = counts.withColumn("day", day("windowStart"))
    if table is None:
        table = new_work_dir(spark, "counts")
        write_table(part, table, partition_by=["day"])
    renewed = part.where(within)
    old = read_if_exists(spark, table)
    if old is not None:
        touched = old.where(F.col("day").between(day(lo), day(hi)))
        renewed = materialize(renewed.unionByName(touched.where(~within)))
        emptied = touched.select("day").distinct().join(renewed.select("day").distinct(), "day", "left_anti")
        renewed = materialize(renewed.unionByName(emptied, allowMissingColumns=True))
    write_table(renewed, table, partition_by=["day"])
    return read_table(spark, table).where(within).select("paymentMethod", "windowStart", "windowEnd", "txCount")

# ---------------------------------------------------------------- aggregates


def total_amount_by_method(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """All-time accepted total per method (exact decimal sum returned as double)."""
    return A.total_amount_by_method(Feeds(spark, root, staged).accepted())


def total_amount_by_method_cents(spark: SparkSession, root: str,
                                 staged: str | None = None) -> DataFrame:
    """Accepted totals per method with each amount rounded half-up to cents, as decimal(18,2)."""
    return A.total_amount_by_method_cents(Feeds(spark, root, staged).accepted())


def running_total_by_method(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Per accepted row, its method's total over rows with seq at most its own.

    Rows are materialized narrow, running sums are computed per distinct seq in
    two levels (see payrail.operators.running) and joined back to the rows.
    """
    from payrail.functions.money import exact_amount, other_amount, whole_amount

    rows = materialize(Feeds(spark, root, staged).accepted().select("seq", "paymentMethod", "amount"))
    running = running_by_seq(rows, ["paymentMethod"], exact_amount(F.col("amount")), "_run")
    other = other_amount(F.col("amount"))
    if rows.where(other.isNotNull()).isEmpty():
        running = running.withColumn("_other", F.lit(None).cast("double"))
    else:
        running = running.join(running_by_seq(rows, ["paymentMethod"], other, "_other"), ["paymentMethod", "seq"])
    return (rows.join(running, ["paymentMethod", "seq"])
            .select("seq", "paymentMethod", "amount", whole_amount(F.col("_run"), F.col("_other")).alias("runningTotal")))


def running_count_per_minute(spark: SparkSession, root: str,
                             staged: str | None = None) -> DataFrame:
    """Per counted row, its window's count over counted rows with seq at most its own."""
    counted = materialize(Feeds(spark, root, staged).flagged().where(~F.col("late"))
                          .select("seq", "paymentMethod", "windowStart"))
    running = running_by_seq(counted, ["paymentMethod", "windowStart"], F.lit(1), "_run")
    return (counted.join(running, ["paymentMethod", "windowStart", "seq"])
            .select("seq", "paymentMethod", "windowStart", F.col("_run").cast("bigint").alias("runningCount")))


def amount_per_minute(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted amount and count per method and window, late rows included."""
    return A.amount_per_minute(assign_record_time(Feeds(spark, root, staged).accepted()))


def hourly_totals(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted amount and count per method and UTC hour of record time."""
    return A.hourly_totals(Feeds(spark, root, staged).accepted())


def method_mix_per_hour(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Each method's accepted rows and amount per hour, and its share of the hour."""
    return A.method_mix_per_hour(Feeds(spark, root, staged).accepted())


def failure_rate_per_minute(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Failed and accepted valid rows per method and window, with the failed share."""
    return A.failure_rate_per_minute(assign_record_time(Feeds(spark, root, staged).valid()))


def user_minute_activity(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Exact distinct users and row count per method and window of accepted rows."""
    return A.user_minute_activity(assign_record_time(Feeds(spark, root, staged).accepted()))


def rolling_ten_minute_count(spark: SparkSession, root: str,
                             staged: str | None = None) -> DataFrame:
    """Each counted window with the count over it and the nine minutes before it."""
    return A.rolling_ten_minute_count(tx_count_per_minute(spark, root, staged=staged))


def busiest_minutes(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """The five windows with the most counted rows per method."""
    return A.busiest_minutes(tx_count_per_minute(spark, root, staged=staged))


def minute_count_gaps(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Minutes without a counted row between a method's first and last counted window."""
    return A.minute_count_gaps(tx_count_per_minute(spark, root, staged=staged))

# ---------------------------------------------------------------- lookups


def lookup_total_amount(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Each total request answered with its upper-cased method's accepted total (0.0 if unknown)."""
    f = Feeds(spark, root, staged)
    return L.lookup_total_amount(f.table("total_requests"), A.total_amount_by_method(f.accepted()))


def total_amount_as_of(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Each total request answered with its method's accepted total up to the request time."""
    f = Feeds(spark, root, staged)
    return L.total_amount_as_of(f.table("total_requests"), f.accepted())


def lookup_tx_count(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Each count request's windows of its method within the look-back span, with their counts."""
    f = Feeds(spark, root, staged)
    return L.lookup_tx_count(f.table("count_requests"), A.tx_count_per_minute(f.flagged()))


def tx_count_report(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Each count request's windows folded into a map from ISO window start to count, oldest first."""
    f = Feeds(spark, root, staged)
    requests = f.table("count_requests")
    matches = L.lookup_tx_count(requests, A.tx_count_per_minute(f.flagged()))
    return L.tx_count_report(requests, matches)

# ---------------------------------------------------------------- reports


def routing_reconciliation(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Per source: how every feed row was routed (quarantine, dead letter, accepted, late, counted)."""
    f = Feeds(spark, root, staged)
    # One decode feeds both the label counts and the lateness flags.
    narrow = materialize(f.classified().select("source", "label", "status", "seq", "paymentMethod",
                                               "record_ts"))
    accepted = narrow.where((F.col("label") == "ok") & ~is_failed())
    flagged = flag_late(materialize(assign_record_time(
        accepted.select("seq", "source", "paymentMethod", "record_ts"))))
    return R.routing_reconciliation(narrow, flagged)


def status_breakdown(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Rows and amounts per method and raw status, with the route each status takes."""
    return R.status_breakdown(Feeds(spark, root, staged).valid())


def total_amount_by_user(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted spend and row count per user (verbatim) and method."""
    return R.total_amount_by_user(Feeds(spark, root, staged).accepted())


def top_users_by_amount(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """The ten users with the largest accepted spend over both methods."""
    return R.top_users_by_amount(Feeds(spark, root, staged).accepted())


def amount_by_card_network(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted card spend and count per card network (verbatim)."""
    acc = Feeds(spark, root, staged).accepted()
    return R.amount_by_card_network(acc.where(F.col("paymentMethod") == CARD))


def duplicate_transaction_ids(spark: SparkSession, root: str,
                              staged: str | None = None) -> DataFrame:
    """Transaction ids delivered at two or more (source, seq) positions."""
    return R.duplicate_transaction_ids(Feeds(spark, root, staged).valid())


def redelivered_records(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """(source, seq) positions stored more than once, with the copy count."""
    f = Feeds(spark, root, staged)
    env = (f.card_envelope().select(F.lit(SOURCE_CARD).alias("source"), "seq")
           .unionByName(f.wallet_envelope().select(F.lit(SOURCE_GPAY).alias("source"), "seq")))
    return R.redelivered_records(env)


def failed_payments_by_user(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Declined count and amount next to accepted count per user and method."""
    return R.failed_payments_by_user(Feeds(spark, root, staged).valid())


def failure_streaks_by_user(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Runs of consecutive declined payments per user and method, in arrival order."""
    return R.failure_streaks_by_user(Feeds(spark, root, staged).valid())


def clock_skew_by_method(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Record time minus payload time, in milliseconds, per method."""
    return R.clock_skew_by_method(Feeds(spark, root, staged).accepted())

def late_share_by_partition(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Late share of accepted rows per source, topic partition and hour of record time."""
    f = Feeds(spark, root, staged)
    accepted = (f.classified().where((F.col("label") == "ok") & ~is_failed())
                .select("seq", "source", "topic_partition", "paymentMethod", "record_ts"))
    flagged = flag_late(materialize(assign_record_time(accepted)))
    return R.late_share_by_partition(flagged)


def redelivery_share_by_partition(spark: SparkSession, root: str,
                                  staged: str | None = None) -> DataFrame:
    """Stored rows, distinct records and the re-delivered share per source and topic partition."""
    f = Feeds(spark, root, staged)
    cols = ["seq", "topic_partition"]
    env = (f.card_envelope().select(F.lit(SOURCE_CARD).alias("source"), *cols)
           .unionByName(f.wallet_envelope().select(F.lit(SOURCE_GPAY).alias("source"), *cols)))
    return R.redelivery_share_by_partition(env)

# ---------------------------------------------------------------- graph, sketches, model


def _wallet_valid(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    f = Feeds(spark, root, staged)
    if staged:
        return f.valid().where(F.col("paymentMethod") == GPAY)
    return D.valid_rows(D.normalize(D.check_and_decode(f.wallet_envelope(), SOURCE_GPAY), SOURCE_GPAY))


def linked_payer_groups(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Wallet users linked through shared payer handles, with their group and its size."""
    return G.linked_payer_groups(_wallet_valid(spark, root, staged=staged))


def payer_group_spend(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Accepted wallet spend and row count per linked payer group."""
    wallet = materialize(_wallet_valid(spark, root, staged=staged)
                         .select("userId", "paymentReference", "amount", "status"))
    groups = materialize(G.linked_payer_groups(wallet))
    return G.payer_group_spend(groups, wallet.where(~is_failed()))


def approx_distinct_users_per_minute(spark: SparkSession, root: str,
                                     staged: str | None = None) -> DataFrame:
    """Estimated distinct users per method and window (HyperLogLog++)."""
    return S.approx_distinct_users(assign_record_time(Feeds(spark, root, staged).accepted()))


def approx_amount_quantiles(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted amounts per method."""
    return S.approx_amount_quantiles(Feeds(spark, root, staged).accepted())


def heavy_hitter_users(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Users holding at least 1% of accepted rows, with their share."""
    return S.heavy_hitter_users(materialize(Feeds(spark, root, staged).accepted().select("userId")))


def failure_risk_model(spark: SparkSession, root: str, train_before: str = "2026-03-02 13:00:00",
                       score_until: str = "2026-03-02 14:00:00", model_dir: str | None = None, staged: str | None = None) -> DataFrame:
    """Train on valid rows timed before ``train_before``, save the model, and score
    valid rows in [train_before, score_until)."""
    cut, end = F.to_timestamp(F.lit(train_before)), F.to_timestamp(F.lit(score_until))
    # Rows after the scoring window are never used; the time filter reaches the
    # Parquet scan, so those payloads are not even parsed.
    valid = materialize(Feeds(spark, root, staged).valid().where(F.col("record_ts") < end))
    model = train_failure_model(valid.where(F.col("record_ts") < cut))
    if model is not None:
        model.write().overwrite().save(model_dir or new_work_dir(spark, "failure-model"))
    later = valid.where((F.col("record_ts") >= cut) & (F.col("record_ts") < end))
    return score_failures(model, later).select("seq", "source", "paymentMethod", "failureScore")
