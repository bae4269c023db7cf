"""Lookups over the aggregates, answered for a whole table of requests at once.

A request names a payment method as typed by the caller.  It is upper-cased
(Unicode, locale-independent) but not trimmed, so only an exact match after
upper-casing finds a method; anything else finds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.money import EXACT, exact_amount, other_amount, whole_amount
from payrail.functions.timefmt import iso_instant, minute_start
from payrail.operators.materialize import broadcast_if_small, materialize
from payrail.schemas import DEFAULT_LOOKBACK_MINUTES


def requested_method(method: Column | str = "method") -> Column:
    """The method as requested, upper-cased (Unicode, locale-independent), untrimmed."""
    return F.upper(F.col(method) if isinstance(method, str) else method)


def lookup_total_amount(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """request_id, method (upper-cased), totalAmount (0.0 for an unknown method)."""
    req = requests.select("request_id", requested_method().alias("method"))
    # Totals hold one row per payment method, and the normalizers only ever
    # write the two method labels, so this side is bounded by two rows.
    t = F.broadcast(totals.select(F.col("paymentMethod").alias("method"), "totalAmount"))
    return (req.join(t, "method", "left")
            .select("request_id", "method",
                    F.coalesce(F.col("totalAmount"), F.lit(0.0)).alias("totalAmount")))


def _requested(requests: DataFrame, column: str, default: Column) -> Column:
    """A request's value, or the default where it or the whole column is missing."""
    return F.coalesce(F.col(column), default) if column in requests.columns else default


def lookup_tx_count(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per window of the requested method whose start lies in
    [as_of - lookback_minutes, as_of], both ends inclusive.

    A request without a time asks for the present moment, one without a look-back for
    ten minutes.  Requests and windows meet by method and hour.  A look-back is first
    cut to the hours between the method's first and last window, so one of many years
    costs no more than the table holds.
    """
    hour = lambda micros: F.floor(micros / 3_600_000_000)
    start = F.unix_micros("windowStart")
    windows = materialize(counts.select(F.col("paymentMethod").alias("method"), "windowStart", "txCount",
                                        hour(start).alias("_hour")))
    # One row per payment method, of which there are two.
    held = F.broadcast(windows.groupBy("method").agg(F.min("_hour").alias("_first"), F.max("_hour").alias("_last")))
    lookback = _requested(requests, "lookback_minutes", F.lit(DEFAULT_LOOKBACK_MINUTES)).cast("bigint")
    asked = (requests.select("request_id", requested_method().alias("method"), lookback.alias("_lookback"),
                             F.unix_micros(_requested(requests, "as_of", F.current_timestamp())).alias("_to"))
             .withColumn("_from", F.col("_to") - F.col("_lookback") * 60_000_000).join(held, "method")
             .withColumn("_first", F.greatest("_first", hour(F.col("_from"))))
             .withColumn("_last", F.least("_last", hour(F.col("_to"))))
             .where(F.col("_first") <= F.col("_last")))
    hours = asked.select("request_id", "method", "_from", "_to", F.explode(F.sequence("_first", "_last")).alias("_hour"))
    return (hours.join(windows, ["method", "_hour"]).where(start.between(F.col("_from"), F.col("_to")))
            .select("request_id", "method", "windowStart", "txCount"))


def tx_count_report(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per request: a map from ISO window start text to count, oldest first;
    an empty map when nothing matched."""
    entries = matches.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("windowStart", "txCount"))).alias("_e"))
    req = requests.select("request_id", requested_method().alias("method"))
    windows = F.map_from_entries(F.transform(
        F.col("_e"), lambda e: F.struct(iso_instant(e["windowStart"]), e["txCount"])))
    empty = F.create_map().cast("map<string,bigint>")
    return (req.join(entries, "request_id", "left")
            .select("request_id", "method",
                    F.when(F.col("_e").isNull(), empty).otherwise(windows).alias("windows")))


def total_amount_as_of(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per request: accepted total of its method over rows timed at or before it;
    0.0 for an unknown method or when there are none.

    Accepted amounts are summed per (method, record time), then merged with the
    requests into one time line per method.  The line is cut by minute: inside a
    (method, minute) a running sum ordered by time (rows before requests at equal
    times) gives the minute's part, and a running sum over the per-minute totals
    gives the part of all earlier minutes.  Both tables are bounded by the time
    resolution and the request count, not by the number of payments.
    """
    # Materialized once: both the per-minute offsets and the request rows are
    # derived from it, so the input is decoded and aggregated a single time.
    per_ts = materialize(accepted.groupBy("paymentMethod", "record_ts")
                         .agg(F.sum(exact_amount(F.col("amount"))).alias("_v"),
                              F.sum(other_amount(F.col("amount"))).alias("_o")))
    rows = per_ts.select(
        F.col("paymentMethod").alias("method"), F.col("record_ts").alias("_t"),
        F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("request_id"), "_v", "_o")
    req = requests.select(
        requested_method().alias("method"), F.col("requested_at").alias("_t"),
        F.lit(1).alias("_kind"), "request_id", F.lit(0).cast(EXACT).alias("_v"),
        F.lit(None).cast("double").alias("_o"))
    line = rows.unionByName(req).withColumn("_minute", minute_start(F.col("_t")))
    inside = (Window.partitionBy("method", "_minute").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    line = line.withColumn("_in", F.sum("_v").over(inside)).withColumn("_o_in", F.sum("_o").over(inside))
    minutes = line.groupBy("method", "_minute").agg(F.sum("_v").alias("_m"), F.sum("_o").alias("_o_m"))
    earlier = (Window.partitionBy("method").orderBy("_minute")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = minutes.select("method", "_minute", F.sum("_m").over(earlier).alias("_before"),
                             F.sum("_o_m").over(earlier).alias("_o_before"))
    answers = (line.where(F.col("_kind") == 1)
               .join(broadcast_if_small(offsets), ["method", "_minute"], "left"))
    total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    other = whole_amount(F.col("_o_before"), F.col("_o_in"))
    return answers.select("request_id", "method", whole_amount(total, other).alias("totalAmount"))
