"""The whole routing job over a batch of feed rows.

Decodes both feeds, validates payloads, unifies, routes every row (quarantine,
dead_letter, card, gpay), flags late accepted rows, and writes the outputs:

    quarantine/   empty and malformed records with the reason
    dead_letter/  failed rows, unified schema, original key
    unified/      accepted rows, unified schema, original key
    card/ gpay/   accepted rows of each method
    late/         accepted rows that missed their window (side output)
    routes/       seq, source, route, late for every feed row
    minutes/      per method and minute: accepted, counted and failed rows and the
                  parts of the accepted amount; totals and counts are read from it

The batch job first stages the decoded rows in ``_routed/`` (partitioned by
route), so payloads are parsed once and every output reads only its routes.

The same routine serves the stream job, one micro-batch at a time: there every output is
partitioned by ``batch_id`` and written with dynamic partition overwrite, so a replayed
batch replaces exactly what it wrote before.  What a batch adds to the minutes goes to
``changes/``, from where a streaming aggregation keeps ``minutes/`` current.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrail.config import prepare_session
from payrail.functions.money import EXACT, amount_part, amount_range, total_of_parts
from payrail.functions.timefmt import plus_seconds
from payrail.operators import decode as D
from payrail.operators.aggregates import failure_share
from payrail.operators.materialize import broadcast_if_small
from payrail.operators.reports import total_amount_by_user
from payrail.operators.routing import route
from payrail.operators.sketches import approx_distinct_users
from payrail.operators.windows import assign_record_time, window_close_seq
from payrail.schemas import (QUARANTINE_COLUMNS, ROUTE_CARD, ROUTE_DEAD_LETTER, ROUTE_GPAY,
                             ROUTE_QUARANTINE, UNIFIED_COLUMNS, UNIFIED_SCHEMA, WINDOW_SECONDS)
from payrail.sinks.outputs import read_current, read_if_exists, write_current, write_table
from payrail.sources.feeds import read_feed

#: Rows of one size range of amounts in one minute (see payrail.functions.money).
MINUTE_KEYS = ["paymentMethod", "windowStart", "amountRange"]
MINUTE_SUMS = ["accepted", "counted", "failed", "amountPart"]
MINUTE_SCHEMA = ("paymentMethod string, windowStart timestamp, amountRange int, "
                 f"accepted bigint, counted bigint, failed bigint, amountPart {EXACT}")

ROW_OUTPUTS = {
    "quarantine": "source string, seq bigint, key string, value string, record_ts timestamp, reason string",
    **dict.fromkeys(["dead_letter", "unified", "card", "gpay"], UNIFIED_SCHEMA),
    "late": "seq bigint, paymentMethod string, windowStart timestamp, record_ts timestamp",
    "routes": "seq bigint, source string, route string, late boolean",
}


def routed_rows(classified: DataFrame) -> DataFrame:
    """Classified rows with ``route`` and record-time windows."""
    return assign_record_time(classified.withColumn("route", route()))


def flag_late_with_clock(accepted: DataFrame, clock: int | None, sequenced: bool = True) -> DataFrame:
    """Late flag for accepted rows of one batch, given the clock (largest accepted
    record time, epoch microseconds) of all earlier batches, which all hold
    smaller seqs."""
    earlier = (F.unix_micros("windowEnd") <= F.lit(clock)) if clock is not None else F.lit(False)
    if not sequenced:
        return accepted.withColumn("late", earlier)
    close = broadcast_if_small(window_close_seq(accepted.select("seq", "windowStart")))
    within = F.coalesce(F.col("seq") > F.col("closeSeq"), F.lit(False))
    return (accepted.join(close, "windowStart", "left")
            .withColumn("late", earlier | within).drop("closeSeq"))


def minute_changes(flagged: DataFrame, failed: DataFrame) -> DataFrame:
    """What accepted rows with a late flag and failed rows add to the minutes."""
    amount = F.col("amount")
    rows = flagged.select("paymentMethod", "windowStart", "amount", (~F.col("late")).alias("_counted"), F.lit(False).alias("_failed"))
    rows = rows.unionByName(failed.select("paymentMethod", "windowStart", F.lit(None).cast("double").alias("amount"),
                                          F.lit(False).alias("_counted"), F.lit(True).alias("_failed")))
    return rows.groupBy("paymentMethod", "windowStart", amount_range(amount).alias("amountRange")).agg(
        F.count_if(~F.col("_failed")).alias("accepted"), F.count_if("_counted").alias("counted"),
        F.count_if("_failed").alias("failed"), F.sum(amount_part(amount)).alias("amountPart"))


def process_routed(routed: DataFrame, out_dir: str, batch_id: int | None = None,
                   clock: int | None = None, sequenced: bool = True) -> int | None:
    """Write every output for one batch of routed rows; return the new clock.

    Rows that are not ``sequenced`` have no order within the batch, so only the clock of
    earlier batches makes them late.

    ``routed`` should be persisted or staged by the caller: it is read by every output.
    """
    spark = routed.sparkSession

    def write(output: tuple[str, DataFrame]) -> None:
        name, df = output
        if batch_id is None:
            write_table(df, f"{out_dir}/{name}")
        else:
            write_table(df.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/{name}", ["batch_id"])

    accepted = routed.where(F.col("route").isin(ROUTE_CARD, ROUTE_GPAY))
    failed = routed.where(F.col("route") == ROUTE_DEAD_LETTER)
    # Only the columns the late side output, the routes and the minutes need are
    # kept, so the persisted rows are a narrow slice of the accepted rows.
    narrow = accepted.select("seq", "source", "route", "paymentMethod", "record_ts",
                             "windowStart", "windowEnd", "amount")
    flagged = flag_late_with_clock(narrow, clock, sequenced).persist(StorageLevel.MEMORY_AND_DISK)

    others = (routed.where(~F.col("route").isin(ROUTE_CARD, ROUTE_GPAY))
              .select("seq", "source", "route", F.lit(None).cast("boolean").alias("late")))
    unified = accepted.select("route", *UNIFIED_COLUMNS)
    outputs = {
        "routes": others.unionByName(flagged.select("seq", "source", "route", "late")),
        "late": flagged.where(F.col("late")).select("seq", "paymentMethod", "windowStart", "record_ts"),
        "quarantine": (routed.where(F.col("route") == ROUTE_QUARANTINE)
                       .withColumnRenamed("label", "reason").select(*QUARANTINE_COLUMNS)),
        "dead_letter": failed.select(*UNIFIED_COLUMNS),
        "unified": unified.drop("route"),
        "card": unified.where(F.col("route") == ROUTE_CARD).drop("route"),
        "gpay": unified.where(F.col("route") == ROUTE_GPAY).drop("route"),
    }
    # The outputs do not depend on each other; small ones fill the gaps of large ones.
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, outputs.items()))

    changes = minute_changes(flagged, failed)
    if batch_id is None:
        write_current(changes, f"{out_dir}/minutes")
    elif read_if_exists(spark, f"{out_dir}/changes/batch_id={batch_id}") is None:
        # The aggregation counts every file once, so a replayed batch leaves the first in
        # place.  One file appears whole or not at all; it holds a row per minute touched.
        write(("changes", changes.coalesce(1)))

    new_clock = flagged.agg(F.max(F.unix_micros("record_ts"))).first()[0]
    flagged.unpersist()
    return max((c for c in (clock, new_clock) if c is not None), default=None)


def run_routing_job(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str) -> DataFrame:
    """Run the batch job over stored feeds and return the routes table read back.

    Rerunning over the same input overwrites every output with the same rows.
    """
    prepare_session(spark)
    classified = D.classified_rows(read_feed(spark, card_path), read_feed(spark, wallet_path))
    # Payloads are parsed once: the routed rows are staged as a table partitioned
    # by route, and every output reads back only the partitions it needs.  The
    # staged table also cuts the lineage, so a lost executor re-reads files
    # instead of re-parsing JSON.
    staging = f"{out_dir}/_routed"
    write_table(routed_rows(classified), staging, partition_by=["route"], whole=True)
    process_routed(spark.read.parquet(staging), out_dir)
    return read_outputs(spark, out_dir)["routes"]


def totals_of(minutes: DataFrame) -> DataFrame:
    """The accepted total per method."""
    ranges = minutes.where("accepted > 0").groupBy("paymentMethod", "amountRange").agg(F.sum("amountPart").alias("_part"))
    return ranges.groupBy("paymentMethod").agg(total_of_parts(F.col("amountRange"), F.col("_part")).alias("totalAmount"))


def counts_of(minutes: DataFrame) -> DataFrame:
    """The counted rows per method and minute."""
    return (minutes.where("counted > 0").groupBy("paymentMethod", "windowStart").agg(F.sum("counted").alias("txCount"))
            .select("paymentMethod", "windowStart",
                    plus_seconds(F.col("windowStart"), WINDOW_SECONDS).alias("windowEnd"), "txCount"))


def read_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Current content of every output of a batch or stream job.

    Spend by user and distinct users are computed from the unified output when asked for.
    """
    out = {}
    for name, schema in ROW_OUTPUTS.items():
        rows = read_if_exists(spark, f"{out_dir}/{name}", schema)
        if rows is not None:
            out[name] = rows.drop("batch_id")
    minutes = read_current(spark, f"{out_dir}/minutes", MINUTE_SCHEMA)
    if minutes is not None:
        out["totals"] = totals_of(minutes)
        out["counts"] = counts_of(minutes)
        out["failure_rate"] = failure_share(minutes.groupBy("paymentMethod", "windowStart").agg(
            F.sum("failed").alias("failed"), F.sum("accepted").alias("accepted")))
    if "unified" in out:
        out["user_totals"] = total_amount_by_user(out["unified"])
        out["approx_users"] = approx_distinct_users(assign_record_time(out["unified"]))
    return out
