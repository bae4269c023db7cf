"""Queries that run the batch or stream job over a data root and read back an output.

The stream queries read the stored feeds as file streams (each stored table is
one stream source), run the stream job until everything available is processed,
and return the requested output of that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrail.config import new_work_dir, prepare_session
from payrail.plans.live_lookups import answer_requests
from payrail.plans.routing_job import read_outputs, run_routing_job
from payrail.sources.feeds import CARD_TABLE, WALLET_TABLE, feed_path, stream_path
from payrail.streaming.backlog import batch_report, catch_up
from payrail.streaming.job import (read_watermark_counts, run_distinct_users, run_stream_job, run_user_totals,
                                   start_watermark_counts)


def payment_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch job; seq, source, route, late for every feed row."""
    out = new_work_dir(spark, "routing-job")
    return run_routing_job(spark, feed_path(root, CARD_TABLE), feed_path(root, WALLET_TABLE), out)


def _run_stream(spark: SparkSession, root: str, sequenced: bool = True) -> str:
    """Run the stream job over both feeds and return its output folder."""
    prepare_session(spark)
    work = new_work_dir(spark, "stream-job")
    run_stream_job(spark, stream_path(root, CARD_TABLE), stream_path(root, WALLET_TABLE),
                   f"{work}/out", f"{work}/checkpoint", sequenced=sequenced)
    return f"{work}/out"


def _stream_outputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_outputs(spark, _run_stream(spark, root))


def _run_aggregate(spark: SparkSession, root: str, run) -> DataFrame:
    prepare_session(spark)
    work = new_work_dir(spark, run.__name__)
    return run(spark, stream_path(root, CARD_TABLE), stream_path(root, WALLET_TABLE), f"{work}/table", f"{work}/checkpoint")


def live_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Both request tables answered from the totals and counts that the stream keeps."""
    requests = [spark.read.parquet(feed_path(root, name)) for name in ("total_requests", "count_requests")]
    return answer_requests(spark, _run_stream(spark, root), *requests)


def unsequenced_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute counts of a stream whose records have no order across partitions."""
    return read_outputs(spark, _run_stream(spark, root, sequenced=False))["counts"].select(
        "paymentMethod", "windowStart", "txCount")


def backlog_catchup_job(spark: SparkSession, root: str, max_records: int | None = None) -> DataFrame:
    """Route both feeds in bounded batches in arrival order, as after an outage; a row per batch."""
    work = new_work_dir(spark, "backlog")
    catch_up(spark, feed_path(root, CARD_TABLE), feed_path(root, WALLET_TABLE), f"{work}/out", f"{work}/checkpoint", max_records)
    return batch_report(spark, f"{work}/out")


def payment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream job over both feeds; seq, source, route, late for every feed row."""
    return _stream_outputs(spark, root)["routes"]


def stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-method accepted totals kept by the stream job."""
    return _stream_outputs(spark, root)["totals"]


def stream_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute counts kept by the stream job under the arrival-order lateness rule."""
    return _stream_outputs(spark, root)["counts"]


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter output written by the stream job."""
    return _stream_outputs(spark, root)["dead_letter"]


def stream_accepted_outputs(spark: SparkSession, root: str) -> DataFrame:
    """The unified output written by the stream job (card and wallet outputs beside it)."""
    return _stream_outputs(spark, root)["unified"]


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Empty and malformed records set aside by the stream job, which keeps running."""
    return _stream_outputs(spark, root)["quarantine"]


def stream_late_records(spark: SparkSession, root: str) -> DataFrame:
    """The late-record side output of the stream job."""
    return _stream_outputs(spark, root)["late"]


def stream_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted spend and row count per user and method, kept by a streaming aggregation."""
    return _run_aggregate(spark, root, run_user_totals)


def stream_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Failed share per method and minute kept by the stream job."""
    return _stream_outputs(spark, root)["failure_rate"]


def stream_approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per method and minute, kept by a streaming aggregation."""
    return _run_aggregate(spark, root, run_distinct_users)


def stream_counts_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute counts of accepted rows with event-time watermark lateness."""
    prepare_session(spark)
    work = new_work_dir(spark, "watermark-counts")
    q = start_watermark_counts(spark, stream_path(root, CARD_TABLE), stream_path(root, WALLET_TABLE),
                               f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_watermark_counts(spark, f"{work}/out")


def stream_totals_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per method, the accepted total as it stood after each micro-batch of a stream run.

    A running sum over the batches of what each added.  The last batch's values equal
    the batch totals; earlier rows show how the totals grew, for auditing a run.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from payrail.functions.money import part_value, whole_amount

    size, part = F.col("amountRange"), F.col("amountPart")
    changes = (spark.read.parquet(f"{_run_stream(spark, root)}/changes").groupBy("batch_id", "paymentMethod")
               .agg(F.sum(F.when(size.isNull(), part)).alias("_exact"), F.sum(part_value(size, part)).alias("_other")))
    upto = Window.partitionBy("paymentMethod").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("batch_id", "paymentMethod",
                          whole_amount(F.sum("_exact").over(upto), F.sum("_other").over(upto)).alias("totalAmount"))
