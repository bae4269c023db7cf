"""The routing job as resumable Structured Streaming queries.

Both feeds are read as streams with the fixed envelope schema and unioned; each
micro-batch goes through the same routine as the batch job
(payrail.plans.routing_job.process_routed) inside ``foreachBatch``:

* outputs are partitioned by ``batch_id`` and written with dynamic partition overwrite,
  so a batch replayed after a failure replaces its own rows and nothing is written twice;
* the lateness clock (largest accepted record time so far) is kept in a small
  state table, one row per batch id.  Batch N reads the clock written by batch
  N - 1, so a replay sees the same clock.  Micro-batches must arrive in seq
  order.

What each batch adds to the minutes is the input of a second query, an aggregation whose
sums Spark keeps in its state store.  It writes the current minutes, from which totals and
per-minute counts are read, as a plain table after each of its batches.

Progress (source offsets and committed batch ids) lives in the checkpoint
folder; restarting with the same folders resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrail.config import prepare_session
from payrail.functions.money import EXACT, amount_part, amount_range, total_of_parts
from payrail.operators import decode as D
from payrail.operators.routing import is_failed
from payrail.operators.sketches import approx_distinct_users
from payrail.operators.windows import assign_record_time
from payrail.plans.routing_job import MINUTE_KEYS, MINUTE_SCHEMA, MINUTE_SUMS, process_routed, routed_rows
from payrail.schemas import LABEL_OK
from payrail.sinks.outputs import read_current, write_current, write_kafka, write_table
from payrail.sources.feeds import read_feed_stream

CLOCK_TABLE = "_clock"


def classified_stream(card: DataFrame, wallet: DataFrame) -> DataFrame:
    """Both envelope streams classified and unified (label, route inputs)."""
    return D.classified_rows(card, wallet)


def _clock_before(spark: SparkSession, out_dir: str, batch_id: int):
    """The clock after the previous batch.

    Every batch writes the running clock (never smaller than the one before),
    so the previous batch's partition holds it.  Reading that one partition
    keeps the cost constant however many batches the job has run.  A failure to read
    it fails the batch, which is then retried; without the clock late rows would count.
    """
    if batch_id == 0:
        return None
    clock = spark.read.schema("clock bigint").parquet(f"{out_dir}/{CLOCK_TABLE}/batch_id={batch_id - 1}")
    return clock.agg(F.max("clock")).first()[0]


def write_routed(routed: DataFrame, out_dir: str, batch_id: int, sequenced: bool = True) -> None:
    """Write the outputs of one batch of routed rows, and the clock after it."""
    spark = routed.sparkSession
    clock = _clock_before(spark, out_dir, batch_id)
    new_clock = process_routed(routed, out_dir, batch_id=batch_id, clock=clock, sequenced=sequenced)
    write_table(spark.createDataFrame([(batch_id, new_clock)], "batch_id bigint, clock bigint"),
                f"{out_dir}/{CLOCK_TABLE}", ["batch_id"])


def make_batch_writer(out_dir: str, kafka_bootstrap: str | None = None, sequenced: bool = True):
    """The foreachBatch function writing one micro-batch's outputs.

    With ``kafka_bootstrap`` the routed rows are also published to the output topics; a
    replayed batch publishes its records again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepare_session(batch.sparkSession)
        routed = routed_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_routed(routed, out_dir, batch_id, sequenced)
            if kafka_bootstrap:
                write_kafka(routed, kafka_bootstrap)
        finally:
            routed.unpersist()

    return write_batch


def _started(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait until the query ends; raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keep_current(rows: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Write the result of a streaming aggregation to ``path`` after each batch, whole."""
    prepare_session(rows.sparkSession)
    writer = (rows.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: write_current(batch, path, batch_id)))
    return _started(writer, available_now, processing_time)


def start_minutes(spark: SparkSession, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Keep the minutes current from what the batches of a stream job add to them."""
    changes = f"{out_dir}/changes"
    # The stream needs the folder before the first batch has written to it.
    spark.createDataFrame([], f"{MINUTE_SCHEMA}, batch_id int").write.mode("append").partitionBy("batch_id").parquet(changes)
    minutes = (spark.readStream.schema(MINUTE_SCHEMA).parquet(changes).groupBy(*MINUTE_KEYS)
               .agg(*[F.sum(c).cast(kind).alias(c) for c, kind in zip(MINUTE_SUMS, ["bigint"] * 3 + [EXACT])]))
    return keep_current(minutes, f"{out_dir}/minutes", f"{checkpoint_dir}/minutes", available_now, processing_time)


def start_stream_job(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str,
                     checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None,
                     processing_time: str | None = None, sequenced: bool = True) -> StreamingQuery:
    """Start routing over two landing folders (or globs) of feed files.

    With ``sequenced`` unset, seq is not read: a row is late when an earlier batch had
    a payment at or past its window's end.  ``start_minutes`` keeps totals and counts.
    """
    prepare_session(spark)
    card = read_feed_stream(spark, card_path, max_files_per_trigger)
    wallet = read_feed_stream(spark, wallet_path, max_files_per_trigger)
    if not sequenced:
        card, wallet = (feed.withColumn("seq", F.lit(None).cast("bigint")) for feed in (card, wallet))
    writer = (classified_stream(card, wallet).writeStream.foreachBatch(make_batch_writer(out_dir, sequenced=sequenced))
              .option("checkpointLocation", checkpoint_dir))
    return _started(writer, available_now, processing_time)


def run_stream_job(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int | None = None,
                   sequenced: bool = True) -> None:
    """Process everything available now, then stop (resumable with the same folders)."""
    finish(start_stream_job(spark, card_path, wallet_path, out_dir, checkpoint_dir,
                            max_files_per_trigger=max_files_per_trigger, sequenced=sequenced))
    finish(start_minutes(spark, out_dir, checkpoint_dir))


def start_kafka_stream_job(spark: SparkSession, bootstrap_servers: str, out_dir: str,
                           checkpoint_dir: str, publish: bool = True,
                           processing_time: str = "30 seconds",
                           sequenced: bool = False, max_offsets_per_trigger: int = 10_000_000) -> StreamingQuery:
    """The stream job over the two input topics, optionally publishing the output
    topics as well as writing the Parquet outputs.

    Offsets only order one partition.  So rows are late only by what earlier batches
    held, unless ``sequenced`` says that every record has a producer sequence, shared by
    both topics, in a ``seq`` header.  The tests have no broker to run this against.
    """
    from payrail.schemas import TOPIC_CARD, TOPIC_GPAY
    from payrail.sources.feeds import read_kafka_feed

    prepare_session(spark)
    card = read_kafka_feed(spark, bootstrap_servers, TOPIC_CARD, max_offsets_per_trigger=max_offsets_per_trigger)
    wallet = read_kafka_feed(spark, bootstrap_servers, TOPIC_GPAY, max_offsets_per_trigger=max_offsets_per_trigger)
    writer = make_batch_writer(out_dir, bootstrap_servers if publish else None, sequenced)
    return (classified_stream(card, wallet).writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=processing_time).start())


def _accepted_stream(spark: SparkSession, card_path: str, wallet_path: str) -> DataFrame:
    feeds = [read_feed_stream(spark, path) for path in (card_path, wallet_path)]
    return classified_stream(*feeds).where((F.col("label") == LABEL_OK) & ~is_failed())


def run_user_totals(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep accepted spend and payments per user and method current; return the table."""
    amount = F.col("amount")
    sums = (_accepted_stream(spark, card_path, wallet_path)
            .groupBy("userId", "paymentMethod", amount_range(amount).alias("amountRange"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(amount_part(amount)).cast(EXACT).alias("amountPart")))
    finish(keep_current(sums, out_dir, checkpoint_dir))
    current = read_current(spark, out_dir, f"userId string, paymentMethod string, amountRange int, payments bigint, amountPart {EXACT}")
    return current.groupBy("userId", "paymentMethod").agg(
        F.sum("payments").alias("txCount"), total_of_parts(F.col("amountRange"), F.col("amountPart")).alias("totalAmount"))


def run_distinct_users(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep estimated distinct users per method and minute current; return the table."""
    users = approx_distinct_users(assign_record_time(_accepted_stream(spark, card_path, wallet_path)))
    finish(keep_current(users, out_dir, checkpoint_dir))
    return read_current(spark, out_dir, "paymentMethod string, windowStart timestamp, approxUsers double")


def start_watermark_counts(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str,
                           checkpoint_dir: str, delay: str = "0 seconds",
                           available_now: bool = True) -> StreamingQuery:
    """Per-minute counts with Spark's event-time watermark instead of the
    arrival-order rule: rows older than the watermark are dropped by the state
    store.  Update mode emits every changed window; each batch's updates are
    written under its batch id and the latest value per window wins."""
    prepare_session(spark)
    counts = (_accepted_stream(spark, card_path, wallet_path).withWatermark("record_ts", delay)
              .groupBy("paymentMethod", F.window("record_ts", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("txCount"))
              .select("paymentMethod", F.col("w.start").alias("windowStart"),
                      F.col("w.end").alias("windowEnd"), "txCount"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/watermark_counts"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_watermark_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest count per (method, window) from the update log."""
    from pyspark.sql import Window

    log = spark.read.parquet(f"{out_dir}/watermark_counts")
    latest = Window.partitionBy("paymentMethod", "windowStart").orderBy(F.col("batch_id").desc())
    return (log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("paymentMethod", "windowStart", "windowEnd", "txCount"))
