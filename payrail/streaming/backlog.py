"""Work off a backlog of both feeds in bounded batches, in arrival order.

File streams cut each feed by files, so two feeds that have waited for hours would not
arrive in one common order.  Here all rows are decoded and staged in seq order first.  Then
the limits of all batches are set, as seq values that hold for both feeds, and written down;
each batch reads the staged rows between its limits.  The scan skips the row groups outside
them, however the feeds were stored.

The batches are those of the stream job: same outputs, same lateness clock.  A restart
finds the staged rows, the limits and the last finished batch, and goes on after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrail.config import prepare_session
from payrail.operators import decode as D
from payrail.operators.materialize import materialize
from payrail.plans.routing_job import routed_rows
from payrail.schemas import ROUTE_CARD, ROUTE_DEAD_LETTER, ROUTE_GPAY, ROUTE_QUARANTINE
from payrail.sinks.outputs import read_if_exists, read_table, write_table
from payrail.sources.feeds import read_feed
from payrail.streaming.job import CLOCK_TABLE, finish, start_minutes, write_routed

LIMITS = "batch bigint, firstSeq bigint, lastSeq bigint"
DEFAULT_BATCHES = 8


def batch_limits(seqs: DataFrame, max_records: int | None = None) -> DataFrame:
    """batch, firstSeq and lastSeq, so that every batch but the last has ``max_records``
    different seqs.  By default there are eight batches.

    Seqs are dealt to partitions by range and numbered there; the sizes of the partitions
    before give each its first number.
    """
    ranked = materialize(seqs.select("seq").distinct().repartitionByRange("seq").withColumn("_part", F.spark_partition_id()))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    if max_records is None:
        max_records = max(1, -(-ranked.count() // DEFAULT_BATCHES))
    # One row per partition.
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy("seq")) - 1
    return (ranked.join(before, "_part").select("seq", F.floor(number / max_records).alias("batch"))
            .groupBy("batch").agg(F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq")))


def stage_in_order(spark: SparkSession, feeds: list[DataFrame], path: str) -> None:
    """Write the routed rows of both feeds, by route and in seq order.

    The feeds are put in order before they are decoded: finding the ranges reads them twice.
    """
    routed = routed_rows(D.classified_rows(*[feed.repartitionByRange("seq") for feed in feeds]))
    write_table(routed.sortWithinPartitions("route", "seq"), path, ["route"], whole=True)


def catch_up(spark: SparkSession, card_path: str, wallet_path: str, out_dir: str, checkpoint_dir: str,
             max_records: int | None = None, stop_after: int | None = None) -> None:
    """Route all rows of both feeds in batches of at most ``max_records`` records.

    ``stop_after`` ends the run after so many batches; calling again goes on from there.
    """
    prepare_session(spark)
    feeds = [read_feed(spark, path, spread=False) for path in (card_path, wallet_path)]
    staging = f"{out_dir}/_routed"
    limits = read_if_exists(spark, f"{out_dir}/_limits", LIMITS)
    if limits is None:
        stage_in_order(spark, feeds, staging)
        seqs = feeds[0].select("seq").unionByName(feeds[1].select("seq"))
        write_table(batch_limits(seqs, max_records).coalesce(1), f"{out_dir}/_limits")
        limits = read_table(spark, f"{out_dir}/_limits", LIMITS)
    clock = read_if_exists(spark, f"{out_dir}/{CLOCK_TABLE}")
    done = -1 if clock is None else clock.agg(F.max("batch_id")).first()[0]
    routed = read_table(spark, staging, routed_rows(D.classified_rows(*feeds)).schema)
    # One row per batch.
    for batch in limits.where(F.col("batch") > done).orderBy("batch").collect()[:stop_after]:
        write_routed(routed.where(F.col("seq").between(batch.firstSeq, batch.lastSeq)), out_dir, batch.batch)
    finish(start_minutes(spark, out_dir, checkpoint_dir))


def batch_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per finished batch: its limits, and its rows by route."""
    schema = "seq bigint, source string, route string, late boolean, batch_id int"
    routes = read_if_exists(spark, f"{out_dir}/routes", schema)
    if routes is None:
        return spark.createDataFrame([], f"{LIMITS}, rows bigint, quarantined bigint, deadLetters bigint, accepted bigint, late bigint")
    return routes.groupBy(F.col("batch_id").cast("bigint").alias("batch")).agg(
        F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("route") == ROUTE_QUARANTINE).alias("quarantined"),
        F.count_if(F.col("route") == ROUTE_DEAD_LETTER).alias("deadLetters"),
        F.count_if(F.col("route").isin(ROUTE_CARD, ROUTE_GPAY)).alias("accepted"), F.count_if("late").alias("late"))
