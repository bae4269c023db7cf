"""Feed readers.

A feed is one row per delivered message: the envelope columns ``seq`` (arrival
order across both feeds), ``key``, ``value`` (the JSON payload, unparsed) and
``record_ts`` (producer time, which drives windows).  Stored feeds are Parquet
tables with a fixed schema; live feeds are Kafka topics or a landing folder read
as a stream.  Nothing here parses the payload, so broken records pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.schemas import FEED_SCHEMA

CARD_TABLE = "card_feed"
WALLET_TABLE = "wallet_feed"


def feed_path(root: str, table: str) -> str:
    """Location of a stored table under a data root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_path(root: str, table: str) -> str:
    """Location of a stored table for a file stream.

    File streams need a folder or a glob.  Bracketing the first letter turns the
    table's own name into a glob that matches exactly that table, whether it is a
    single file or a folder of part files.
    """
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def read_feed(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Read a stored feed with the fixed envelope schema (never inferred).

    Payload parsing is the costly step and runs in the scan's tasks.  A large
    table has far more splits than the cluster has cores, but a small table
    stored as a few unsplittable files would parse on a few cores only; with
    ``spread`` such a table is redistributed over all cores first.
    """
    df = spark.read.schema(FEED_SCHEMA).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or glob) of feed files as a stream, fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def feed_of_records(records: DataFrame) -> DataFrame:
    """Envelope rows of records as a message broker hands them over.

    The broker's ``timestamp`` is the record time and becomes ``record_ts`` before
    decoding, so it cannot collide with the payload's ``timestamp`` field.  Offsets order
    one partition only, so ``seq`` is taken from a ``seq`` header and is null without one.
    """
    seq = F.lit(None).cast("bigint")
    if "headers" in records.columns:
        seq = F.expr("try_cast(cast(element_at(filter(headers, h -> h.key = 'seq'), 1).value as string) as bigint)")
    return records.select(
        seq.alias("seq"),
        F.col("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"),
    )


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
                    stream: bool = True, starting_offsets: str = "earliest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a Kafka topic as envelope rows."""
    reader = spark.readStream if stream else spark.read
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return feed_of_records(reader.format("kafka")
                           .option("kafka.bootstrap.servers", bootstrap_servers)
                           .option("subscribe", topic)
                           .option("startingOffsets", starting_offsets)
                           .option("includeHeaders", "true")
                           .load())
