"""Output writers.

Outputs are Parquet folders written with ``overwrite`` (whole folder) or dynamic
partition overwrite (partitioned folders), so rerunning a job over the same input
leaves the same content.  Kafka output encodes rows as keyed JSON records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrail.operators.encode import output_records


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                whole: bool = False) -> None:
    """Write ``df`` to ``path``, replacing what an earlier run wrote there.

    With ``partition_by``, only the partitions present in ``df`` are replaced, unless
    ``whole`` is set.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if whole else "dynamic")
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``; None when nothing has been written there yet.

    With a schema, a table that was written without rows is an empty table.
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as problem:
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_current(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Replace a table that others read meanwhile.

    Batches take turns between two folders, so the rows of the batch before stay readable
    while new ones are written.  Without a batch, the whole table is replaced.
    """
    number = batch_id or 0
    write_table(rows.withColumn("batch", F.lit(number)).withColumn("turn", F.lit(number % 2)), path, ["turn"],
                whole=batch_id is None)


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows that the last batch wrote with ``write_current``; None before the first."""
    table = read_if_exists(spark, path, f"{schema}, batch bigint")
    if table is None:
        return None
    return table.where(F.col("batch") == F.lit(table.agg(F.max("batch")).first()[0])).drop("batch", "turn")


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write an output and return it read back, with the same schema."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)


def write_kafka(routed: DataFrame, bootstrap_servers: str) -> None:
    """Write routed rows as keyed JSON records to their output topics (at-least-once)."""
    (output_records(routed).drop("timestamp")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())
