"""Running (cumulative) sums in arrival order, distributed.

A running sum partitioned by payment method alone would give one task per
method at any data size.  Instead:

1. rows are pre-aggregated per (keys, seq), so copies of a record, which share
   seq and include each other, collapse to one row however many there are;
2. seq is cut into equal-depth ranges (buckets) from approximate quantiles;
3. a running sum is taken inside each (keys, bucket);
4. bucket totals (a small table) get an exclusive running sum per key, the
   offset of each bucket;
5. offset + in-bucket sum is joined back to the rows by (keys, seq).

Step 5 is a shuffle join whose hot keys, if any, adaptive execution splits.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrail.operators.materialize import broadcast_if_small, materialize


def seq_buckets(df: DataFrame, seq: str = "seq", buckets: int | None = None) -> list[float]:
    """Equal-depth split points of ``seq`` for Bucketizer (first -inf, last +inf)."""
    spark = df.sparkSession
    if buckets is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(16, min(4 * parts, 8192))
    probs = [i / buckets for i in range(1, buckets)]
    points = df.select(F.col(seq).cast("double").alias(seq)).approxQuantile(seq, probs, 1.0 / (4 * buckets))
    inner = sorted(set(p for p in points if p is not None)) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def with_bucket(df: DataFrame, splits: list[float], seq: str = "seq", out: str = "_bucket") -> DataFrame:
    """Bucket number of ``seq``; non-decreasing in seq, equal seqs share a bucket."""
    df = df.withColumn("_seq_d", F.col(seq).cast("double"))
    b = Bucketizer(splits=splits, inputCol="_seq_d", outputCol=out)
    return b.transform(df).drop("_seq_d").withColumn(out, F.col(out).cast("int"))


def running_sum(per_seq: DataFrame, keys: list[str], value: str, out: str,
                splits: list[float], seq: str = "seq") -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``seq`` order over a table with one
    row per (keys, seq).  Returns keys, seq, out."""
    b = with_bucket(per_seq, splits, seq)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(seq)
    b = b.withColumn(value, F.coalesce(value, F.lit(0))).withColumn("_in", F.sum(value).over(inside))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast(totals.schema["_total"].dataType)
    offsets = totals.select(*keys, "_bucket",
                            F.coalesce(F.sum("_total").over(before), zero).alias("_offset"))
    offsets = broadcast_if_small(offsets)
    return (b.join(offsets, [*keys, "_bucket"])
            .select(*keys, seq, (F.col("_offset") + F.col("_in")).alias(out)))


def running_by_seq(rows: DataFrame, keys: list[str], value_expr, out: str,
                   splits: list[float] | None = None) -> DataFrame:
    """Per (keys, seq): the running sum of ``value_expr`` over rows of the same keys
    with seq at most this seq (copies included)."""
    per_seq = materialize(rows.groupBy(*keys, "seq").agg(F.sum(value_expr).alias("_v")))
    if splits is None:
        splits = seq_buckets(per_seq)
    return running_sum(per_seq, keys, "_v", out, splits)
