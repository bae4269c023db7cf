"""Lookups answered from the tables that a stream job keeps current.

Requests may be answered while the job runs.  Totals and counts come from one table, so
both show the same batches: those finished so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.operators import lookups as L
from payrail.plans.routing_job import read_outputs


def answer_requests(spark: SparkSession, out_dir: str, total_requests: DataFrame,
                    count_requests: DataFrame) -> DataFrame:
    """kind, request_id, method, totalAmount (kind 'total') and windows (kind 'count').

    Raises LookupError while the stream job has not finished a batch.
    """
    outputs = read_outputs(spark, out_dir)
    if "totals" not in outputs:
        raise LookupError(f"no stream job has finished a batch in {out_dir}")
    totals, counts = outputs["totals"], outputs["counts"]
    total_answers = L.lookup_total_amount(total_requests, totals).select(
        F.lit("total").alias("kind"), "request_id", "method", "totalAmount",
        F.lit(None).cast("map<string,bigint>").alias("windows"))
    count_answers = L.tx_count_report(count_requests, L.lookup_tx_count(count_requests, counts)).select(
        F.lit("count").alias("kind"), "request_id", "method", F.lit(None).cast("double").alias("totalAmount"), "windows")
    return total_answers.unionByName(count_answers)
