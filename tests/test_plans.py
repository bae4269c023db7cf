"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from payrail.plans import queries as Q
from payrail.plans.base import Feeds
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def root():
    return os.path.join(data_dir(), "sf0.001")


def test_totals_read_only_the_payload_column(spark):
    text = plan(Q.total_amount_by_method(spark, root()))
    schemas = [line.strip() for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<value:string>" for s in schemas)


def test_payload_is_not_parsed_inside_the_label_filter(spark):
    text = plan(Q.merge_transactions(spark, root()))
    conditions = [line for line in text.splitlines() if line.strip().startswith("Condition")]
    assert conditions and not any("parseJson" in c for c in conditions)
    assert text.count("Generate") >= 2


def test_window_summary_is_broadcast(spark):
    text = plan(Q.tx_count_per_minute(spark, root()))
    assert "BroadcastHashJoin" in text


def test_time_filter_reaches_the_scan(spark):
    cut = F.to_timestamp(F.lit("2026-03-02 14:00:00"))
    text = plan(Feeds(spark, root()).valid().where(F.col("record_ts") < cut))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("LessThan(record_ts" in line for line in pushed)


def test_only_small_tables_are_broadcast(spark):
    """Decoded rows above the limit are not, however wide their payloads were."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "4k")
    try:
        text = plan(Q.running_total_by_method(spark, root()))
    finally:
        spark.conf.set(name, before)
    assert "SortMergeJoin" in text
