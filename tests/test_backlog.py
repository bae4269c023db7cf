"""A backlog worked off in batches gives the results of the batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from payrail.plans import queries as Q
from payrail.plans.routing_job import read_outputs, run_routing_job
from payrail.streaming.backlog import batch_report, catch_up, stage_in_order
from payrail.sources.feeds import read_feed
from tests.compare import diff
from tests.conftest import data_dir
from tests.fixtures import write_root


@pytest.mark.parametrize("scale, max_records", [("sf0.001", None), ("odd", 3000)])
def test_batches_equal_one_run(spark, scratch_dir, scale, max_records):
    feeds = [os.path.join(data_dir(), scale, f"{name}.parquet") for name in ("card_feed", "wallet_feed")]
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    catch_up(spark, *feeds, out, checkpoint, max_records, stop_after=2)
    assert batch_report(spark, out).count() == 2
    os.rename(f"{out}/_clock/batch_id=1", f"{scratch_dir}/lost")  # as if the second batch had not ended
    catch_up(spark, *feeds, out, checkpoint, max_records=7)  # the limits are set already
    run_routing_job(spark, *feeds, f"{scratch_dir}/once")
    once, batches = read_outputs(spark, f"{scratch_dir}/once"), read_outputs(spark, out)
    assert set(once) == set(batches)
    for name in once:
        assert not diff(batches[name].collect(), once[name].collect()), name

    seqs = sorted({r.seq for r in once["routes"].collect()})
    size = max_records or -(-len(seqs) // 8)
    report = sorted(batch_report(spark, out).collect())
    assert [(r.batch, r.firstSeq, r.lastSeq) for r in report] == [
        (i, seqs[at], seqs[min(at + size, len(seqs)) - 1]) for i, at in enumerate(range(0, len(seqs), size))]
    assert sum(r.rows for r in report) == once["routes"].count()
    assert sum(r.late for r in report) == once["late"].count() > 0


def test_files_of_staged_rows_do_not_overlap(spark, scratch_dir):
    """So that each batch reads only its own part, also of feeds stored in any order."""
    feeds = [read_feed(spark, os.path.join(data_dir(), "sf0.01", f"{name}.parquet")).orderBy(F.hash("seq"))
             for name in ("card_feed", "wallet_feed")]
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(size, "4k")
    try:
        stage_in_order(spark, feeds, f"{scratch_dir}/staged")
    finally:
        spark.conf.unset(size)
    files = (spark.read.parquet(f"{scratch_dir}/staged").groupBy("source", "route", F.input_file_name())
             .agg(F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("source", "route", "first").collect())
    following = [(a, b) for a, b in zip(files, files[1:]) if a[:2] == b[:2]]
    assert following and all(a["last"] < b["first"] for a, b in following)


def test_no_backlog(spark, scratch_dir):
    from payrail.plans.stream_queries import backlog_catchup_job

    root = write_root(spark, scratch_dir, [], [])
    assert backlog_catchup_job(spark, root).count() == 0 == Q.total_amount_by_method(spark, root).count()
