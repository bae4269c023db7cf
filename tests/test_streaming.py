"""The stream job gives the batch results for any batching, restart and replay."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from payrail.plans import queries as Q
from payrail.plans.routing_job import read_outputs
from payrail.streaming.job import read_watermark_counts, run_stream_job, start_watermark_counts
from tests.compare import diff
from tests.conftest import data_dir

CHUNKS = 4


def stage_chunks(src_root: str, dst: str, chunks: int) -> tuple[str, str, list[list[str]]]:
    """Cut both feeds at the same seq boundaries into chunk files, oldest first."""
    card = pq.read_table(os.path.join(src_root, "card_feed.parquet"))
    gpay = pq.read_table(os.path.join(src_root, "wallet_feed.parquet"))
    seqs = sorted(set(card["seq"].to_pylist()) | set(gpay["seq"].to_pylist()))
    bounds = [seqs[len(seqs) * i // chunks] for i in range(1, chunks)]
    paths = []
    for name, table in (("card", card), ("gpay", gpay)):
        folder = os.path.join(dst, name)
        os.makedirs(folder, exist_ok=True)
        files = []
        edges = [None, *bounds, None]
        for i in range(chunks):
            mask = pc.and_(
                pc.greater_equal(table["seq"], edges[i]) if edges[i] is not None else pc.is_valid(table["seq"]),
                pc.less(table["seq"], edges[i + 1]) if edges[i + 1] is not None else pc.is_valid(table["seq"]))
            path = os.path.join(dst, f"{name}-staged-{i:03d}.parquet")
            pq.write_table(table.filter(mask), path)
            files.append(path)
        paths.append(files)
    return os.path.join(dst, "card"), os.path.join(dst, "gpay"), list(zip(*paths))


def release(chunk_files, folders, stamp):
    """Move one chunk of each feed into the landing folders, with rising mtimes."""
    for path, folder in zip(chunk_files, folders):
        target = os.path.join(folder, os.path.basename(path).replace("-staged", ""))
        os.rename(path, target)
        os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def streamed(spark, tmp_path_factory, request):
    root = os.path.join(data_dir(), request.param)
    base = str(tmp_path_factory.mktemp("stream"))
    card_dir, gpay_dir, chunks = stage_chunks(root, base, CHUNKS)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    stamp = time.time() - 1000
    # First run: two chunks, one file per trigger.
    for i in range(2):
        release(chunks[i], (card_dir, gpay_dir), stamp + i)
    run_stream_job(spark, card_dir, gpay_dir, out, ckpt, max_files_per_trigger=1)
    # Replay: forget the last committed batch, as if the job died after writing it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    # Restart with the remaining chunks, processed together in larger batches.
    for i in range(2, CHUNKS):
        release(chunks[i], (card_dir, gpay_dir), stamp + i)
    run_stream_job(spark, card_dir, gpay_dir, out, ckpt, max_files_per_trigger=2)
    return root, read_outputs(spark, out)


PAIRS = {
    "totals": Q.total_amount_by_method,
    "counts": Q.tx_count_per_minute,
    "dead_letter": Q.dead_letter_output,
    "unified": Q.unified_output,
    "card": Q.card_output,
    "gpay": Q.wallet_output,
    "quarantine": Q.payload_quarantine,
    "user_totals": Q.total_amount_by_user,
    "failure_rate": Q.failure_rate_per_minute,
}


@pytest.mark.parametrize("output", sorted(PAIRS))
def test_stream_output_equals_batch(spark, streamed, output):
    root, outputs = streamed
    got = outputs[output].select(*PAIRS[output](spark, root).columns).collect()
    want = PAIRS[output](spark, root).collect()
    problem = diff(got, want)
    assert not problem, problem


def test_replayed_changes_count_once(spark, scratch_dir):
    """The job dies after a batch was aggregated but before it was committed."""
    root = os.path.join(data_dir(), "sf0.001")
    card, wallet, chunks = stage_chunks(root, scratch_dir, 2)
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    for i, files in enumerate(chunks):
        release(files, (card, wallet), 1_000_000 + i)
        run_stream_job(spark, card, wallet, out, checkpoint)
        for commits in (f"{checkpoint}/commits", f"{checkpoint}/minutes/commits"):
            os.remove(f"{commits}/{i}")
            os.remove(f"{commits}/.{i}.crc")
    run_stream_job(spark, card, wallet, out, checkpoint)
    outputs = read_outputs(spark, out)
    assert not diff(outputs["totals"].collect(), Q.total_amount_by_method(spark, root).collect())
    assert not diff(outputs["counts"].collect(), Q.tx_count_per_minute(spark, root).collect())


def test_stream_late_rows_equal_batch(spark, streamed):
    root, outputs = streamed
    late = {(r.seq, r.paymentMethod) for r in outputs["late"].collect()}
    want = {(r.seq, r.paymentMethod) for r in Q.late_records(spark, root).collect() if r.late}
    assert late == want


def test_stream_routes_equal_batch(spark, streamed):
    from payrail.plans.stream_queries import payment_routing_job

    root, outputs = streamed
    problem = diff(outputs["routes"].collect(), payment_routing_job(spark, root).collect())
    assert not problem, problem


def test_stream_distinct_users_within_bound(spark, streamed):
    root, outputs = streamed
    exact = {(r.paymentMethod, r.windowStart): r.distinctUsers
             for r in Q.user_minute_activity(spark, root).collect()}
    for r in outputs["approx_users"].collect():
        e = exact[(r.paymentMethod, r.windowStart)]
        assert abs(r.approxUsers - e) <= max(1, 0.05 * e)


def test_watermark_counts_never_exceed_all_accepted(spark, tmp_path_factory):
    root = os.path.join(data_dir(), "sf0.001")
    base = str(tmp_path_factory.mktemp("watermark"))
    from payrail.sources.feeds import stream_path

    q = start_watermark_counts(spark, stream_path(root, "card_feed"), stream_path(root, "wallet_feed"),
                               os.path.join(base, "out"), os.path.join(base, "ckpt"))
    q.awaitTermination()
    got = {(r.paymentMethod, r.windowStart): r.txCount
           for r in read_watermark_counts(spark, os.path.join(base, "out")).collect()}
    every = {(r.paymentMethod, r.windowStart): r.txCount for r in Q.amount_per_minute(spark, root).collect()}
    assert got and all(got[k] <= every[k] for k in got)


def test_stream_totals_by_batch_end_at_batch_totals(spark):
    from payrail.plans.stream_queries import stream_totals_by_batch

    root = os.path.join(data_dir(), "sf0.001")
    rows = stream_totals_by_batch(spark, root).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        last[r.paymentMethod] = r.totalAmount
    want = {r.paymentMethod: r.totalAmount for r in Q.total_amount_by_method(spark, root).collect()}
    assert last == pytest.approx(want)
