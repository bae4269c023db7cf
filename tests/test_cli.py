"""The command-line entry point lists the queries and writes a query result."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run([sys.executable, "-m", "payrail", *args], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=600)


def test_list_names_every_query():
    out = run("list")
    assert out.returncode == 0, out.stderr
    names = {line.split(":")[0] for line in out.stdout.splitlines()}
    assert {"total_amount_by_method", "tx_count_per_minute", "payment_stream_job",
            "assign_record_time"} <= names


def test_query_writes_parquet(scratch_dir):
    target = os.path.join(scratch_dir, "totals")
    out = run("query", "total_amount_by_method", "--root", os.path.join(data_dir(), "sf0.001"),
              "--out", target)
    assert out.returncode == 0, out.stderr[-2000:]
    table = pq.read_table(target)
    assert sorted(table.column("paymentMethod").to_pylist()) == ["CARD", "GPAY"]
