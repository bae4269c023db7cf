"""Queries over a routing job's staged rows equal the same queries over raw feeds."""

from __future__ import annotations

import os

import pytest

from payrail.plans import queries as Q
from payrail.plans.routing_job import run_routing_job
from tests.compare import diff
from tests.conftest import data_dir

NAMES = ["total_amount_by_method", "tx_count_per_minute", "late_records", "status_breakdown",
         "routing_reconciliation", "running_total_by_method", "lookup_tx_count", "total_amount_as_of",
         "linked_payer_groups", "payload_defect_summary", "late_share_by_partition", "unified_output"]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = os.path.join(data_dir(), "odd")
    out = str(tmp_path_factory.mktemp("routed"))
    run_routing_job(spark, os.path.join(root, "card_feed.parquet"),
                    os.path.join(root, "wallet_feed.parquet"), out)
    return root, out


@pytest.mark.parametrize("name", NAMES)
def test_staged_equals_raw(spark, staged, name):
    root, out = staged
    query = getattr(Q, name)
    problem = diff(query(spark, root, staged=out).collect(), query(spark, root).collect())
    assert not problem, problem
