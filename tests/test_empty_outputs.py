import os

import pytest
from pyspark.sql import functions as F

from payrail.operators.decode import classified_rows
from payrail.plans.routing_job import process_routed, read_outputs, routed_rows
from payrail.schemas import ROUTE_CARD, ROUTE_DEAD_LETTER
from payrail.sources.feeds import read_feed
from payrail.streaming.job import finish, start_minutes
from tests.conftest import data_dir


@pytest.mark.parametrize("only, empty", [
    (ROUTE_CARD, ["dead_letter", "quarantine", "gpay"]),
    (ROUTE_DEAD_LETTER, ["unified", "card", "gpay", "late", "totals", "counts", "user_totals", "approx_users"]),
])
def test_outputs_without_rows_can_be_read(spark, scratch_dir, only, empty):
    """A day on which every payment was accepted, and one on which all failed."""
    root = os.path.join(data_dir(), "sf0.001")
    feeds = [read_feed(spark, f"{root}/{name}.parquet") for name in ("card_feed", "wallet_feed")]
    routed = routed_rows(classified_rows(*feeds)).where(F.col("route") == only)
    process_routed(routed, scratch_dir, batch_id=0)
    finish(start_minutes(spark, scratch_dir, f"{scratch_dir}/checkpoint"))
    outputs = read_outputs(spark, scratch_dir)
    assert len(outputs) == 12
    for name in empty:
        assert outputs[name].count() == 0 and outputs[name].columns, name
    assert outputs["routes"].count() == routed.count()
