"""Shared building blocks of the query plans over one data root.

A data root holds the stored feeds (card_feed, wallet_feed) and the request
tables (total_requests, count_requests), one Parquet table each.

Decoding JSON is the costly step.  When the routing job has already run over
the same feeds, pass its output folder as ``staged``: the decoded rows are
then read from its route-partitioned staging table (columnar, with partition
pruning by route) instead of parsing the payloads again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.config import prepare_session
from payrail.operators import decode as D
from payrail.operators.materialize import materialize
from payrail.operators.routing import is_failed
from payrail.operators.windows import assign_record_time, flag_late
from payrail.schemas import ROUTE_CARD, ROUTE_DEAD_LETTER, ROUTE_GPAY, UNIFIED_COLUMNS
from payrail.sources.feeds import CARD_TABLE, WALLET_TABLE, feed_path, read_feed


class Feeds:
    """Lazily built stages of the pipeline over the feeds of one data root."""

    def __init__(self, spark: SparkSession, root: str, staged: str | None = None):
        self.spark = prepare_session(spark)
        self.root = root
        self.staged = staged

    def _routed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.staged.rstrip('/')}/_routed")

    def card_envelope(self) -> DataFrame:
        return read_feed(self.spark, feed_path(self.root, CARD_TABLE))

    def wallet_envelope(self) -> DataFrame:
        return read_feed(self.spark, feed_path(self.root, WALLET_TABLE))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(feed_path(self.root, name))

    def classified(self) -> DataFrame:
        """Every feed row with source, label and unified columns."""
        if self.staged:
            return self._routed().select("source", "label", "value", "topic_partition", *UNIFIED_COLUMNS)
        return D.classified_rows(self.card_envelope(), self.wallet_envelope())

    def _staged_routes(self, *routes: str) -> DataFrame:
        return self._routed().where(F.col("route").isin(*routes)).select("source", *UNIFIED_COLUMNS)

    def valid(self) -> DataFrame:
        if self.staged:
            return self._staged_routes(ROUTE_DEAD_LETTER, ROUTE_CARD, ROUTE_GPAY)
        return D.valid_rows(self.classified())

    def accepted(self) -> DataFrame:
        if self.staged:
            return self._staged_routes(ROUTE_CARD, ROUTE_GPAY)
        return self.valid().where(~is_failed())

    def failed(self) -> DataFrame:
        if self.staged:
            return self._staged_routes(ROUTE_DEAD_LETTER)
        return self.valid().where(is_failed())

    def flagged(self, columns: list[str] | None = None) -> DataFrame:
        """Accepted rows with windowStart, windowEnd and the ``late`` flag.

        The accepted rows (only the needed columns) are materialized once, so the
        payloads are parsed once for both the per-window summary and the rows.
        """
        cols = ["seq", "paymentMethod", "record_ts"] + [
            c for c in (columns or []) if c not in ("seq", "paymentMethod", "record_ts")]
        narrow = materialize(assign_record_time(self.accepted().select(*cols)))
        return flag_late(narrow)

