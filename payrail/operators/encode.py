"""Rendering unified rows as output JSON records, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrail.functions.timefmt import iso_instant
from payrail.schemas import (ROUTE_CARD, ROUTE_DEAD_LETTER, ROUTE_GPAY, TOPIC_CARD_OUT, TOPIC_DEAD_LETTER,
                             TOPIC_GPAY_OUT, TOPIC_UNIFIED, UNIFIED_FIELDS, UNIFIED_PAYLOAD_SCHEMA)

#: The topics that rows of each route are sent to; quarantined rows go to none.
TOPICS = {ROUTE_DEAD_LETTER: [TOPIC_DEAD_LETTER], ROUTE_CARD: [TOPIC_UNIFIED, TOPIC_CARD_OUT],
          ROUTE_GPAY: [TOPIC_UNIFIED, TOPIC_GPAY_OUT]}


def unified_json() -> Column:
    payload = F.struct(*[
        (iso_instant(F.col(c)) if c == "timestamp" else F.col(c)).alias(c)
        for c in UNIFIED_FIELDS])
    return F.to_json(payload, {"ignoreNullFields": "false"})


def output_records(routed: DataFrame, *keep: str) -> DataFrame:
    """topic, key, value and timestamp of the records that routed rows are sent out as, a
    row for each topic, with the columns to ``keep``."""
    topics = F.create_map(*[c for route, names in TOPICS.items() for c in (F.lit(route), F.array(*map(F.lit, names)))])
    sent = routed.select(F.try_element_at(topics, F.col("route")).alias("_topics"), "key", unified_json().alias("value"),
                         F.col("record_ts").alias("timestamp"), *keep)
    return sent.select(F.explode("_topics").alias("topic"), "key", "value", "timestamp", *keep)


def encode_unified(df: DataFrame) -> DataFrame:
    """seq, key (original record key, null kept), value: a JSON object with exactly
    the eight unified fields; null fields are written as null and the timestamp
    as ISO-8601 UTC text (fraction omitted when zero)."""
    return df.select("seq", "key", unified_json().alias("value"))


def decode_unified(encoded: DataFrame) -> DataFrame:
    """Parse output records back into the eight unified fields."""
    return encoded.select("seq", "key",
                          F.from_json("value", UNIFIED_PAYLOAD_SCHEMA).alias("_u")).select(
        "seq", "key", "_u.*")


def roundtrip_differences(accepted: DataFrame) -> DataFrame:
    """Rows and fields that do not survive encode then decode unchanged.

    Each row is compared with its own re-decoded copy in the same projection, so
    no join on (possibly repeated) seq is needed.
    """
    back = accepted.select("seq", *UNIFIED_FIELDS,
                           F.from_json(unified_json(), UNIFIED_PAYLOAD_SCHEMA).alias("_back"))
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_back")[c]), F.lit(c)) for c in UNIFIED_FIELDS])
    return (back.select("seq", F.explode(F.array_compact(diffs)).alias("field")))
