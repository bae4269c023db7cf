"""What producers really send: the fields of their payloads, and their clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.payload import is_single_object, wrapped_payload
from payrail.schemas import CARD_COLUMNS, GPAY_COLUMNS, SOURCE_CARD

_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def payload_field_drift(envelope: DataFrame, source: str) -> DataFrame:
    """Per top-level field and JSON type: payloads that have it, and the first and last seq.

    Only payloads that are one JSON object count.  Type 'absent' stands for objects
    without a field that the decoder takes.  A map keeps a field that is given twice.
    """
    known = F.array(*[F.lit(c) for c in (CARD_COLUMNS if source == SOURCE_CARD else GPAY_COLUMNS)])
    objects = (envelope.select("seq", "value", F.explode(F.array(wrapped_payload(F.col("value")))).alias("_parsed"))
               .where(is_single_object(F.col("_parsed")))
               .select("seq", F.map_entries(F.from_json("value", "map<string,variant>")).alias("_fields")))

    def json_type(value):
        name = F.schema_of_variant(value)
        kind = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
        for variant_type, label in _JSON_TYPES.items():
            kind = kind.when(name == variant_type, label)
        return F.coalesce(kind.otherwise("number"), F.lit("null"))

    found = F.transform("_fields", lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("jsonType")))
    missing = F.transform(F.array_except(known, F.transform("_fields", lambda e: e["key"])),
                          lambda name: F.struct(name.alias("field"), F.lit("absent").alias("jsonType")))
    return (objects.select("seq", F.explode(F.concat(F.array_distinct(found), missing)).alias("_f"))
            .groupBy(F.lit(source).alias("source"), "_f.field", "_f.jsonType")
            .agg(F.count(F.lit(1)).alias("payloads"), F.min("seq").alias("firstSeq"), F.max("seq").alias("lastSeq"))
            .select("source", "field", "jsonType", "payloads", F.array_contains(known, F.col("field")).alias("known"),
                    "firstSeq", "lastSeq"))


def producer_clock_report(flagged: DataFrame, producers: DataFrame) -> DataFrame:
    """Per producer: late payments, those lost to a fast clock, and whose clock it was.

    ``flagged`` are accepted rows with ``late`` and ``closeSeq``, the seq of the payment
    that closed their window.  A late payment is lost when the broker had it before its
    window's end.
    """
    sent = flagged.join(producers.select("seq", "producer_id", "appended_at"), "seq", "left")
    lost = F.col("late") & F.coalesce(F.col("appended_at") < F.col("windowEnd"), F.lit(False))
    skew = (F.unix_micros("record_ts") - F.unix_micros("appended_at")) / 1000
    own = sent.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if("late").alias("late"), F.count_if(lost).alias("lost"),
        F.lit(0).cast("bigint").alias("lossesCaused"), F.count_if(skew > 0).alias("aheadRows"),
        F.avg(skew).alias("avgSkewMs"), F.max(skew).alias("maxSkewMs"))
    closers = sent.where(lost).groupBy(F.col("closeSeq").alias("seq")).agg(F.count(F.lit(1)).alias("_lost"))
    caused = (closers.join(producers.select("seq", "producer_id"), "seq", "left")
              .groupBy("producer_id").agg(F.sum("_lost").alias("lossesCaused")))
    counts = ["accepted", "late", "lost", "lossesCaused", "aheadRows"]
    return (own.unionByName(caused, allowMissingColumns=True).groupBy("producer_id")
            .agg(*[F.sum(c).alias(c) for c in counts],
                 F.max("avgSkewMs").alias("avgSkewMs"), F.max("maxSkewMs").alias("maxSkewMs")))
