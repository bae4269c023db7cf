"""The routing from topic to topic: broker records in, broker records out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.config import prepare_session
from payrail.operators.decode import classified_rows
from payrail.operators.encode import output_records
from payrail.operators.routing import route
from payrail.schemas import TOPIC_CARD, TOPIC_GPAY
from payrail.sources.feeds import feed_of_records


def route_records(records: DataFrame) -> DataFrame:
    """Output records of all input records, a table or a stream: topic, key, value,
    timestamp, and the topic, partition and offset they come from.

    Each record is routed by itself, so the order of the input does not matter.  Records
    with an empty or malformed payload give none.
    """
    prepare_session(records.sparkSession)
    feed = feed_of_records(records)
    origin = {"topic": "sourceTopic", "topic_partition": "sourcePartition", "topic_offset": "sourceOffset"}
    feeds = [feed.where(F.col("topic") == topic).withColumns({new: F.col(old) for old, new in origin.items()})
             for topic in (TOPIC_CARD, TOPIC_GPAY)]
    routed = classified_rows(*feeds, keep=tuple(origin.values())).withColumn("route", route())
    return output_records(routed, *origin.values())
