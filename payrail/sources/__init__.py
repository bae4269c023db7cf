"""Readers for the card and wallet feeds, as batch tables or streams."""

from payrail.sources.feeds import (
    feed_path,
    read_feed,
    read_feed_stream,
    read_kafka_feed,
    stream_path,
)

__all__ = ["feed_path", "read_feed", "read_feed_stream", "read_kafka_feed",
           "stream_path"]
