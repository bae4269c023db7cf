"""Payload check, decoding, normalization and merge of the two feeds.

Each feed row is parsed once (see payrail.functions.payload); the label and every
decoded field come from that one parse.  Decoded text fields are verbatim: no
trimming, case change or Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions import payload as P
from payrail.schemas import (CARD, CARD_TEXT_FIELDS, GPAY, GPAY_TEXT_FIELDS, LABEL_OK,
                             QUARANTINE_COLUMNS, SOURCE_CARD, SOURCE_GPAY, UNIFIED_COLUMNS)

_TEXT_FIELDS = {SOURCE_CARD: CARD_TEXT_FIELDS, SOURCE_GPAY: GPAY_TEXT_FIELDS}
_METHOD = {SOURCE_CARD: CARD, SOURCE_GPAY: GPAY}
# Payload fields that become paymentReference and paymentDetail.
_REFERENCE = {SOURCE_CARD: ("cardNumber", "cardNetwork"),
              SOURCE_GPAY: ("upiId", "gpayReferenceId")}


def check_and_decode(envelope: DataFrame, source: str) -> DataFrame:
    """Envelope rows plus ``source``, ``label`` and the decoded payload fields.

    Decoded fields are only meaningful where ``label = 'ok'``.
    """
    text_fields = _TEXT_FIELDS[source]
    # The parse sits behind a one-element explode: filters on the label cannot be
    # pushed below a generator, so the payload is parsed once per row instead of
    # once per reference inside a pushed-down filter.
    parsed = envelope.select(*envelope.columns,
                             F.explode(F.array(P.wrapped_payload(F.col("value")))).alias("_parsed"))
    p = F.col("_parsed")
    decoded = [P.decoded_text(p, name).alias(name) for name in text_fields]
    return parsed.select(
        F.lit(source).alias("source"),
        *[c for c in envelope.columns],
        P.payload_label(F.col("value"), p, text_fields).alias("label"),
        *decoded,
        P.decoded_amount(p).alias("amount"),
        P.decoded_timestamp(p).alias("timestamp"),
    )


def payload_check(envelope: DataFrame, source: str) -> DataFrame:
    """One row per feed row: seq, source, label ('ok', 'empty' or 'malformed')."""
    return check_and_decode(envelope, source).select("seq", "source", "label")


def decode_card(envelope: DataFrame) -> DataFrame:
    """Typed card rows for payloads labelled ok; envelope seq, key, record_ts kept."""
    return _decode(envelope, SOURCE_CARD)


def decode_wallet(envelope: DataFrame) -> DataFrame:
    """Typed wallet rows for payloads labelled ok; envelope seq, key, record_ts kept."""
    return _decode(envelope, SOURCE_GPAY)


def _decode(envelope: DataFrame, source: str) -> DataFrame:
    fields = _TEXT_FIELDS[source]
    cols = ["seq", "key", "record_ts", "transactionId", "userId", "amount", "status",
            *[f for f in fields if f not in ("transactionId", "userId", "status")],
            "timestamp"]
    return (check_and_decode(envelope, source)
            .where(F.col("label") == LABEL_OK)
            .select(*cols))


def normalize(decoded: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map decoded rows of one feed to the unified schema, with the columns to ``keep``.

    paymentMethod is the feed's method; paymentReference and paymentDetail come
    from the feed's reference fields.  Nothing is filtered or rewritten.
    """
    ref, detail = _REFERENCE[source]
    extra = [c for c in ("source", "label", "value", "topic_partition") if c in decoded.columns]
    return decoded.select(
        *extra, *keep,
        "seq", "key", "record_ts", "transactionId", "userId", "amount", "status",
        F.lit(_METHOD[source]).alias("paymentMethod"),
        F.col(ref).alias("paymentReference"),
        F.col(detail).alias("paymentDetail"),
        "timestamp",
    )


def normalize_card(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, SOURCE_CARD).select(*UNIFIED_COLUMNS)


def normalize_wallet(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, SOURCE_GPAY).select(*UNIFIED_COLUMNS)


def merge_transactions(card: DataFrame, wallet: DataFrame) -> DataFrame:
    """UNION ALL of the two normalized feeds; duplicates stay."""
    return card.unionByName(wallet)


def classified_rows(card_envelope: DataFrame, wallet_envelope: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row of both feeds with source, label, unified columns and those to ``keep``.

    The unified columns are only meaningful where ``label = 'ok'``.
    """
    card = normalize(check_and_decode(card_envelope, SOURCE_CARD), SOURCE_CARD, keep)
    wallet = normalize(check_and_decode(wallet_envelope, SOURCE_GPAY), SOURCE_GPAY, keep)
    return card.unionByName(wallet)


def valid_rows(classified: DataFrame) -> DataFrame:
    """Rows whose payload is ok, in the unified schema plus ``source``."""
    return classified.where(F.col("label") == LABEL_OK).select("source", *UNIFIED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rows whose payload is empty or malformed: the raw record and the reason."""
    return (classified.where(F.col("label") != LABEL_OK)
            .withColumnRenamed("label", "reason")
            .select(*QUARANTINE_COLUMNS))
