"""JSON payload validation and decoding as built-in Spark expressions.

A payload is parsed once per row into a VARIANT.  The text is wrapped as
``[<payload>,0]`` before parsing: the parser stops after the first complete JSON
value, so only a payload that is exactly one JSON value (white space around it
allowed) yields a two-element array ending in the sentinel ``0``.  Trailing text,
a second value or a truncated payload therefore fail the check.  The first
element must then be an object whose fields have the types the feed's schema
allows.  Field names match case-sensitively; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrail.schemas import LABEL_EMPTY, LABEL_MALFORMED, LABEL_OK

# A number written as a JSON string: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ISO-8601 instant text with date, time and a Z: 2026-03-02T08:00:05.339064448Z.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def wrapped_payload(value: Column) -> Column:
    """Parse ``[<value>,0]`` as VARIANT; null when that is not valid JSON.

    A payload with a ``]`` could close the array early, so it must also parse as the
    value of an object."""
    inside = ~value.contains("]") | F.try_parse_json(F.concat(F.lit('{"p":'), value, F.lit("}"))).isNotNull()
    return F.when(inside, F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]"))))


def field(parsed: Column, name: str) -> Column:
    """The payload field ``name`` as VARIANT; SQL null when absent."""
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def field_type(parsed: Column, name: str) -> Column:
    """VARIANT type name of a payload field: STRING, VOID for JSON null, ...; null if absent."""
    return F.schema_of_variant(field(parsed, name))


def _kind(parsed: Column, name: str) -> Column:
    """Field type name, with ABSENT for a missing field and VOID for JSON null."""
    return F.coalesce(field_type(parsed, name), F.lit("ABSENT"))


_NUMBER_OR_ABSENT = r"^(ABSENT|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def amount_is_valid(parsed: Column) -> Column:
    """amount is absent, a JSON number, or a string holding a plain decimal."""
    kind = _kind(parsed, "amount")
    text = F.try_variant_get(parsed, "$[0].amount", "string")
    return kind.rlike(_NUMBER_OR_ABSENT) | ((kind == "STRING") & text.rlike(PLAIN_DECIMAL))


def decoded_amount(parsed: Column) -> Column:
    """amount as double: 0.0 when absent, a quoted number parsed as the number."""
    kind = _kind(parsed, "amount")
    return (F.when(kind == "ABSENT", F.lit(0.0))
            .when(kind == "STRING",
                  F.try_variant_get(parsed, "$[0].amount", "string").try_cast("double"))
            .otherwise(F.try_variant_get(parsed, "$[0].amount", "double")))


def _epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (exact decimal) to an instant, cut to microseconds."""
    micros = F.floor(seconds * F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def decoded_timestamp(parsed: Column) -> Column:
    """timestamp as an instant cut to microseconds; null when absent, null or invalid.

    ISO text is parsed only in the exact form with date, time and Z; JSON
    numbers are epoch seconds, converted exactly from their decimal value.
    """
    kind = _kind(parsed, "timestamp")
    text = F.try_variant_get(parsed, "$[0].timestamp", "string")
    seconds = F.try_variant_get(parsed, "$[0].timestamp", "decimal(38,18)")
    return (F.when(kind == "STRING", F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text)))
            .when(kind.rlike(_NUMBER), _epoch_seconds_to_timestamp(seconds)))


def timestamp_is_valid(parsed: Column) -> Column:
    """timestamp is absent, null, ISO instant text with a Z, or epoch seconds."""
    kind = _kind(parsed, "timestamp")
    return kind.isin("ABSENT", "VOID") | decoded_timestamp(parsed).isNotNull()


def text_field_is_valid(parsed: Column, name: str) -> Column:
    """A text field is absent, JSON null or a string."""
    return _kind(parsed, name).isin("ABSENT", "VOID", "STRING")


def is_empty_payload(value: Column) -> Column:
    return value.isNull() | (value == F.lit("")) | (value == F.lit("null"))


def is_single_object(parsed: Column) -> Column:
    """The wrapped parse holds exactly [<object>, 0]."""
    return (parsed.isNotNull()
            & F.variant_get(parsed, "$[2]", "variant").isNull()
            & F.coalesce(F.try_variant_get(parsed, "$[1]", "int") == 0, F.lit(False))
            & F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull())


def payload_label(value: Column, parsed: Column, text_fields: list[str]) -> Column:
    """'empty', 'ok' or 'malformed' for one payload, given its wrapped parse."""
    checks = is_single_object(parsed) & amount_is_valid(parsed) & timestamp_is_valid(parsed)
    for name in text_fields:
        checks = checks & text_field_is_valid(parsed, name)
    return (F.when(is_empty_payload(value), F.lit(LABEL_EMPTY))
            .when(F.coalesce(checks, F.lit(False)), F.lit(LABEL_OK))
            .otherwise(F.lit(LABEL_MALFORMED)))


def decoded_text(parsed: Column, name: str) -> Column:
    """A text field verbatim; null when absent or JSON null."""
    return F.try_variant_get(parsed, f"$[0].{name}", "string")
