"""Time helpers: epoch-aligned windows and ISO-8601 instant text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``.

    Computed on epoch microseconds, so it does not depend on the session time
    zone; an instant exactly on a boundary starts that interval.
    """
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def minute_start(ts: Column) -> Column:
    return truncate_to(ts, 60)


def hour_start(ts: Column) -> Column:
    return truncate_to(ts, 3600)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def iso_instant(ts: Column) -> Column:
    """ISO-8601 UTC text ending in Z; the fraction is omitted when zero, else
    written with 3 or 6 digits as needed (2026-03-02T08:01:00Z,
    2026-03-02T08:01:00.250Z, 2026-03-02T08:01:00.000123Z).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    millis_text = F.lpad((micros / 1000).cast("bigint").cast("string"), 3, "0")
    micros_text = F.lpad(micros.cast("string"), 6, "0")
    fraction = (F.when(micros == 0, F.lit(""))
                .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(F.lit("."), millis_text))
                .otherwise(F.concat(F.lit("."), micros_text)))
    return F.when(ts.isNotNull(), F.concat(base, fraction, F.lit("Z")))
