"""Record-time windows and the arrival-order lateness rule.

Windows are one-minute, epoch-aligned, ``[start, start + 1 minute)`` over the
record time (never the payload time).

Lateness: accepted rows of both methods share one clock in ``seq`` order.  A row
is late when some accepted row with a smaller ``seq`` has a record time at or
after the row's window end.  Re-delivered copies share ``seq`` and do not make
each other late.  Failed and invalid rows never move the clock.

Distributed form: a row is late exactly when an accepted row of a *later* window
arrived before it.  So per window take the smallest ``seq`` (``firstSeq``); a
window's closing seq is the smallest ``firstSeq`` among later windows; a row is
late when its ``seq`` exceeds its window's closing seq.  The per-window table has
one row per minute of record time, whatever the row count, and its suffix
minimum is taken in two levels (within a day, then across days) so no single
task orders the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.timefmt import minute_start, plus_seconds, truncate_to
from payrail.operators.materialize import broadcast_if_small
from payrail.schemas import WINDOW_SECONDS


def assign_record_time(df: DataFrame, ts: str = "record_ts") -> DataFrame:
    """Add windowStart (record time cut to the minute) and windowEnd."""
    return (df.withColumn("windowStart", minute_start(F.col(ts)))
              .withColumn("windowEnd", plus_seconds(F.col("windowStart"), WINDOW_SECONDS)))


def window_close_seq(accepted: DataFrame) -> DataFrame:
    """(windowStart, closeSeq): the smallest seq of any accepted row in a later
    window, null when no later window has rows."""
    first = accepted.groupBy("windowStart").agg(F.min("seq").alias("firstSeq"))
    first = first.withColumn("day", truncate_to(F.col("windowStart"), 86400))
    later_in_day = (Window.partitionBy("day").orderBy(F.col("windowStart").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    first = first.withColumn("closeInDay", F.min("firstSeq").over(later_in_day))
    days = first.groupBy("day").agg(F.min("firstSeq").alias("dayFirstSeq"))
    later_days = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.min("dayFirstSeq").over(later_days).alias("closeAfterDay"))
    return (first.join(days, "day")
            .select("windowStart", F.least("closeInDay", "closeAfterDay").alias("closeSeq")))


def flag_late(accepted: DataFrame) -> DataFrame:
    """Add ``late`` to accepted rows carrying seq and windowStart, and ``closeSeq``, the
    seq that closed their window.

    ``accepted`` is read twice (summary and rows); pass materialized rows when it
    is expensive to recompute.
    """
    close = broadcast_if_small(window_close_seq(accepted.select("seq", "windowStart")))
    return (accepted.join(close, "windowStart", "left")
            .withColumn("late", F.coalesce(F.col("seq") > F.col("closeSeq"), F.lit(False))))
