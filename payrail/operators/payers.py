"""What a payer did around a payment: after a decline, and in the minutes before.

Both operators take ``payments``, one row per delivered record (see ``records``), and
cut each payer's history into pieces, so that a payer with a large share of all
payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrail.functions.money import exact_amount, other_amount, whole_amount
from payrail.operators.materialize import materialize
from payrail.operators.routing import is_failed
from payrail.operators.running import seq_buckets, with_bucket


def records(rows: DataFrame) -> DataFrame:
    """Rows without re-delivered copies, which share paymentMethod and seq."""
    return rows.dropDuplicates(["paymentMethod", "seq"])


def declined_payment_followup(payments: DataFrame) -> DataFrame:
    """Per declined payment, the same user's next accepted payment in either method.

    The next one is sought within a range of seq first, then in the first accepted
    payments of the user's later ranges.  Payments without a userId have no follow-up.
    """
    payments = materialize(payments.select("paymentMethod", "seq", "userId", "amount", "record_ts",
                                           is_failed().alias("_failed")))
    payment = F.struct("seq", "paymentMethod", "amount", "record_ts")
    accepted = F.when(~F.col("_failed"), payment)
    known = with_bucket(payments.where(F.col("userId").isNotNull()), seq_buckets(payments))

    later = (Window.partitionBy("userId", "_bucket").orderBy(F.col("seq").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    later_ranges = (Window.partitionBy("userId").orderBy(F.col("_bucket").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (known.groupBy("userId", "_bucket").agg(F.min(accepted).alias("_first"))
              .select("userId", "_bucket", F.min("_first").over(later_ranges).alias("_after")))
    found = (known.withColumn("_next", F.min(accepted).over(later)).where("_failed")
             .join(ranges, ["userId", "_bucket"])
             .withColumn("_next", F.coalesce("_next", "_after")).drop("_after", "_bucket"))
    unknown = (payments.where(F.col("_failed") & F.col("userId").isNull())
               .withColumn("_next", F.lit(None).cast(found.schema["_next"].dataType)))
    next_method = F.col("_next.paymentMethod")
    return found.unionByName(unknown).select(
        "paymentMethod", "seq", "userId", "amount",
        F.when(F.col("_next").isNull(), "none").when(next_method == F.col("paymentMethod"), "same_method")
        .otherwise("other_method").alias("outcome"),
        F.col("_next.seq").alias("nextSeq"), next_method.alias("nextMethod"),
        F.col("_next.amount").alias("nextAmount"),
        ((F.unix_micros("_next.record_ts") - F.unix_micros("record_ts")) / 1000).alias("waitMs"))


def payer_velocity(payments: DataFrame, minutes: int = 10) -> DataFrame:
    """Per payment, the same user's payments in the ``minutes`` before it.

    Time is cut into slots as long as the look-back.  A payment stands in its own slot
    and, as history, in the next one, so a slot holds all that its payments look back on.
    There each payment enters a running sum at its time and history leaves it when the
    look-back has passed, which costs the same however many payments a look-back holds.
    """
    span = minutes * 60_000_000
    time = F.col("_time")
    slot = ((time - F.pmod(time, F.lit(span))) / span).cast("bigint")
    payments = materialize(payments.where(F.col("userId").isNotNull()).select(
        "paymentMethod", "seq", "userId", "paymentReference", F.unix_micros("record_ts").alias("_time"),
        is_failed().cast("int").alias("_failed"), F.when(~is_failed(), F.col("amount")).alias("_amount")))
    placed = (payments.select("*", F.explode(F.array(slot, slot + 1)).alias("_slot"))
              .withColumn("_own", F.col("_slot") == slot).repartition("userId", "_slot"))

    # A reference counts once while its uses are at most one look-back apart.
    uses = Window.partitionBy("userId", "_slot", "paymentReference").orderBy("_time", "seq", "paymentMethod")
    named = F.col("paymentReference").isNotNull()
    starts = named & F.coalesce(time - F.lag("_time").over(uses) > span, F.lit(True))
    ends = named & F.coalesce(F.lead("_time").over(uses) - time > span, F.lit(True))
    placed = placed.withColumn("_starts", starts.cast("int")).withColumn("_ends", ends.cast("int"))

    def change(at, sign: int, reference: str):
        return F.struct(at.alias("at"), F.lit(sign).alias("payments"), (F.col("_failed") * sign).alias("failed"),
                        (exact_amount(F.col("_amount")) * sign).alias("amount"),
                        (F.col(reference) * sign).alias("references"))

    enters, leaves = change(time, 1, "_starts"), change(time + span, -1, "_ends")
    changes = placed.select("paymentMethod", "seq", "userId", "_slot", "_own", F.explode(
        F.when(F.col("_own"), F.array(enters)).otherwise(F.array(enters, leaves))).alias("_change"))
    before = (Window.partitionBy("userId", "_slot").orderBy("_change.at")
              .rangeBetween(Window.unboundedPreceding, -1))
    total = lambda field: F.coalesce(F.sum(f"_change.{field}").over(before), F.lit(0))
    answers = changes.select(
        "paymentMethod", "seq", "userId", "_own", total("payments").alias("priorPayments"),
        total("failed").alias("priorFailed"), total("amount").alias("_exact"),
        total("references").alias("priorReferences")).where("_own")

    # Amounts that decimals cannot hold are added up directly: taking one away again
    # from a running sum of doubles would take smaller amounts with it.
    odd = placed.select("userId", "_slot", F.col("_time").alias("_then"), other_amount(F.col("_amount")).alias("_odd"))
    odd = odd.where(F.col("_odd").isNotNull())
    if payments.where(other_amount(F.col("_amount")).isNotNull()).isEmpty():
        answers = answers.withColumn("_other", F.lit(None).cast("double"))
    else:
        others = (placed.where("_own").join(odd, ["userId", "_slot"])
                  .where((F.col("_then") < time) & (F.col("_then") >= time - span))
                  .groupBy("paymentMethod", "seq").agg(F.sum("_odd").alias("_other")))
        answers = answers.join(others, ["paymentMethod", "seq"], "left")
    return answers.select("paymentMethod", "seq", "userId", "priorPayments", "priorFailed",
                          whole_amount(F.col("_exact"), F.col("_other")).alias("priorAmount"), "priorReferences")


def double_charges(settled: DataFrame, minutes: int = 5) -> DataFrame:
    """Payments that repeat the same user's last payment of the same amount, in either
    method, at most ``minutes`` after it.

    A user's payments are divided by amount, so even a very busy user is spread out.
    """
    before = Window.partitionBy("userId", "amount").orderBy("record_ts", "seq")
    last = lambda column: F.lag(column).over(before)
    gap = F.unix_micros("record_ts") - F.unix_micros("_time")
    return (settled.where(F.col("userId").isNotNull() & (F.col("amount") > 0))
            .withColumn("originalMethod", last("paymentMethod")).withColumn("originalSeq", last("seq"))
            .withColumn("_time", last("record_ts")).where(gap <= minutes * 60_000_000)
            .select("paymentMethod", "seq", "userId", "amount", "originalMethod", "originalSeq", (gap / 1000).alias("gapMs")))
