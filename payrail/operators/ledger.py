"""One current row per transaction, and what copies and reused ids add to the totals.

The payment with the largest seq decides about its transaction id.  A payment without
an id is a transaction of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.money import cents
from payrail.operators.routing import is_failed

CURRENT = ["seq", "record_ts", "userId", "amount", "status"]
LEDGER_COLUMNS = ["paymentMethod", "seq", "transactionId", "record_ts", "userId", "amount", "status",
                  "settled", "deliveries", "firstSeq"]
_KEY = ["paymentMethod", "_id", "_alone"]


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with a key that is never null: the id, or the seq of a row without one."""
    return (rows.withColumn("_id", F.coalesce("transactionId", F.lit("")))
            .withColumn("_alone", F.when(F.col("transactionId").isNull(), F.col("seq").cast("string")).otherwise("")))


def update_ledger(payments: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger after ``payments`` (one row per record), given the ledger before them.

    Payments must come in seq order from one update to the next.  Those that the ledger
    has already seen, which are the ones up to its seq for their id, change nothing.
    """
    new = _keyed(payments.select("paymentMethod", "transactionId", *CURRENT, F.lit(1).cast("bigint").alias("deliveries"),
                                 F.col("seq").alias("firstSeq")))
    if ledger is not None:
        before = _keyed(ledger.drop("settled"))
        seen = before.select(*_KEY, F.col("seq").alias("_seen"))
        new = (new.join(seen, _KEY, "left").where(F.col("_seen").isNull() | (F.col("seq") > F.col("_seen")))
               .drop("_seen").unionByName(before))
    current = new.groupBy(*_KEY).agg(
        F.max(F.struct(*CURRENT, "transactionId")).alias("_last"),
        F.sum("deliveries").alias("deliveries"), F.min("firstSeq").alias("firstSeq"))
    return (current.select("paymentMethod", "_last.*", "deliveries", "firstSeq")
            .withColumn("settled", ~is_failed()).select(*LEDGER_COLUMNS))


def overcount_by_method(valid: DataFrame) -> DataFrame:
    """Per method, the reported total in cents and its parts: what the ledger settles,
    surplus copies, and accepted payments that a later one of the same id replaced.

    ``valid`` holds every delivered row, copies included.
    """
    copies = valid.groupBy("paymentMethod", "seq").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct("transactionId", "amount", "status")).alias("_p"))
    payments = _keyed(copies.select("paymentMethod", "seq", "_n", "_p.*"))
    amount = F.coalesce(F.when(~is_failed(), cents(F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    payments = payments.withColumn("_cents", amount).withColumn("_accepted", ~is_failed())
    ids = payments.groupBy(*_KEY).agg(
        F.max("_accepted").alias("_accepted"), F.sum("_cents").alias("_once"),
        F.sum(F.col("_cents") * (F.col("_n") - 1)).alias("_copies"),
        F.max(F.struct("seq", "_cents")).alias("_last"))
    total = lambda column: F.sum(column).cast("decimal(38,2)")
    sums = ids.groupBy("paymentMethod").agg(
        F.max("_accepted").alias("_accepted"), total("_once").alias("_once"),
        total("_last._cents").alias("ledgerTotal"), total("_copies").alias("fromCopies"))
    return sums.where("_accepted").select(
        "paymentMethod", (F.col("_once") + F.col("fromCopies")).cast("decimal(38,2)").alias("reportedTotal"),
        "ledgerTotal", "fromCopies",
        (F.col("_once") - F.col("ledgerTotal")).cast("decimal(38,2)").alias("fromRepeats"))
