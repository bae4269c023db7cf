"""Queries on single payments: the transaction ledger, payers' behaviour and producers.

Like the other queries they are functions of (spark, data_root).  The producer report
also reads record_producers, which tells who sent each record and when it was stored.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.config import new_work_dir
from payrail.operators import payers as P
from payrail.operators.export import anonymous_payments
from payrail.operators.ledger import LEDGER_COLUMNS, overcount_by_method as overcount, update_ledger
from payrail.operators.producers import payload_field_drift as field_drift, producer_clock_report as clock_report
from payrail.plans.base import Feeds
from payrail.schemas import SOURCE_CARD, SOURCE_GPAY
from payrail.sinks.outputs import read_if_exists, write_and_read, write_table


def transaction_ledger_job(spark: SparkSession, root: str, table: str | None = None,
                           after: int | None = None, upto: int | None = None) -> DataFrame:
    """Bring the ledger in ``table`` up to date with the feeds and return it.

    Each run writes the ledger as a new ``version=`` folder, so readers of the version
    before it are not disturbed.  ``after`` and ``upto`` limit the run to a range of seq;
    ranges must follow each other, and one that is processed again changes nothing.
    """
    payments = Feeds(spark, root).valid()
    if after is not None:
        payments = payments.where(F.col("seq") > after)
    if upto is not None:
        payments = payments.where(F.col("seq") <= upto)
    table = table or new_work_dir(spark, "ledger")
    versions, version, ledger = read_if_exists(spark, table), 0, None
    last = versions.agg(F.max("version")).first()[0] if versions is not None else None
    if last is not None:  # a ledger without rows has no version to go on from
        version, ledger = last + 1, versions.where(F.col("version") == last).select(*LEDGER_COLUMNS)
    updated = update_ledger(P.records(payments), ledger)
    write_table(updated, f"{table}/version={version}")
    return spark.read.schema(updated.schema).parquet(f"{table}/version={version}")


def overcount_by_method(spark: SparkSession, root: str) -> DataFrame:
    """How much of each method's reported total comes from copies and reused ids."""
    return overcount(Feeds(spark, root).valid())


def declined_payment_followup(spark: SparkSession, root: str) -> DataFrame:
    """What each payer did after a declined payment: same method, other method, or none."""
    return P.declined_payment_followup(P.records(Feeds(spark, root).valid()))


def payer_velocity(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Each payment with what its payer had tried in the minutes before it."""
    return P.payer_velocity(P.records(Feeds(spark, root).valid()), minutes)


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that each topic's payloads really carry."""
    feeds = Feeds(spark, root)
    return (field_drift(feeds.card_envelope(), SOURCE_CARD)
            .unionByName(field_drift(feeds.wallet_envelope(), SOURCE_GPAY)))


def producer_clock_report(spark: SparkSession, root: str) -> DataFrame:
    """Late and lost payments per producer, and the losses that its clock caused."""
    feeds = Feeds(spark, root)
    return clock_report(feeds.flagged(), feeds.table("record_producers"))


def double_charge_report(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Payments that may have charged a user twice, next to the payment they repeat."""
    return P.double_charges(transaction_ledger_job(spark, root).where("settled"), minutes)


def analytics_export_job(spark: SparkSession, root: str, secret: bytes | None = None, table: str | None = None) -> DataFrame:
    """Write accepted payments for analysts, with tokens in place of people.

    Without a secret, the export has one of its own and cannot be joined with others.
    """
    rows = anonymous_payments(Feeds(spark, root).accepted(), secret or secrets.token_bytes(32))
    return write_and_read(rows, table or new_work_dir(spark, "analytics"))
