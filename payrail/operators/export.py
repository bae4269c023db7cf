"""Payments for analysts, with stable tokens in place of users, cards and wallet handles."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.schemas import CARD


def token_of(secret: bytes):
    """A function from a text column to tokens: keyed hashes of 128 bits, null for null.

    The secret travels inside the function, not as a literal, so that no plan or event log
    shows it.
    """
    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        known: dict[str, str] = {}
        for value in values.dropna().unique():
            known[value] = hmac.digest(secret, value.encode(), hashlib.sha256).hex()[:32]
        return values.map(known).astype(object).where(values.notna(), None)

    return token


def anonymous_payments(accepted: DataFrame, secret: bytes) -> DataFrame:
    """Accepted payments without anything that names a person.

    The same secret gives the same tokens in every run, so exports can be joined; without
    it, nobody can compute the token of a user they know.
    """
    if not secret:
        raise ValueError("an export needs a secret")
    token = token_of(secret)
    return accepted.select(
        "seq", "record_ts", token("userId").alias("userToken"), token("paymentReference").alias("referenceToken"),
        "amount", "status", "paymentMethod",
        F.when(F.col("paymentMethod") == CARD, F.col("paymentDetail")).alias("cardNetwork"))
