"""Routing of valid transactions: by status, by method, and re-keying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrail.schemas import (CARD, FAILED, GPAY, ROUTE_CARD, ROUTE_DEAD_LETTER, ROUTE_GPAY,
                             ROUTE_QUARANTINE, LABEL_OK)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_failed(status: Column | str = "status") -> Column:
    """Exactly ``FAILED``: case-sensitive, spaces count, null is not failed."""
    status = _col(status)
    return F.coalesce(status.eqNullSafe(F.lit(FAILED)), F.lit(False))


def status_branch(status: Column | str = "status") -> Column:
    status = _col(status)
    return F.when(is_failed(status), F.lit("failed")).otherwise(F.lit("accepted"))


def method_branch(method: Column | str = "paymentMethod") -> Column:
    """'card' for CARD, 'gpay' for GPAY, null for anything else (dropped)."""
    method = _col(method)
    return (F.when(method.eqNullSafe(F.lit(CARD)), F.lit(ROUTE_CARD))
            .when(method.eqNullSafe(F.lit(GPAY)), F.lit(ROUTE_GPAY)))


def route(label: Column | str = "label", status: Column | str = "status",
          method: Column | str = "paymentMethod") -> Column:
    """Where a feed row goes: quarantine, dead_letter, card or gpay."""
    label, status, method = _col(label), _col(status), _col(method)
    return (F.when(label != LABEL_OK, F.lit(ROUTE_QUARANTINE))
            .when(is_failed(status), F.lit(ROUTE_DEAD_LETTER))
            .otherwise(method_branch(method)))
