"""Money sums that lose no amount and do not depend on the order of the rows.

Amounts are doubles.  Adding doubles gives a result that depends on the order in
which partitions are combined, so a batch run, a streaming run and a rerun could
differ in the last bits.  So amounts are added up as decimals, and each sum is
converted back to double once.

Almost every amount fits a decimal with six places as it is.  The others (1e20 and above,
or with more places) are added up by size: amounts of one range of 12 binary exponents
are multiples of one power of two, and their whole multiples fit the same decimal.  The
few sums of a group, one for each range, are combined in order of size.  No sum overflows
below 600 billion amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"
TOO_LARGE = 1e20
RANGE_BITS = 12
#: The range of infinite amounts; its unit is infinite, too.
INFINITE = 200


def exact_amount(amount: Column) -> Column:
    """The amount as decimal(38,6); null when that would change it, or from 1e20 on."""
    exact = amount.try_cast(EXACT)
    return F.when((exact.cast("double") == amount) & (F.abs(amount) < TOO_LARGE), exact)


def other_amount(amount: Column) -> Column:
    """The amount when ``exact_amount`` has none, else null."""
    return F.when(exact_amount(amount).isNull(), amount)


def whole_amount(exact: Column, other: Column) -> Column:
    """The two parts of a sum as one double; null when both are."""
    exact = exact.cast("double")
    return F.coalesce(exact + other, exact, other)


def money_sum(amount: Column) -> Column:
    """Sum of doubles in one aggregation, exact for all amounts that decimals hold."""
    return whole_amount(F.sum(exact_amount(amount)), F.sum(other_amount(amount)))


def amount_range(amount: Column) -> Column:
    """The size range of an amount that decimals do not hold as it is, else null."""
    size = F.least(F.floor(F.log2(F.abs(amount)) / RANGE_BITS), F.lit(INFINITE)).cast("int")
    return F.when(other_amount(amount).isNotNull(), size)


def _half_unit(size: Column) -> Column:
    """Root of the power of two that all amounts of a range are multiples of."""
    return F.pow(F.lit(2.0), size * (RANGE_BITS // 2) - 27)


def amount_part(amount: Column) -> Column:
    """What to add up within a range: the amount itself, or its multiple of the range's unit."""
    size = amount_range(amount)
    half = _half_unit(size)
    multiple = F.when(size == INFINITE, F.signum(amount)).otherwise(amount / half / half)
    return F.coalesce(exact_amount(amount), multiple.try_cast(EXACT))


def part_value(size: Column, part: Column) -> Column:
    """The sum of a range's parts as double; null for the range of exact decimals."""
    half = _half_unit(size)
    return part.cast("double") * half * half


def total_of_parts(size: Column, part: Column) -> Column:
    """Aggregate of one row per range and group: their total as double."""
    others = F.array_sort(F.collect_list(F.when(size.isNotNull(), F.struct(size.alias("size"), part_value(size, part).alias("value")))))
    other = F.aggregate(others, F.lit(0.0), lambda total, x: total + x["value"])
    return whole_amount(F.sum(F.when(size.isNull(), part)), F.when(F.size(others) > 0, other))


def sum_amounts(rows: DataFrame, keys: list[str], counts: dict[str, Column] | None = None,
                amount: str = "amount", out: str = "totalAmount") -> DataFrame:
    """``keys``, the ``counts`` and the sum of all amounts of each group."""
    counts = counts or {}
    parts = rows.groupBy(*keys, amount_range(F.col(amount)).alias("_range")).agg(
        F.sum(amount_part(F.col(amount))).alias("_part"), *[c.alias(name) for name, c in counts.items()])
    return parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts],
                                    total_of_parts(F.col("_range"), F.col("_part")).alias(out))


def cents(amount: Column) -> Column:
    """The amount rounded half-up to two decimals, as a decimal; null from 1e36 on."""
    return F.coalesce(F.round(amount.try_cast("decimal(38,18)"), 2), F.round(amount.try_cast(EXACT), 2),
                      amount.try_cast("decimal(38,2)"))
