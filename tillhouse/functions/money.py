"""Exact arithmetic for monetary amounts and ratios, all reported to two decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def round_to_cents(value: Column | str) -> Column:
    """Round half away from zero to two decimal places."""
    return (col(value) if isinstance(value, str) else value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum amounts rounded to cents, ignoring nulls. Return null if there are no non-null values.

    Amounts are summed as integer cents. Spark would widen a decimal sum to 28 digits of precision, which does not fit
    in a machine word and is several times slower to aggregate.
    """
    return round_to_cents(F.sum((round_to_cents(value) * 100).cast("bigint")) * CENT)


def sum_or_zero(value: Column | str) -> Column:
    """Sum like :func:`total`, but return zero if there are no non-null values."""
    return coalesce(total(value), lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column, treating rows that do not match the condition as zero."""
    return total(when(condition, col(column)).otherwise(0))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide and round half away from zero. Return null for a null operand or a zero divisor.

    Both operands are cast to ``MONEY_TYPE`` first so that the quotient has a scale of 20. Dividing the high-precision
    results of ``sum`` can reduce the scale to 6, where double rounding could put the result off by a cent.
    """
    return round_to_cents(try_divide(round_to_cents(dividend), round_to_cents(divisor)))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole``, rounded like :func:`ratio`."""
    return round_to_cents(
        try_divide(
            (round_to_cents(part) * 100).cast("decimal(20,2)"), round_to_cents(whole)
        )
    )
