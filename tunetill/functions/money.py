"""Arithmetic on monetary amounts.

Input amounts are doubles and are summed exactly, so totals do not depend on partitioning. Only the
final total is rounded to cents, using HALF_UP rounding (ties away from zero).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_DECIMAL = DecimalType(30, 8)

# Above _CENTS_LIMIT, doubles lose cent precision. Above _UNITS_LIMIT, cents can overflow a long.
_CENTS_LIMIT = 1e13
_UNITS_LIMIT = 1e16
_EXACT_LIMIT = 10.0 ** (EXACT_DECIMAL.precision - EXACT_DECIMAL.scale)


def exact_sum(amount: Column | str, weight: Column | int = 1) -> Column:
    """Aggregate doubles into a weighted decimal sum, or null if there are no non-null amounts.

    Whole cents and remainders are summed separately as whole numbers, which is several times
    faster than casting every row to decimal. Only nulls are skipped: an infinite, NaN or
    out-of-range amount fails the job regardless of ANSI mode.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    magnitude = F.abs(amount)
    cents = F.rint(amount * 100)
    units = F.rint(amount)
    within_cents_limit = magnitude < _CENTS_LIMIT
    within_units_limit = magnitude < _UNITS_LIMIT
    whole_cents = F.when(within_cents_limit, cents.cast("long")).when(
        within_units_limit, units.cast("long") * 100
    )
    base_amount = (
        F.when(within_cents_limit, cents / 100)
        .when(within_units_limit, units)
        .when(magnitude < _EXACT_LIMIT, 0)
        .when(
            amount.isNotNull(),
            F.raise_error(F.concat(F.lit("Amount too large: "), amount)),
        )
    )
    scaled_remainder = F.rint((amount - base_amount) * 10**EXACT_DECIMAL.scale)
    base_total = F.sum(whole_cents.otherwise(0) * weight) * Decimal("0.01")
    return (
        base_total
        + (F.sum(scaled_remainder * weight) / 10**EXACT_DECIMAL.scale).cast(
            EXACT_DECIMAL
        )
    ).cast(EXACT_DECIMAL)


def to_cents(total: Column, precision: int = 18) -> Column:
    """Round a total to two decimal places. Overflow fails the job regardless of ANSI mode."""
    rounded = total.try_cast(DecimalType(precision, 2))
    error_message = F.concat(
        F.lit(f"Total too large for decimal({precision},2): "), total
    )
    return F.when(
        total.isNotNull() & rounded.isNull(), F.raise_error(error_message)
    ).otherwise(rounded)


def total_cents(amount: Column | str) -> Column:
    """Sum a column of doubles and round to cents, treating nulls as 0."""
    return to_cents(F.coalesce(exact_sum(amount), F.lit(0)))


def subtotals_in_cents(subtotal: Column | str) -> Column:
    """Sum a column of decimal subtotals and round to cents, treating nulls as 0."""
    return to_cents(F.coalesce(F.sum(subtotal), F.lit(0)))
