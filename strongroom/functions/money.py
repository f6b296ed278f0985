"""Exact arithmetic on two-decimal amounts stored as doubles.

Floating-point sums depend on summation order, and therefore on partitioning. Decimal sums do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

DECIMAL_TYPE = "DECIMAL(18, 2)"
AMOUNT_LIMIT = 1e13


def to_decimal(column: str) -> Column:
    """Cast an amount to a decimal."""
    return expr(f"CAST({column} AS {DECIMAL_TYPE})")


def to_decimal_or_zero(column: str) -> Column:
    """Cast a rate, such as a discount, to a decimal, treating null as zero."""
    return to_decimal(f"coalesce({column}, 0)")


def apply_discount(price: str, discount: str) -> Column:
    """Return the exact price after a fractional discount."""
    return to_decimal(price) * (1 - to_decimal_or_zero(discount))


def round_to_whole_units(amount: Column | str) -> Column:
    """Round a decimal amount to a whole number (half away from zero) and cast it to double."""
    return F.round(amount, 0).cast("double")


def to_amount(column: str) -> Column:
    """Convert a number to a two-decimal double, or null if it is non-finite or out of range for an amount."""
    double_sql = f"CAST({column} AS DOUBLE)"
    return expr(
        f"CASE WHEN abs({double_sql}) < {AMOUNT_LIMIT:E} THEN round({double_sql}, 2) END"
    )
