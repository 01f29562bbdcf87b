"""Exact ratios and monetary sums. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod

from clickmart.schemas import MONEY

_WIDE_DECIMAL = "decimal(38,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide two counts or amounts, rounding half away from zero to at most five decimal places.

    Doubles would turn 23 of 160 into 14.37%, and decimal division rounds its result before `round`
    is applied. To avoid both errors, first truncate the quotient exactly to `places + 1` places.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be from 0 to 5, not {places}")
    scale_factor = 10 ** (places + 1)
    dividend = _to_column(numerator).cast(_WIDE_DECIMAL) * scale_factor
    divisor = _to_column(denominator).cast(_WIDE_DECIMAL)
    truncated = try_divide(
        dividend - try_mod(dividend, divisor), divisor * scale_factor
    )
    return F.round(truncated, places).cast("double")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total, rounded exactly to two decimal places."""
    return rounded_ratio(_to_column(part).cast(_WIDE_DECIMAL) * 100, total)


def fraction(part: Column | str, total: Column | str) -> Column:
    """Return part / total as an unrounded double."""
    return try_divide(_to_column(part).cast("double"), _to_column(total).cast("double"))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY)


def count_sum(count: Column | str) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))
