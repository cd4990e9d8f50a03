"""Numeric expressions for non-finite values, safe division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs({column}) < double('inf')")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), col(column))


def to_decimal_sql(sql: str, integer_digits: int, scale: int) -> str:
    """Build SQL that casts a double to decimal, giving null if non-finite and raising on overflow."""
    cast_sql = f"try_cast({sql} AS decimal({integer_digits + scale}, {scale}))"
    overflow_error_sql = f"raise_error(string({sql}) || ' is too large to add exactly')"
    return f"IF(abs({sql}) < double('inf'), coalesce({cast_sql}, {overflow_error_sql}), NULL)"


def growth_pct(current: str, previous: str) -> Column:
    """Return the percent change from ``previous``, or 0 if ``previous`` is not positive."""
    return expr(f"IF({previous} > 0, 100D * ({current} - {previous}) / {previous}, 0D)")


def divide_half_even(dividend: str, divisor: str, scale: int) -> Column:
    """Divide a decimal by a count, rounding half to even. Return null if the count is 0.

    Spark's decimal division rounds the quotient before ``bround`` is applied, which can turn a
    near tie into a tie. Using the integer division remainder avoids this double rounding.
    """
    scaled_dividend = f"abs({dividend}) * {10**scale}"
    quotient = f"CAST(({scaled_dividend} - {scaled_dividend} % {divisor}) / {divisor} AS decimal(32, 0))"
    midpoint_diff = f"(2 * ({scaled_dividend} % {divisor}) - {divisor})"
    rounded = f"{quotient} + int({midpoint_diff} > 0 OR {midpoint_diff} = 0 AND {quotient} % 2 = 1)"
    return expr(
        f"IF({divisor} > 0, int(sign({dividend})) * ({rounded}) * 1E-{scale}BD, NULL)"
    )
