"""Numeric parsing and rounding. None of these expressions raise in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import as_column, last_byte, strip

# Spark's cast also accepts Java literals such as "2d" and "0x1p4", which are not valid gram values.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Limit to 15 digits so that page number times page size cannot overflow 64 bits.
INTEGER_PATTERN = r"[+-]?[0-9]{1,15}"

# Added to the denominator so that dividing by zero grams gives a large ratio instead of null.
RATIO_EPSILON = 1e-9


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    # Modulo infinity preserves finite values and maps the rest to NaN, so only one cast is needed.
    return F.nanvl(as_column(value).try_cast("double") % math.inf, F.lit(None))


def parse_decimal(cell: Column | str) -> Column:
    """Parse decimal or scientific notation as a double, returning null if invalid or non-finite."""
    cell = as_column(cell)
    # Fast path: skip the regex for text starting with 1-9 and ending in 0-9; only decimals cast.
    last_char = last_byte(cell)
    is_safe_to_cast = (
        (cell >= "1") & (last_char >= "0") & (F.greatest(cell, last_char) < ":")
    )
    return F.when(is_safe_to_cast | cell.rlike(DECIMAL_PATTERN), finite_or_null(cell))


def parse_integer(text: Column | str) -> Column:
    """Strip whitespace and parse the text as an integer, returning null if invalid."""
    digits = strip(text)
    return F.when(digits.rlike(rf"\A{INTEGER_PATTERN}\z"), digits.try_cast("bigint"))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even by scaling in binary floating point, matching NumPy.

    ``round`` and ``bround`` use the decimal representation and differ on values like 1.015.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def round_to_tenth(value: Column | str) -> Column:
    """Round the exact binary value to one decimal place, with ties away from zero.

    This matches browser formatting: 0.25 rounds to 0.3, and so does 0.35, whose binary value is
    slightly lower. Multiplying by ten would lose that difference, so the product is computed as the
    sum of two exact terms (8x + 2x), and the sum's rounding error breaks apparent ties.
    """
    value = as_column(value)
    fraction = F.abs(value) % 1.0
    tenths = fraction * 8.0 + fraction * 2.0
    rounding_error = fraction * 2.0 - (tenths - fraction * 8.0)
    remainder = tenths % 1.0
    should_round_up = (remainder > 0.5) | ((remainder == 0.5) & (rounding_error >= 0))
    scaled = (
        (F.abs(value) - fraction) * 10.0
        + (tenths - remainder)
        + should_round_up.cast("int")
    )
    # At 2**49 and above, adjacent doubles are more than 0.1 apart.
    return F.when(
        F.abs(value) < 2.0**49, F.signum(value) * scaled / 10.0 + 0.0
    ).otherwise(value)


def macro_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute the ratio of two macronutrients, rounded to three decimal places."""
    return round_half_even(
        F.try_divide(numerator, as_column(denominator) + RATIO_EPSILON), 3
    )


def signed_log(value: Column | str) -> Column:
    """Apply a symmetric log transform: linear near zero and logarithmic at large magnitudes."""
    return F.signum(value) * F.log1p(F.abs(value))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the conversion to double in ``floor(a / b)``."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def grouped_digits(count: Column | str) -> Column:
    """Format a count with thousands separators for the dashboard, e.g. ``7,806``."""
    return F.format_number(count, 0)
