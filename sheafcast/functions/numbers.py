"""Safe parsing and arithmetic for untrusted input. These expressions never raise, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, replace, trim, try_divide, when

# Matches a plain ASCII decimal. Spark's cast alone would also accept "7d", "NaN" and hexadecimal literals.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities in the column with null, so that aggregates ignore them."""
    return when(is_finite(col_name), col(col_name)).alias(col_name)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double. Return null unless the entire string is a finite decimal."""
    number = when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")
    # The modulo turns an overflow into NaN. A comparison would evaluate the regex a second time.
    return nanvl(number % math.inf, lit(None))


def parse_padded_decimal(text: Column) -> Column:
    """Apply :func:`parse_decimal` after trimming leading and trailing spaces."""
    return parse_decimal(trim(text))


def parse_truncated_int(text: Column) -> Column:
    """Parse a padded decimal and truncate toward zero (" 2009.5" gives 2009). Null if invalid or outside int32."""
    return parse_padded_decimal(text).try_cast("int")


def parse_whole_int(text: Column) -> Column:
    """Parse a padded decimal as an integer ("7.0" gives 7). Null if invalid or fractional."""
    number = parse_padded_decimal(text)
    return when(number % 1 == 0, number.try_cast("int"))


def parse_grid_figure(text: Column) -> Column:
    """Parse a published number that may contain thousands separators. Null if invalid."""
    return parse_decimal(replace(text, lit(",")))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, or 0 otherwise."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(0.0)


def ratio_unless_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero. Negative denominators are allowed and nulls propagate."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))
