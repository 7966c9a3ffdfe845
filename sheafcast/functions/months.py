"""Calendar month helpers: names, start dates, differences, cyclical encoding and chronological splits."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    get,
    lit,
    make_date,
    map_from_arrays,
    try_element_at,
    when,
)

from sheafcast.functions.numbers import parse_whole_int

# English month names in calendar order. Matching is exact and locale-independent.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Years outside this range are treated as typos. The range also caps a series at 2,400 months,
# so a single series safely fits in a window partition or an array.
FIRST_YEAR, LAST_YEAR = 1900, 2099

# Sine/cosine encoding of each month, starting with January. The JVM and NumPy share these lookup tables,
# so tree models get identical feature values in training and in recursive forecasts.
MONTH_SINES = [
    round(math.sin(2 * math.pi * month / 12), 15) + 0.0 for month in range(1, 13)
]
MONTH_COSINES = [
    round(math.cos(2 * math.pi * month / 12), 15) + 0.0 for month in range(1, 13)
]


def parse_month_name(name: Column) -> Column:
    """Return the month number (1-12) for an exact English month name, or null otherwise."""
    return try_element_at(
        map_from_arrays(
            _array_literal(MONTH_NAMES, "string"), _array_literal(range(1, 13), "int")
        ),
        name,
    )


def parse_month_name_or_number(text: Column) -> Column:
    """Parse a source file's month field, given as an exact English name or as an integer."""
    return coalesce(parse_month_name(text), parse_whole_int(text))


def month_name(month_num: Column) -> Column:
    """Return the English name for a month number (1-12), or null otherwise."""
    return get(_array_literal(MONTH_NAMES, "string"), month_num - 1)


def is_plausible_year(year: Column) -> Column:
    """Return whether the year is in the supported range."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def month_start(year: Column, month_num: Column) -> Column:
    """Return the first day of the month, or null if the year or month number is out of range."""
    return when(
        is_plausible_year(year) & month_num.between(1, 12),
        make_date(year, month_num, lit(1)),
    )


def month_start_from_name() -> Column:
    """Return the :func:`month_start` date for the ``yr`` and ``month_name`` columns."""
    year = col("yr")
    return when(
        is_plausible_year(year),
        make_date(year, parse_month_name(col("month_name")), lit(1)),
    )


def month_index(month: Column | str) -> Column:
    """Return the number of months since January of year 0."""
    return F.year(month) * 12 + F.month(month) - 1


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of months between two month start dates, negative if ``end`` precedes ``start``."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def calendar_features(month: Column | str) -> dict[str, Column]:
    """Build the year and cyclical month features. The encoding makes December adjacent to January."""
    month_num = F.month(month)
    return {
        "yr": F.year(month),
        "month_sin": element_at(_array_literal(MONTH_SINES, "double"), month_num),
        "month_cos": element_at(_array_literal(MONTH_COSINES, "double"), month_num),
    }


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal in a single JVM call rather than one call per element."""
    return expr(f"CAST(array{tuple(map(str, values))} AS array<{element_type}>)")


@dataclass(frozen=True)
class DateSplits:
    """Cutoff dates for a chronological train/validation/test split."""

    val_from: date = date(2020, 1, 1)
    test_from: date = date(2022, 1, 1)

    def __post_init__(self):
        if self.val_from > self.test_from:
            raise ValueError("Validation months must not start after test months.")

    def of(self, month_col: str = "month_start") -> Column:
        """Return the split ('train', 'val' or 'test') for the month in ``month_col``."""
        month = col(month_col)
        return (
            when(month < self.val_from, "train")
            .when(month < self.test_from, "val")
            .otherwise("test")
        )


SPLITS = DateSplits()
