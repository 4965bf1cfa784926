"""Date column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale date is YYYY-MM-DD, optionally followed by a time of day written
# with a space or a T separator.
SALE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"


def sale_day(sale_date: Column) -> Column:
    """Sale day of a sale_date text; NULL when missing or malformed.

    The first ten characters become the date when they are a real calendar
    day and the rest is empty or a time of day; the time is discarded.
    """
    return F.when(
        sale_date.rlike(SALE_DATE_PATTERN),
        F.substring(sale_date, 1, 10).try_cast("date"),
    )


def unparseable_date(sale_date: Column, day: Column) -> Column:
    """True when a non-null sale_date did not give a sale day."""
    return sale_date.isNotNull() & day.isNull()


def delivery_day(source_file: Column) -> Column:
    """Delivery day from a file named lines_YYYYMMDD_NNN.csv."""
    digits = F.regexp_extract(source_file, r"_(\d{8})_", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def parse_compact_date(text: Column) -> Column:
    """A date written as exactly eight digits YYYYMMDD; NULL otherwise."""
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
