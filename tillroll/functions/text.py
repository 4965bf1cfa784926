"""Text column expressions: missing-value tokens, blanks and folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in delivered extracts; compared exactly,
# case and spaces included. The empty string is one of them.
NA_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NA", "nan", "NaN", "None", "<NA>", "#N/A")


def null_if_token(c: Column) -> Column:
    """The value, or NULL when it is a missing-value token."""
    return F.when(~c.isin(*NA_TOKENS), c)


def is_blank(c: Column) -> Column:
    """True for non-null text made only of white space, any Unicode kind."""
    return c.rlike(r"(?U)^\s*$") & c.isNotNull()


def fold(c: Column) -> Column:
    """Trim white space at both ends and lower-case, to spot label variants."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
