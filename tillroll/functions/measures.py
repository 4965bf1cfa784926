"""Derived sale-line measures, computed on read and never stored.

All arithmetic stays in exact decimals: with decimal(10,2) inputs the unit
price is decimal(11,2), the line total decimal(22,2) and the discount
fraction decimal(15,4).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def discounted_flag(discount: Column) -> Column:
    """1 for a positive per-unit discount, else 0."""
    return F.when(discount > 0, F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType())


def discount_fraction(discount: Column, price: Column) -> Column:
    """Discount as a fraction of the price, 4 decimals rounded half away
    from zero; NULL at price 0."""
    ratio = discount / F.nullif(price, F.lit(0).cast(price_type()))
    return F.round(ratio, 4).cast(T.DecimalType(15, 4))


def unit_price(price: Column, discount: Column) -> Column:
    """Price after the per-unit discount (negative when the discount is
    larger than the price)."""
    return (price - discount).cast(T.DecimalType(11, 2))


def item_total(quantity: Column, price: Column, discount: Column) -> Column:
    """Net line amount: quantity times the unit price."""
    return (quantity * (price - discount)).cast(T.DecimalType(22, 2))


def percent_half_even(part: Column, whole: Column) -> Column:
    """100 x part / whole as decimal(4,1): the exact ratio rounded half to
    even, in integer arithmetic so that no intermediate rounding can move a
    tie; NULL when whole is 0."""
    num = part.cast(T.LongType()) * F.lit(1000)
    den = F.nullif(whole.cast(T.LongType()), F.lit(0))
    # Counts are non-negative and num - (num mod den) divides exactly.
    q = ((num - F.pmod(num, den)) / den).cast(T.LongType())
    twice_rest = (num - q * den) * 2
    tenths = (
        F.when(twice_rest > den, q + 1)
        .when((twice_rest == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return (tenths.cast(T.DecimalType(20, 0)) / F.lit(10)).cast(T.DecimalType(4, 1))


def price_type() -> T.DecimalType:
    return T.DecimalType(10, 2)
