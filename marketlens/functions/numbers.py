"""Exact arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(dividend: Column, divisor: Column, places: int) -> Column:
    """Quotient of two whole numbers, rounded once, half away from zero; null for a divisor of 0.

    Decimal division rounds to its own scale first, so rounding its result would round twice.
    """
    scaled = F.abs(dividend).cast("decimal(30,0)") * (2 * 10**places) + divisor.cast("decimal(20,0)")
    twice = F.when(divisor != 0, divisor).cast("decimal(20,0)") * 2
    whole = ((scaled - scaled % twice) / twice).cast("double") / 10**places
    return F.when(dividend < 0, -whole).otherwise(whole)
