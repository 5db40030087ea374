"""Lenient parsing of the raw text columns and time arithmetic.

Malformed values become null rather than failing the job (ANSI mode stays
on, so every conversion here is a ``try_`` form or guarded by a pattern).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ``yyyy-MM-dd HH:mm:ss``; the calendar check is done by
# try_make_timestamp_ntz, which returns null for dates such as February 30.
TIMESTAMP_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"

# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"


def parse_timestamp(c: Column) -> Column:
    """Text to ``timestamp_ntz`` when well formed and a real time, else null.

    The fields are assembled without any time zone, so a local time that falls
    into a daylight-saving gap is kept as written.
    """
    # Fixed positions of year, month, day, hour, minute and second once the
    # layout is validated; substrings are far cheaper than regex groups.
    fields = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))
    part = [F.substring(c, start, length).try_cast("int") for start, length in fields]
    return F.when(c.rlike(TIMESTAMP_PATTERN),
                  F.try_make_timestamp_ntz(*part)).otherwise(
        F.lit(None).cast("timestamp_ntz"))


def parse_money(c: Column) -> Column:
    """Plain decimal text to ``decimal(18,2)``, rounded half-up to cents; anything else to null.

    Digits after the third decimal cannot change the result. They are cut off first, as a cast of the whole
    text to a fixed scale would round once more.
    """
    point = F.instr(c, ".")
    digits = F.when(point > 0, F.substring(c, F.lit(1), point + 3)).otherwise(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.round(digits.try_cast("decimal(38,3)"), 2).try_cast("decimal(18,2)"))


def parse_truncated_int(c: Column) -> Column:
    """Plain decimal text truncated toward zero (``2.7`` gives 2); anything else to null."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.substring_index(c, ".", 1).try_cast("int"))


def day_span(end: Column, start: Column) -> Column:
    """Signed ``end - start`` in days with fractions (seconds / 86400)."""
    seconds = (end - start).try_cast("decimal(20,6)").cast("double")
    return seconds / F.lit(86400.0)


def month_key(d: Column) -> Column:
    """``yyyy-MM`` of a date, computed without a time zone; null for null."""
    return F.when(d.isNotNull(),
                  F.format_string("%04d-%02d", F.year(d), F.month(d)))
