"""Exact rounding of ratios.

Decimal division in Spark keeps a limited number of fraction digits, so
``round(a / b, 2)`` can round twice (``99.874999`` kept as ``99.875000``
becomes ``99.88``). These helpers round in integers instead: for integer
valued ``n`` and ``d``, ``n / d`` rounded half away from zero to two places
is ``sign(n) * sign(d) * floor((200*|n| + |d|) / (2*|d|)) / 100``, with the
floor taken exactly through the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wide(v: int) -> Column:
    return F.lit(v).cast(_WIDE)


def cents(c: Column | str) -> Column:
    """A two-place decimal as an integer number of hundredths."""
    return (_col(c) * 100).cast(_WIDE)


def exact_floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integer-valued ``a`` and positive ``b``."""
    return ((a - a % b) / b).cast(_WIDE)


def round_ratio(num: Column | str, den: Column | str, places: int = 2,
                result_type: DecimalType = DecimalType(20, 2)) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Both inputs must hold integer values. The result is null when either
    input is null or ``den`` is 0.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    scale = 10 ** places
    two_d = (_wide(2) * F.abs(d)).cast(_WIDE)
    q = (_wide(2 * scale) * F.abs(n) + F.abs(d)).cast(_WIDE)
    units = F.when(d != 0, exact_floor_div(q, two_d))
    signed = (F.signum(n) * F.signum(d)).cast(_WIDE) * units
    return (signed.cast(_WIDE) / scale).cast(result_type)


def money_over_count(amount: Column | str, count: Column | str,
                     result_type: DecimalType = DecimalType(20, 2)) -> Column:
    """A two-place amount divided by a count, rounded exactly to cents."""
    # amount / n = cents(amount) / (100 * n)
    return round_ratio(cents(amount), _col(count).cast(_WIDE) * 100,
                       result_type=result_type)


def percent_of_money(part: Column | str, whole: Column | str,
                     result_type: DecimalType = DecimalType(20, 2)) -> Column:
    """``100 * part / whole`` for two-place amounts, rounded exactly."""
    return round_ratio(cents(part) * 100, cents(whole), result_type=result_type)


def percent_of_counts(part: Column | str, whole: Column | str,
                      result_type: DecimalType = DecimalType(10, 2)) -> Column:
    """``100 * part / whole`` for counts, rounded exactly to two places."""
    return round_ratio(_col(part).cast(_WIDE) * 100, whole, result_type=result_type)
