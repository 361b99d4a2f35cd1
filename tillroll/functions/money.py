"""Money text to exact decimals.

The shop API sends amounts as text such as ``$1,204.50``, ``-$12.00`` or
``25.10``. An amount is parsed by removing every ``$`` and ``,`` and the
surrounding white space; what is left must be an optional minus sign,
digits, and optionally a point with digits. It is rounded half away from
zero to two places as ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)

# ASCII white space, as it may surround any text the API sends.
WHITE_SPACE = " \t\n\r\x0b\x0c"

# What is left of a money text after removing '$', ',' and outer white space.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_digits(c: Column | str) -> Column:
    """The numeric part of a money text: '$' and ',' removed, trimmed."""
    return F.btrim(F.translate(_col(c), "$,", ""), F.lit(WHITE_SPACE))


def is_money(c: Column | str) -> Column:
    """True when the text is money text, null when the text is null.

    Only the shape is checked here; an amount beyond ``decimal(10,2)`` is
    still money text but fails :func:`parse_money`.
    """
    return money_digits(c).rlike(MONEY_PATTERN)


def is_valid_money(c: Column | str) -> Column:
    """True when the text parses to a ``decimal(10,2)``; false otherwise.

    Null text counts as valid (a missing amount is allowed).
    """
    col = _col(c)
    return col.isNull() | (
        is_money(col) & money_digits(col).try_cast(MONEY).isNotNull()
    )


def parse_money(c: Column | str, strict: bool = True) -> Column:
    """Parse money text into ``decimal(10,2)``, rounding half away from zero.

    Null stays null. With ``strict`` any other text (empty, ``N/A``,
    letters) or an amount beyond ``decimal(10,2)`` fails the job when the
    row is evaluated; otherwise it becomes null.
    """
    col = _col(c)
    digits = money_digits(col)
    if not strict:
        return F.when(digits.rlike(MONEY_PATTERN), digits.try_cast(MONEY))
    # The cast itself raises on overflow under ANSI rules, and the
    # explicit error covers text that a cast would otherwise accept
    # (such as '1e3').
    return (
        F.when(col.isNull(), F.lit(None).cast(MONEY))
        .when(digits.rlike(MONEY_PATTERN), digits.cast(MONEY))
        .otherwise(F.raise_error(F.concat(F.lit("not money text: "), col)).cast(MONEY))
    )


def clean_money(df: DataFrame, columns: list[str], strict: bool = True) -> DataFrame:
    """Convert money text columns of a table to ``decimal(10,2)`` in place."""
    return df.select(*[parse_money(c, strict).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


# Check SQL (DuckDB): current order totals as exact amounts.
CLEAN_MONEY_SQL = """
SELECT id, order_total,
       CAST(trim(replace(replace(order_total, '$', ''), ',', '')) AS DECIMAL(10,2)) AS amount
FROM raw_orders QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1"""
