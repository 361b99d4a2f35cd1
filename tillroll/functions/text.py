"""Text that people typed, made comparable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import WHITE_SPACE


def folded(c: Column | str) -> Column:
    """The text in lower case without surrounding white space."""
    return F.lower(F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE)))
