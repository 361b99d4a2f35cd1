"""Record lineage and "latest landed record wins".

Every landed row carries ``_load_id`` (the load that landed it), ``_page``
and ``_pos`` (where it sat in that load). A key's current state is its row
with the greatest ``(_load_id, _page, _pos)``; rows that share a lineage are
copies of one record.

Selecting the latest row per key is a ``row_number() == 1`` over a window
partitioned by the key and ordered by lineage. Spark plans it as a
group limit with a partial step before the shuffle, so copies and
superseded versions collapse map-side and a key with many versions never
gathers its rows in one task; and columns a report does not use are pruned
from the scan through the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINEAGE = ("_load_id", "_page", "_pos")


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def require_not_null(c: str, what: str) -> Column:
    """The column itself, failing the job when a row holds null."""
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(what))).otherwise(F.col(c)).alias(c)


def _top_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1) \
        .drop("_rank")


def latest_per_key(df: DataFrame, key: str | Sequence[str],
                   order_by: Sequence[str] = LINEAGE) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Column order of ``df`` is kept. Ties between rows with equal
    ``order_by`` values must be copies (any one of them is returned).
    """
    return _top_per_key(df, _names(key), [F.col(c).desc() for c in order_by])


def dedup_by_key(df: DataFrame, key: str | Sequence[str] = "id",
                 order_by: Sequence[str] = LINEAGE) -> DataFrame:
    """Primary-key enforcement: the latest row per key; a null key fails the job."""
    keys = _names(key)
    checked = df.select(*[
        require_not_null(c, f"null primary key {c}") if c in keys else F.col(c)
        for c in df.columns
    ])
    return latest_per_key(checked, keys, order_by)


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order_by: Sequence[str] = LINEAGE) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` values."""
    return _top_per_key(df, _names(key), [F.col(c).asc() for c in order_by])
