"""Value changes across loads: corrected order totals and supply costs.

Each key's landed rows are ordered by lineage in one window partitioned by
the key. Copies (rows with the same lineage) are collapsed first, with a
map-side partial step, so however many times a record was landed, a key's
window group holds only its distinct versions (at most one per landing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.lineage import LINEAGE
from tillroll.functions.money import parse_money
from tillroll.functions.numbers import percent_of_money


def _changes(raw: DataFrame, value: str, extra: list[str]) -> DataFrame:
    versions = raw.select("id", value, *extra, *LINEAGE).dropDuplicates(["id", *LINEAGE])
    w = Window.partitionBy("id").orderBy(*LINEAGE)
    return versions.select(
        "id", *extra, F.col("_load_id").alias("changed_load_id"),
        F.lag(value).over(w).alias("_old"), F.col(value).alias("_new"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("_old").eqNullSafe(F.col("_new")))


def order_total_changes(raw_orders: DataFrame) -> DataFrame:
    """Each change of an order's total text across loads, with the amount delta."""
    ch = _changes(raw_orders, "order_total", [])
    return ch.select(
        "id", "changed_load_id", F.col("_old").alias("old_total"),
        F.col("_new").alias("new_total"),
        (parse_money("_new") - parse_money("_old")).cast(DecimalType(11, 2)).alias("delta"))


def supply_cost_changes(raw_supplies: DataFrame) -> DataFrame:
    """Each change of a supply's cost text across loads, with the percent change."""
    ch = _changes(raw_supplies, "cost", ["sku"])
    old = parse_money("_old")
    new = parse_money("_new")
    return ch.select(
        F.col("id").alias("supply_id"), "sku", "changed_load_id",
        old.alias("old_cost"), new.alias("new_cost"),
        percent_of_money(new - old, old, DecimalType(12, 2)).alias("change_pct"))


_MONEY = "CAST(trim(replace(replace({c}, '$', ''), ',', '')) AS DECIMAL(10,2))"

ORDER_TOTAL_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (id, _load_id, _page, _pos) id, order_total, _load_id, _page, _pos
           FROM raw_orders),
l AS (SELECT id, _load_id, order_total AS new_total,
             lag(order_total) OVER (PARTITION BY id ORDER BY _load_id, _page, _pos) AS old_total,
             row_number() OVER (PARTITION BY id ORDER BY _load_id, _page, _pos) AS n
      FROM v)
SELECT id, _load_id AS changed_load_id, old_total, new_total,
       CAST(""" + _MONEY.format(c="new_total") + " - " + _MONEY.format(c="old_total") + """
            AS DECIMAL(11,2)) AS delta
FROM l WHERE n > 1 AND old_total IS DISTINCT FROM new_total"""

SUPPLY_COST_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT ON (id, _load_id, _page, _pos) id, sku, cost, _load_id, _page, _pos
           FROM raw_supplies),
l AS (SELECT id, sku, _load_id, cost AS new_cost_t,
             lag(cost) OVER (PARTITION BY id ORDER BY _load_id, _page, _pos) AS old_cost_t,
             row_number() OVER (PARTITION BY id ORDER BY _load_id, _page, _pos) AS n
      FROM v),
c AS (SELECT id AS supply_id, sku, _load_id AS changed_load_id,
             """ + _MONEY.format(c="old_cost_t") + """ AS old_cost,
             """ + _MONEY.format(c="new_cost_t") + """ AS new_cost
      FROM l WHERE n > 1 AND old_cost_t IS DISTINCT FROM new_cost_t)
SELECT *, CASE WHEN old_cost <> 0 THEN CAST(CAST(
         sign((new_cost - old_cost) * 10000) * sign(old_cost * 100)
         * ((200 * abs(CAST((new_cost - old_cost) * 10000 AS HUGEINT))
             + abs(CAST(old_cost * 100 AS HUGEINT)))
            // (2 * abs(CAST(old_cost * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(12,2)) END AS change_pct
FROM c"""
