"""Refunds: which order each one pays back, and why products come back.

Refund records name the order they refund. Some refunds were booked as an
order of their own with a negative total; a few of those have no record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import parse_money
from tillroll.functions.numbers import percent_of_counts
from tillroll.functions.text import folded
from tillroll.operators.sales import CURRENT_TABLES_SQL


def refund_orders(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Each refund with the order it refunds, its amount and its reason.

    Both tables hold one current row per id. Orders with a negative total
    and no refund record are refunds too, of an unknown order and without a
    reason. Amounts keep their sign.
    """
    original = orders.select(
        F.col("id").alias("original_order_id"), "customer_id", "store_id", "ordered_at",
        parse_money("order_total").alias("original_amount"), F.lit(True).alias("_found"))
    recorded = refunds.select(
        F.col("id").alias("refund_id"), "original_order_id",
        parse_money("refund_total").alias("refund_amount"), "reason")
    paired = recorded.join(original, "original_order_id", "left").select(
        "refund_id", "original_order_id",
        F.coalesce("_found", F.lit(False)).alias("original_found"),
        "customer_id", "store_id", "ordered_at", "original_amount", "refund_amount", "reason")
    unrecorded = orders.select(F.col("id").alias("refund_id"),
                               parse_money("order_total").alias("refund_amount")) \
        .where(F.col("refund_amount") < 0) \
        .join(refunds.select(F.col("id").alias("refund_id")), "refund_id", "left_anti") \
        .withColumn("original_found", F.lit(False))
    return paired.unionByName(unrecorded, allowMissingColumns=True)


def sku_refund_reasons(refunds: DataFrame, lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Per SKU and refund reason: units refunded and their share of the units sold.

    ``lines`` has one row per ``item_id`` with its ``order_id`` and ``sku``. With
    ``orders`` (one row per ``id``), lines of other orders are not sold and
    don't count. A refund without a list of lines covers its whole order,
    otherwise only the listed lines of that order. Reasons compare without
    case and padding, a blank one counts as none. A line refunded twice for
    one reason counts once.
    """
    reason = folded("reason")
    # In a struct, since collected sets leave nulls out.
    named = refunds.where(F.col("original_order_id").isNotNull()).select(
        F.col("original_order_id").alias("order_id"),
        F.struct(F.when(reason != "", reason).alias("reason")).alias("back"), "item_ids")
    whole = named.where(F.col("item_ids").isNull()).groupBy("order_id").agg(F.collect_set("back").alias("whole"))
    listed = named.select("order_id", "back", F.explode("item_ids").alias("item_id")).groupBy("item_id").agg(
        F.collect_set(F.struct("order_id", "back")).alias("listed"))
    # Each line takes its reasons along, so that the lines are joined and counted only once.
    own = F.transform(F.filter("listed", lambda x: x["order_id"] == F.col("order_id")), lambda x: x["back"])
    none = F.array().cast("array<struct<reason:string>>")
    sold = (lines.select("item_id", "order_id", "sku").join(listed, "item_id", "left")
            .select("order_id", "sku", F.coalesce(own, none).alias("listed")))
    if orders is not None:
        sold = sold.join(orders.select(F.col("id").alias("order_id")), "order_id")
    sold = (sold.join(whole, "order_id", "left")
            .select("sku", F.array_union("listed", F.coalesce("whole", none)).alias("backs")))
    # Every line counts once as sold, without a reason's struct, and once for each reason.
    counts = (sold.select("sku", F.explode(F.concat(F.array(F.lit(None).cast("struct<reason:string>")), "backs")).alias("back"))
              .groupBy("sku", F.col("back").isNotNull().alias("refunded"), F.col("back.reason").alias("reason"))
              .agg(F.count(F.lit(1)).alias("refunded_units")))
    units = F.sum(F.when(~F.col("refunded"), F.col("refunded_units"))).over(Window.partitionBy("sku"))
    return counts.withColumn("units_sold", units).where("refunded").select(
        "sku", "reason", "refunded_units", "units_sold",
        percent_of_counts("refunded_units", "units_sold").alias("refund_pct"))


_CURRENT_REFUNDS = """,
cur_refunds AS (SELECT * FROM raw_refunds QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1)"""

_AMOUNT = "CAST(trim(replace(replace({c}, '$', ''), ',', '')) AS DECIMAL(10,2))"

REFUND_ORDERS_SQL = "WITH " + CURRENT_TABLES_SQL + _CURRENT_REFUNDS + """,
amounts AS (SELECT *, """ + _AMOUNT.format(c="order_total") + """ AS amount FROM cur_orders)
SELECT r.id AS refund_id, r.original_order_id, o.id IS NOT NULL AS original_found,
       o.customer_id, o.store_id, o.ordered_at, o.amount AS original_amount,
       """ + _AMOUNT.format(c="r.refund_total") + """ AS refund_amount, r.reason
FROM cur_refunds r LEFT JOIN amounts o ON o.id = r.original_order_id
UNION ALL
SELECT id, NULL, false, NULL, NULL, NULL, NULL, amount, NULL FROM amounts
WHERE amount < 0 AND id NOT IN (SELECT id FROM cur_refunds)"""

SKU_REFUND_REASONS_SQL = "WITH " + CURRENT_TABLES_SQL + _CURRENT_REFUNDS + """,
lines AS (SELECT i.id, i.order_id, i.sku FROM cur_items i JOIN cur_orders o ON i.order_id = o.id),
sold AS (SELECT sku, count(*) AS n FROM lines GROUP BY sku),
back AS (SELECT l.sku, nullif(lower(trim(r.reason, ' \t\n\r')), '') AS reason,
                count(DISTINCT l.id) AS n
         FROM cur_refunds r JOIN lines l ON l.order_id = r.original_order_id
         WHERE r.item_ids IS NULL OR list_contains(r.item_ids, l.id) GROUP BY ALL)
SELECT b.sku, b.reason, b.n AS refunded_units, s.n AS units_sold,
       CAST(CAST((20000 * CAST(b.n AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(10,2)) AS refund_pct
FROM back b JOIN sold s ON b.sku IS NOT DISTINCT FROM s.sku"""
