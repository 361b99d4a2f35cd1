"""Market-basket reports: SKUs bought together and repeat buyers.

Pairs are counted from the distinct SKUs of each order. Reducing an order to
its distinct SKUs first bounds the pairs one order can emit by the size of
the catalogue, not by the number of lines, so a very large order cannot
blow up one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import CURRENT_TABLES_SQL


def basket_pairs(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` SKU pairs bought together in the most orders, with support.

    ``support`` is the pair's order count over the number of orders with at
    least one SKU line.
    """
    baskets = lines.where(F.col("sku").isNotNull()).select("order_id", "sku").distinct()
    a = baskets.select("order_id", F.col("sku").alias("sku_a"))
    b = baskets.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select(F.countDistinct("order_id")).scalar()
    order = [F.col("orders").desc(), F.col("sku_a").asc(), F.col("sku_b").asc()]
    top = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "sku_a", "sku_b", "orders",
                      (F.col("orders") / total).cast("double").alias("support"))


def sku_repeat_buyers(lines: DataFrame) -> DataFrame:
    """Per SKU: buyers, buyers with the SKU in two or more orders, and their rate."""
    l = lines.where(F.col("sku").isNotNull() & F.col("customer_id").isNotNull())
    per_buyer = l.groupBy("sku", "customer_id").agg(
        F.countDistinct("order_id").alias("_orders"))
    return per_buyer.groupBy("sku").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double"))


BASKET_PAIRS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
b AS (SELECT DISTINCT i.order_id, i.sku FROM cur_items i JOIN cur_orders o ON i.order_id = o.id
      WHERE i.sku IS NOT NULL),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY 1, 2),
t AS (SELECT count(DISTINCT order_id) AS n FROM b)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, sku_a, sku_b) AS INTEGER) AS rank,
       sku_a, sku_b, orders, orders / t.n AS support
FROM p, t ORDER BY rank LIMIT 100"""

SKU_REPEAT_BUYERS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
pb AS (SELECT i.sku, o.customer_id, count(DISTINCT i.order_id) AS n
       FROM cur_items i JOIN cur_orders o ON i.order_id = o.id
       WHERE i.sku IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT sku, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM pb GROUP BY sku"""
