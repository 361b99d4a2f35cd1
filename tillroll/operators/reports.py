"""Ranked product and supply reports.

Ties are broken by SKU and supply id (ascending, nulls last), so the rows at
each limit are well defined. Top-k reports sort with a limit, which Spark
runs as a per-partition top-k followed by a merge of k rows per partition,
never a full sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.numbers import percent_of_counts
from tillroll.operators.sales import (
    CURRENT_TABLES_SQL,
    PRODUCT_MARGINS_CTE,
    SKU_SALES_CTE,
    SUPPLY_DEMAND_CTE,
)

PRODUCT_COLUMNS = ["product", "sku", "total_sales", "unique_customers", "stores_sold_in",
                   "total_revenue", "avg_revenue_per_sale", "supply_cost", "gross_profit",
                   "gross_margin_pct"]

SUPPLY_COLUMNS = ["supply_name", "sku", "unit_cost", "perishable", "units_sold",
                  "customers_reached", "total_cost"]


def _ranked(df: DataFrame, order: list, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def _product_order() -> list:
    return [F.col("total_sales").desc(), F.col("sku").asc_nulls_last(),
            F.col("supply_id").asc_nulls_last()]


def top_products(margins: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most purchased products with revenue, cost, profit and margin.

    Rows of :func:`~tillroll.operators.sales.product_margins` by units sold;
    a SKU with several supplies may fill several rows.
    """
    return _ranked(margins, _product_order(), n, PRODUCT_COLUMNS)


def best_seller(margins: DataFrame) -> DataFrame:
    """The single most purchased product: the first row of :func:`top_products`."""
    return margins.orderBy(*_product_order()).limit(1).select(*PRODUCT_COLUMNS)


def category_sales(sku_sales_df: DataFrame, prefix_len: int = 3) -> DataFrame:
    """Sales per category, the first ``prefix_len`` characters of the SKU.

    Categories compare exactly ('bev' and 'BEV' differ); a null SKU gives a
    null category. Every category is returned with its ``position``.
    """
    by_cat = sku_sales_df.groupBy(F.substring("sku", 1, prefix_len).alias("category")).agg(
        F.countDistinct("sku").alias("unique_products"),
        F.sum("total_sales").alias("total_category_sales"),
        F.sum("total_revenue").cast(DecimalType(30, 2)).alias("total_category_revenue"),
    )
    # One row per category prefix: a small, bounded input for the ordering window.
    w = Window.orderBy(F.col("total_category_sales").desc(), F.col("category").asc_nulls_last())
    return by_cat.select(F.row_number().over(w).alias("position"), "category",
                         "unique_products", "total_category_sales", "total_category_revenue")


def top_skus(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent SKUs among current order lines, orphans included.

    This is the fallback product report: it needs no join, so it still runs
    when order totals cannot be parsed.
    """
    counts = items.groupBy("sku").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("sku").asc_nulls_last()]
    return _ranked(counts, order, n, ["sku", "count"])


def supply_chain(demand: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` supplies whose SKUs sell most (rows of ``supply_demand``)."""
    order = [F.col("units_sold").desc(), F.col("sku").asc_nulls_last(),
             F.col("supply_id").asc_nulls_last()]
    return _ranked(demand, order, n, SUPPLY_COLUMNS)


def sku_rank_by_category(sku_sales_df: DataFrame, k: int = 5,
                         prefix_len: int = 3) -> DataFrame:
    """The ``k`` best-selling SKUs within each category.

    The ranking window is partitioned by category over one row per SKU,
    and Spark applies the rank limit inside each partition before the
    shuffle.
    """
    s = sku_sales_df.where(F.col("sku").isNotNull()).withColumn(
        "category", F.substring("sku", 1, prefix_len))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("sku").asc())
    return s.select("category", F.row_number().over(w).alias("rank"), "sku", "total_sales",
                    "total_revenue").where(F.col("rank") <= k)


def unsupplied_skus(sku_sales_df: DataFrame, supplies: DataFrame) -> DataFrame:
    """Sold SKUs no current supply serves; their margins show as 100%."""
    supplied = supplies.select("sku").where(F.col("sku").isNotNull())
    return sku_sales_df.where(F.col("sku").isNotNull()) \
        .join(supplied, "sku", "left_anti") \
        .select("sku", "total_sales", "total_revenue")


def supply_fanout(supplies: DataFrame, lines: DataFrame) -> DataFrame:
    """SKUs served by two or more supplies, with their units sold."""
    per_sku = supplies.where(F.col("sku").isNotNull()).groupBy("sku") \
        .agg(F.count(F.lit(1)).alias("supply_count")).where(F.col("supply_count") >= 2)
    units = lines.where(F.col("sku").isNotNull()).groupBy("sku") \
        .agg(F.count(F.lit(1)).alias("units"))
    return per_sku.join(units, "sku", "left").select(
        "sku", "supply_count",
        F.coalesce(F.col("units"), F.lit(0).cast("long")).alias("units_sold"))


def perishable_split(demand: DataFrame) -> DataFrame:
    """Supply demand grouped by perishability, a null flag counting as false."""
    return demand.groupBy(F.coalesce(F.col("perishable"), F.lit(False)).alias("perishable")).agg(
        F.count(F.lit(1)).alias("supply_count"),
        F.countDistinct("sku").alias("sku_count"),
        F.sum("units_sold").alias("units_used"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast(DecimalType(31, 2)).alias("total_cost"),
    )


def supply_utilization(supplies: DataFrame, units: DataFrame) -> DataFrame:
    """Per supply, the share of all units sold that use it (in percent).

    ``units`` holds ``units_sold`` per SKU, the null SKU included; their sum
    is the total. Several supplies of one SKU each get the SKU's full share.
    """
    total = units.select(F.sum("units_sold")).scalar()
    sold = F.coalesce(F.col("units_sold"), F.lit(0).cast("long"))
    return supplies.select(F.col("id").alias("supply_id"), "sku") \
        .join(units.select("sku", "units_sold"), "sku", "left") \
        .select("supply_id", "sku", sold.alias("units_sold"),
                percent_of_counts(sold, total).alias("utilization_pct"))


TOP_PRODUCTS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + ","
                    + PRODUCT_MARGINS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, sku ASC NULLS LAST,
                               supply_id ASC NULLS LAST) AS INTEGER) AS rank,
       product, sku, total_sales, unique_customers, stores_sold_in, total_revenue,
       avg_revenue_per_sale, supply_cost, gross_profit, gross_margin_pct
FROM margins ORDER BY rank LIMIT 20""")

BEST_SELLER_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + ","
                   + PRODUCT_MARGINS_CTE + """
SELECT product, sku, total_sales, unique_customers, stores_sold_in, total_revenue,
       avg_revenue_per_sale, supply_cost, gross_profit, gross_margin_pct
FROM margins ORDER BY total_sales DESC, sku ASC NULLS LAST, supply_id ASC NULLS LAST LIMIT 1""")

CATEGORY_SALES_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + """,
cats AS (SELECT substr(sku, 1, 3) AS category, count(DISTINCT sku) AS unique_products,
                CAST(sum(total_sales) AS BIGINT) AS total_category_sales,
                CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_category_revenue
         FROM sku_sales GROUP BY substr(sku, 1, 3))
SELECT CAST(row_number() OVER (ORDER BY total_category_sales DESC, category ASC NULLS LAST)
            AS INTEGER) AS position, * FROM cats""")

TOP_SKUS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
counts AS (SELECT sku, count(*) AS count FROM cur_items GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY count DESC, sku ASC NULLS LAST) AS INTEGER) AS rank,
       sku, count
FROM counts ORDER BY rank LIMIT 10"""

SUPPLY_CHAIN_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SUPPLY_DEMAND_CTE + """
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, sku ASC NULLS LAST,
                               supply_id ASC NULLS LAST) AS INTEGER) AS rank,
       supply_name, sku, unit_cost, perishable, units_sold, customers_reached, total_cost
FROM demand ORDER BY rank LIMIT 15""")

SKU_RANK_BY_CATEGORY_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + """
SELECT * FROM (
  SELECT substr(sku, 1, 3) AS category,
         CAST(row_number() OVER (PARTITION BY substr(sku, 1, 3)
                                 ORDER BY total_sales DESC, sku ASC) AS INTEGER) AS rank,
         sku, total_sales, total_revenue
  FROM sku_sales WHERE sku IS NOT NULL) WHERE rank <= 5""")

UNSUPPLIED_SKUS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + """
SELECT sku, total_sales, total_revenue FROM sku_sales
WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM cur_supplies WHERE sku IS NOT NULL)""")

SUPPLY_FANOUT_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + """
SELECT s.sku, count(*) AS supply_count,
       CAST(COALESCE(max(ss.total_sales), 0) AS BIGINT) AS units_sold
FROM cur_supplies s LEFT JOIN sku_sales ss ON s.sku = ss.sku
WHERE s.sku IS NOT NULL GROUP BY s.sku HAVING count(*) >= 2""")

PERISHABLE_SPLIT_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SUPPLY_DEMAND_CTE + """
SELECT COALESCE(perishable, false) AS perishable, count(*) AS supply_count,
       count(DISTINCT sku) AS sku_count, CAST(sum(units_sold) AS BIGINT) AS units_used,
       CAST(COALESCE(sum(total_cost), 0) AS DECIMAL(31,2)) AS total_cost
FROM demand GROUP BY COALESCE(perishable, false)""")

SUPPLY_UTILIZATION_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SUPPLY_DEMAND_CTE + """,
n AS (SELECT count(*) AS n FROM cur_items i JOIN cur_orders o ON i.order_id = o.id)
SELECT supply_id, sku, units_sold,
       CASE WHEN n.n > 0 THEN CAST(CAST((200 * 100 * CAST(units_sold AS HUGEINT) + n.n)
            // (2 * n.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS utilization_pct
FROM demand, n""")
