"""Sales lines and the per-SKU aggregate behind the product and supply reports.

An order line (item) is one unit sold. It has no price, so an item's revenue
is its order's whole total: an order of $10 with three lines adds $30 to
revenue. Profit, margin and category revenue inherit this over-count; the
store and customer reports sum at order grain instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.money import parse_money
from tillroll.functions.numbers import money_over_count, percent_of_money

# DuckDB views of the current tables (latest landed row per id), shared by
# the check SQL of the reports.
CURRENT_TABLES_SQL = """
cur_orders AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
cur_items AS (SELECT * FROM raw_items QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
cur_supplies AS (SELECT * FROM raw_supplies QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
cur_customers AS (SELECT * FROM raw_customers QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
cur_stores AS (SELECT * FROM raw_stores QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1)"""

SALES_LINES_SQL = "WITH " + CURRENT_TABLES_SQL + """
SELECT i.id AS item_id, i.order_id, i.sku, o.customer_id, o.store_id, o.ordered_at,
       o.order_total
FROM cur_items i JOIN cur_orders o ON i.order_id = o.id"""

# Per-SKU aggregate over the sales lines (shared CTE for the SKU reports).
SKU_SALES_CTE = """
lines AS (SELECT i.sku, o.customer_id, o.store_id,
                 CAST(trim(replace(replace(o.order_total, '$', ''), ',', ''))
                      AS DECIMAL(10,2)) AS amount
          FROM cur_items i JOIN cur_orders o ON i.order_id = o.id),
sku_sales AS (SELECT sku, count(*) AS total_sales,
                     count(DISTINCT customer_id) AS unique_customers,
                     count(DISTINCT store_id) AS stores_sold_in,
                     CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
              FROM lines GROUP BY sku)"""

SKU_SALES_SQL = "WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + """
SELECT * FROM sku_sales"""


def _duck_round_ratio(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding of num/den (integers) to cents, in DuckDB."""
    return (f"CAST(CAST(sign({num}) * sign({den}) * ((200 * abs(CAST({num} AS HUGEINT)) "
            f"+ abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) "
            f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))")


PRODUCT_MARGINS_CTE = """
supply_costs AS (SELECT id AS supply_id, name, sku,
                        CAST(trim(replace(replace(cost, '$', ''), ',', '')) AS DECIMAL(10,2)) AS c
                 FROM cur_supplies),
margins AS (
  SELECT s.supply_id, COALESCE(s.name, ss.sku) AS product, ss.sku, ss.total_sales,
         ss.unique_customers, ss.stores_sold_in, ss.total_revenue,
         """ + _duck_round_ratio("ss.total_revenue * 100", "ss.total_sales * 100") + """
           AS avg_revenue_per_sale,
         s.c AS supply_cost,
         CAST(ss.total_revenue - ss.total_sales * COALESCE(s.c, 0) AS DECIMAL(20,2))
           AS gross_profit,
         CASE WHEN ss.total_revenue <> 0 THEN """ + _duck_round_ratio(
    "(ss.total_revenue - ss.total_sales * COALESCE(s.c, 0)) * 10000",
    "ss.total_revenue * 100") + """ END AS gross_margin_pct
  FROM sku_sales ss LEFT JOIN supply_costs s ON ss.sku = s.sku)"""

PRODUCT_MARGINS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SKU_SALES_CTE + ","
                       + PRODUCT_MARGINS_CTE + "\nSELECT * FROM margins")

SUPPLY_DEMAND_CTE = """
sku_units AS (SELECT i.sku, count(*) AS units, count(DISTINCT o.customer_id) AS customers
              FROM cur_items i JOIN cur_orders o ON i.order_id = o.id GROUP BY i.sku),
demand AS (
  SELECT s.id AS supply_id, s.name AS supply_name, s.sku,
         CAST(trim(replace(replace(s.cost, '$', ''), ',', '')) AS DECIMAL(10,2)) AS unit_cost,
         s.perishable,
         CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold,
         CAST(COALESCE(u.customers, 0) AS BIGINT) AS customers_reached,
         CAST(COALESCE(u.units, 0) * CAST(trim(replace(replace(s.cost, '$', ''), ',', ''))
              AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS total_cost
  FROM cur_supplies s LEFT JOIN sku_units u ON s.sku = u.sku)"""

SUPPLY_DEMAND_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + SUPPLY_DEMAND_CTE
                     + "\nSELECT * FROM demand")


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each current order line joined to its current order.

    Inner equi-join on ``items.order_id = orders.id`` (exact text): lines
    with a null or unknown order and orders without lines drop out. Both
    sides are facts, so neither is broadcast by hint; adaptive execution
    may still switch to a broadcast or split a skewed order at run time.
    """
    i = items.select(F.col("id").alias("item_id"), "order_id", "sku")
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "store_id",
                      "ordered_at", "order_total")
    return i.join(o, "order_id", "inner").select(
        "item_id", "order_id", "sku", "customer_id", "store_id", "ordered_at", "order_total")


def sku_sales(lines: DataFrame) -> DataFrame:
    """Per exact SKU text (null one group): units, customers, stores, revenue.

    ``total_revenue`` sums the order's parsed total once per line, so an
    order with k lines of the SKU adds its total k times. Null totals add
    nothing; text that is not money fails the job.
    """
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("store_id").alias("stores_sold_in"),
        F.sum(parse_money("order_total")).cast(DecimalType(20, 2)).alias("total_revenue"),
    )


def sku_units(lines: DataFrame) -> DataFrame:
    """Per SKU: units sold and customers reached, without reading totals."""
    return lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.countDistinct("customer_id").alias("customers_reached"),
    )


def product_margins(sku_sales_df: DataFrame, supplies: DataFrame) -> DataFrame:
    """Per SKU and supply: sales, revenue, unit cost, gross profit and margin.

    Supplies are joined unaggregated, so a SKU with k supplies gives k rows,
    each with the SKU's whole revenue and one supply's cost. A SKU with no
    supply (or a null SKU) gives one row with null supply fields; its
    missing cost counts as 0 in profit, giving a 100% margin.
    """
    s = supplies.select(
        F.col("id").alias("supply_id"), F.col("name").alias("_supply_name"),
        "sku", parse_money("cost").alias("supply_cost"))
    n = F.col("total_sales")
    r = F.col("total_revenue")
    c0 = F.coalesce(F.col("supply_cost"), F.lit(0).cast(DecimalType(10, 2)))
    profit = r - n * c0
    joined = sku_sales_df.join(s, "sku", "left")
    return joined.select(
        "supply_id",
        F.coalesce(F.col("_supply_name"), F.col("sku")).alias("product"),
        "sku", "total_sales", "unique_customers", "stores_sold_in", "total_revenue",
        money_over_count(r, n).alias("avg_revenue_per_sale"),
        "supply_cost",
        profit.cast(DecimalType(20, 2)).alias("gross_profit"),
        percent_of_money(profit, r).alias("gross_margin_pct"),
    )


def supply_demand(supplies: DataFrame, lines: DataFrame) -> DataFrame:
    """Every current supply with its SKU's units sold, customers and total cost.

    Unsold supplies get 0 units. Order totals are not read, so a bad total
    cannot fail this report. Supplies are the preserved side, so only the
    per-SKU aggregate could be broadcast; the planner decides by size.
    """
    units = sku_units(lines)
    s = supplies.select(F.col("id").alias("supply_id"), F.col("name").alias("supply_name"),
                        "sku", parse_money("cost").alias("unit_cost"), "perishable")
    joined = s.join(units, "sku", "left")
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0).cast("long"))
    return joined.select(
        "supply_id", "supply_name", "sku", "unit_cost", "perishable",
        units_sold.alias("units_sold"),
        F.coalesce(F.col("customers_reached"), F.lit(0).cast("long")).alias("customers_reached"),
        (units_sold * F.col("unit_cost")).cast(DecimalType(21, 2)).alias("total_cost"),
    )
