"""Store and chain-level sales over time.

These reports sum order totals at order grain (each order once), unlike the
per-SKU reports. Units are counted from the current order lines of the
orders in each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.lineage import first_per_key, latest_per_key
from tillroll.functions.money import parse_money
from tillroll.functions.numbers import (cents, money_over_count, percent_of_counts, percent_of_money,
                                        round_ratio)
from tillroll.functions.times import month_index_text, utc_date, utc_month, utc_month_index
from tillroll.operators.sales import CURRENT_TABLES_SQL


def _zero() -> F.Column:
    return F.lit(0).cast(DecimalType(20, 2))


def _revenue() -> F.Column:
    return F.coalesce(F.sum(parse_money("order_total")), _zero()).cast(DecimalType(20, 2))


def _units_per_order(items: DataFrame) -> DataFrame:
    """Current order lines counted per order id (partial counts map-side)."""
    return items.where(F.col("order_id").isNotNull()).groupBy("order_id") \
        .agg(F.count(F.lit(1)).alias("_units"))


def _with_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their number of current lines (0 when none)."""
    u = _units_per_order(items).withColumnRenamed("order_id", "id")
    return orders.join(u, "id", "left").withColumn(
        "_units", F.coalesce(F.col("_units"), F.lit(0).cast("long")))


def store_performance(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per current store, idle ones included: orders, customers, revenue, AOV."""
    per_store = orders.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum(parse_money("order_total")).alias("_revenue"),
    )
    s = stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    joined = s.join(per_store, "store_id", "left")
    count = F.coalesce(F.col("order_count"), F.lit(0).cast("long"))
    revenue = F.coalesce(F.col("_revenue"), _zero()).cast(DecimalType(20, 2))
    return joined.select(
        "store_id", "store_name", count.alias("order_count"),
        F.coalesce(F.col("unique_customers"), F.lit(0).cast("long")).alias("unique_customers"),
        revenue.alias("revenue"),
        F.when(count > 0, money_over_count(revenue, count)).alias("avg_order_value"),
    )


def store_daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per store and UTC day: orders, revenue and units."""
    o = orders.where(F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull())
    o = _with_units(o, items)
    return o.groupBy("store_id", utc_date("ordered_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"),
        F.sum("_units").alias("units"))


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC month: orders, distinct customers, revenue, units and AOV."""
    o = _with_units(orders.where(F.col("ordered_at").isNotNull()), items)
    per_month = o.groupBy(utc_month("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        _revenue().alias("revenue"),
        F.sum("_units").alias("units"))
    return per_month.withColumn("avg_order_value",
                                money_over_count("revenue", "orders"))


def category_store_units(lines: DataFrame, prefix_len: int = 3) -> DataFrame:
    """Units and orders per store and SKU category."""
    l = lines.where(F.col("store_id").isNotNull() & F.col("sku").isNotNull())
    return l.groupBy("store_id", F.substring("sku", 1, prefix_len).alias("category")).agg(
        F.count(F.lit(1)).alias("units"), F.countDistinct("order_id").alias("orders"))


def store_best_sellers(lines: DataFrame) -> DataFrame:
    """Each store's best-selling SKU by units, with its share of the store's units.

    Units are first counted per (store, SKU), so the per-store window only
    sees one row per SKU the store sold, however busy the store is.
    """
    l = lines.where(F.col("store_id").isNotNull() & F.col("sku").isNotNull())
    per_sku = l.groupBy("store_id", "sku").agg(F.count(F.lit(1)).alias("units"))
    store = Window.partitionBy("store_id")
    ranked = store.orderBy(F.col("units").desc(), F.col("sku").asc())
    return per_sku.select(
        "store_id", "sku", "units", F.sum("units").over(store).alias("store_units"),
        F.row_number().over(ranked).alias("_rank"),
    ).where(F.col("_rank") == 1).select(
        "store_id", "sku", "units", "store_units",
        percent_of_counts("units", "store_units").alias("share_pct"))


def refunds_by_store(orders: DataFrame) -> DataFrame:
    """Per store and UTC month: orders, refunds (negative totals) and amount refunded.

    Orders need a store, a time and a total. ``refunded`` is the sum of the
    refunds' absolute amounts; ``refund_rate`` is refunds over orders.
    """
    o = orders.where(F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull()
                     & F.col("order_total").isNotNull()) \
        .select("store_id", utc_month("ordered_at").alias("month"),
                parse_money("order_total").alias("amount"))
    refund = F.col("amount") < 0
    agg = o.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, -F.col("amount"))), _zero())
        .cast(DecimalType(20, 2)).alias("refunded"))
    return agg.withColumn("refund_rate", (F.col("refunds") / F.col("orders")).cast("double"))


def store_category_mix_change(lines: DataFrame, orders: DataFrame,
                              prefix_len: int = 3) -> DataFrame:
    """Per store and category: its share of units in the last two complete months.

    The month of the newest order counts as incomplete. A share is null when
    the store sold nothing that month; the change is taken between the
    rounded shares.
    """
    month = orders.select(F.max(utc_month_index("ordered_at"))).scalar() - 1
    sold_in = utc_month_index("ordered_at")
    units = lines.where(F.col("store_id").isNotNull() & F.col("sku").isNotNull()
                        & sold_in.between(month - 1, month)) \
        .groupBy("store_id", F.substring("sku", 1, prefix_len).alias("category")) \
        .agg(F.count_if(sold_in == month).alias("units"),
             F.count_if(sold_in == month - 1).alias("previous_units"))
    store = Window.partitionBy("store_id")  # one row per category
    shares = units.select(
        "store_id", "category", month_index_text(month).alias("month"), "units", "previous_units",
        percent_of_counts("units", F.sum("units").over(store)).alias("share_pct"),
        percent_of_counts("previous_units", F.sum("previous_units").over(store))
        .alias("previous_share_pct"))
    return shares.withColumn("change_points", (F.col("share_pct") - F.col("previous_share_pct"))
                             .cast(DecimalType(10, 2)))


def sku_costs(supply_log: DataFrame) -> DataFrame:
    """What one unit of each SKU cost in supplies, as periods without gaps.

    ``supply_log`` holds every landed supply record. A supply counts for the
    SKU of its newest record; each record's cost holds from its load (Unix
    seconds) to the supply's next one, the first record's also before it.
    Returns ``sku, since, until, cost``; the first ``since`` and the last
    ``until`` are open (null).
    """
    current = latest_per_key(supply_log, "id").where(F.col("sku").isNotNull()).select("id", "sku")
    cost = F.coalesce(parse_money("cost"), F.lit(0)).cast(DecimalType(20, 2))
    # The first record alone holds before its load; later ones of that load replace it.
    first = first_per_key(supply_log, "id").select("id", F.lit(None).cast("long").alias("since"),
                                                   cost.alias("cost"))
    later = latest_per_key(supply_log, ["id", "_load_id"]).select(
        "id", F.col("_load_id").alias("since"), cost.alias("cost"))
    supply = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    steps = first.unionByName(later).select(
        "id", "since", (F.col("cost") - F.coalesce(F.lag("cost").over(supply), F.lit(0)))
        .alias("step")).where(F.col("since").isNull() | (F.col("step") != 0))
    per_sku = steps.join(current, "id").groupBy("sku", "since").agg(F.sum("step").alias("step"))
    sku = Window.partitionBy("sku").orderBy(F.col("since").asc_nulls_first())
    return per_sku.select("sku", "since", F.lead("since").over(sku).alias("until"),
                          F.sum("step").over(sku).cast(DecimalType(20, 2)).alias("cost"))


def store_profit(orders: DataFrame, items: DataFrame, supply_log: DataFrame) -> DataFrame:
    """Per store and UTC month: revenue, units, supply cost, profit and margin.

    Each order's total counts once, and each unit is charged with the costs
    of its SKU's supplies in force when it was ordered.
    """
    dated = orders.where(F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull())
    key = ["store_id", "month"]
    sales = dated.select("store_id", utc_month("ordered_at").alias("month"), "order_total") \
        .groupBy(*key).agg(_revenue().alias("revenue"))
    placed = dated.select(F.col("id").alias("order_id"), "store_id",
                          utc_month("ordered_at").alias("month"),
                          F.unix_seconds("ordered_at").alias("at"))
    costs = sku_costs(supply_log).withColumnRenamed("sku", "_sku")
    in_force = ((F.col("sku") == F.col("_sku"))
                & (F.col("since").isNull() | (F.col("since") <= F.col("at")))
                & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    charged = items.select("order_id", "sku").join(placed, "order_id") \
        .join(costs, in_force, "left") \
        .groupBy(*key).agg(F.count(F.lit(1)).alias("units"), F.sum("cost").alias("cost"))
    cost = F.coalesce(F.col("cost"), _zero()).cast(DecimalType(20, 2))
    profit = (F.col("revenue") - F.col("supply_cost")).cast(DecimalType(20, 2))
    return sales.join(charged, key, "left") \
        .select(*key, "revenue", F.coalesce("units", F.lit(0).cast("long")).alias("units"),
                cost.alias("supply_cost")) \
        .withColumn("gross_profit", profit) \
        .withColumn("margin_pct", percent_of_money("gross_profit", "revenue"))


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have one, two, three or more lines."""
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    return sizes.groupBy("items_per_order").agg(F.count(F.lit(1)).alias("orders"))


_MONEY_SQL = "CAST(trim(replace(replace({c}, '$', ''), ',', '')) AS DECIMAL(10,2))"


def _duck_money_over_count(amount: str, count: str) -> str:
    return (f"CAST(CAST(sign({amount}) * ((200 * abs(CAST({amount} * 100 AS HUGEINT)) "
            f"+ 100 * {count}) // (200 * {count})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))")


STORE_PERFORMANCE_SQL = "WITH " + CURRENT_TABLES_SQL + """,
agg AS (SELECT store_id, count(*) AS n, count(DISTINCT customer_id) AS c,
               sum(""" + _MONEY_SQL.format(c="order_total") + """) AS r
        FROM cur_orders WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT s.id AS store_id, s.name AS store_name, CAST(COALESCE(a.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(a.c, 0) AS BIGINT) AS unique_customers,
       CAST(COALESCE(a.r, 0) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN a.n > 0 THEN """ + _duck_money_over_count("COALESCE(a.r, 0)", "a.n") + """
       END AS avg_order_value
FROM cur_stores s LEFT JOIN agg a ON s.id = a.store_id"""

_UNITS_CTE = """
units AS (SELECT order_id, count(*) AS u FROM cur_items GROUP BY order_id),
ou AS (SELECT o.*, COALESCE(units.u, 0) AS u FROM cur_orders o
       LEFT JOIN units ON o.id = units.order_id)"""

STORE_DAILY_SALES_SQL = "WITH " + CURRENT_TABLES_SQL + "," + _UNITS_CTE + """
SELECT store_id, CAST(timezone('UTC', ordered_at) AS DATE) AS order_date, count(*) AS orders,
       CAST(COALESCE(sum(""" + _MONEY_SQL.format(c="order_total") + """), 0) AS DECIMAL(20,2))
         AS revenue,
       CAST(sum(u) AS BIGINT) AS units
FROM ou WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL
GROUP BY store_id, CAST(timezone('UTC', ordered_at) AS DATE)"""

MONTHLY_REVENUE_SQL = "WITH " + CURRENT_TABLES_SQL + "," + _UNITS_CTE + """,
m AS (SELECT strftime(timezone('UTC', ordered_at), '%Y-%m') AS month, count(*) AS orders,
             count(DISTINCT customer_id) AS customers,
             CAST(COALESCE(sum(""" + _MONEY_SQL.format(c="order_total") + """), 0)
                  AS DECIMAL(20,2)) AS revenue,
             CAST(sum(u) AS BIGINT) AS units
      FROM ou WHERE ordered_at IS NOT NULL GROUP BY 1)
SELECT *, """ + _duck_money_over_count("revenue", "orders") + """ AS avg_order_value FROM m"""

CATEGORY_STORE_UNITS_SQL = "WITH " + CURRENT_TABLES_SQL + """
SELECT o.store_id, substr(i.sku, 1, 3) AS category, count(*) AS units,
       count(DISTINCT i.order_id) AS orders
FROM cur_items i JOIN cur_orders o ON i.order_id = o.id
WHERE o.store_id IS NOT NULL AND i.sku IS NOT NULL GROUP BY 1, 2"""

ORDER_SIZE_DISTRIBUTION_SQL = "WITH " + CURRENT_TABLES_SQL + """,
sizes AS (SELECT i.order_id, count(*) AS n FROM cur_items i JOIN cur_orders o
          ON i.order_id = o.id GROUP BY i.order_id)
SELECT n AS items_per_order, count(*) AS orders FROM sizes GROUP BY n"""

STORE_BEST_SELLERS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
u AS (SELECT o.store_id, i.sku, count(*) AS units
      FROM cur_items i JOIN cur_orders o ON i.order_id = o.id
      WHERE o.store_id IS NOT NULL AND i.sku IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(units) OVER (PARTITION BY store_id) AS store_units,
             row_number() OVER (PARTITION BY store_id ORDER BY units DESC, sku) AS rn FROM u)
SELECT store_id, sku, units, CAST(store_units AS BIGINT) AS store_units,
       CAST(CAST((200 * 100 * CAST(units AS HUGEINT) + store_units) // (2 * store_units)
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS share_pct
FROM r WHERE rn = 1"""

REFUNDS_BY_STORE_SQL = "WITH " + CURRENT_TABLES_SQL + """,
o AS (SELECT store_id, strftime(timezone('UTC', ordered_at), '%Y-%m') AS month,
             """ + _MONEY_SQL.format(c="order_total") + """ AS amount
      FROM cur_orders
      WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL AND order_total IS NOT NULL)
SELECT store_id, month, count(*) AS orders, count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(COALESCE(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(20,2)) AS refunded,
       count(*) FILTER (WHERE amount < 0) / count(*) AS refund_rate
FROM o GROUP BY store_id, month"""

STORE_CATEGORY_MIX_CHANGE_SQL = "WITH " + CURRENT_TABLES_SQL + """,
m AS (SELECT date_trunc('month', timezone('UTC', max(ordered_at))) - INTERVAL 1 MONTH AS this
      FROM cur_orders),
l AS (SELECT o.store_id, substr(i.sku, 1, 3) AS category,
             date_trunc('month', timezone('UTC', o.ordered_at)) AS sold
      FROM cur_items i JOIN cur_orders o ON i.order_id = o.id
      WHERE o.store_id IS NOT NULL AND i.sku IS NOT NULL),
u AS (SELECT store_id, category, strftime(this, '%Y-%m') AS month,
             count(*) FILTER (WHERE sold = this) AS n, count(*) FILTER (WHERE sold < this) AS p
      FROM l, m WHERE sold IN (this, this - INTERVAL 1 MONTH) GROUP BY ALL),
t AS (SELECT *, CAST(sum(n) OVER s AS HUGEINT) AS nt, CAST(sum(p) OVER s AS HUGEINT) AS pt
      FROM u WINDOW s AS (PARTITION BY store_id)),
r AS (SELECT *, CASE WHEN nt > 0 THEN CAST(CAST((20000 * n + nt) // (2 * nt) AS DECIMAL(38,0))
                                           * 0.01 AS DECIMAL(10,2)) END AS a,
             CASE WHEN pt > 0 THEN CAST(CAST((20000 * p + pt) // (2 * pt) AS DECIMAL(38,0))
                                        * 0.01 AS DECIMAL(10,2)) END AS b FROM t)
SELECT store_id, category, month, n AS units, p AS previous_units, a AS share_pct,
       b AS previous_share_pct, a - b AS change_points FROM r"""

STORE_PROFIT_SQL = "WITH " + CURRENT_TABLES_SQL + """,
o AS (SELECT id, store_id, strftime(timezone('UTC', ordered_at), '%Y-%m') AS month,
             epoch_us(ordered_at) AS at, """ + _MONEY_SQL.format(c="order_total") + """ AS amount
      FROM cur_orders WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL),
h AS (SELECT id, _load_id * 1000000 AS since, """ + _MONEY_SQL.format(c="cost") + """ AS cost
      FROM raw_supplies QUALIFY row_number() OVER (
          PARTITION BY id, _load_id ORDER BY _page DESC, _pos DESC) = 1),
f AS (SELECT id, """ + _MONEY_SQL.format(c="cost") + """ AS cost
      FROM raw_supplies QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY _load_id, _page, _pos) = 1),
used AS (SELECT o.store_id, o.month, o.at, s.id
         FROM o JOIN cur_items i ON i.order_id = o.id JOIN cur_supplies s ON s.sku = i.sku),
paid AS (SELECT u.store_id, u.month,
                sum(CASE WHEN h.id IS NULL THEN f.cost ELSE h.cost END) AS cost
         FROM used u JOIN f ON f.id = u.id
         ASOF LEFT JOIN h ON h.id = u.id AND u.at >= h.since GROUP BY ALL),
units AS (SELECT o.store_id, o.month, count(*) AS n
          FROM o JOIN cur_items i ON i.order_id = o.id GROUP BY ALL),
r AS (SELECT store_id, month, CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
      FROM o GROUP BY ALL),
p AS (SELECT r.*, COALESCE(units.n, 0) AS units,
             CAST(COALESCE(paid.cost, 0) AS DECIMAL(20,2)) AS supply_cost
      FROM r LEFT JOIN units USING (store_id, month) LEFT JOIN paid USING (store_id, month)),
g AS (SELECT *, revenue - supply_cost AS gross_profit,
             CAST((revenue - supply_cost) * 100 AS HUGEINT) AS part,
             CAST(revenue * 100 AS HUGEINT) AS whole FROM p)
SELECT store_id, month, revenue, units, supply_cost, gross_profit,
       CASE WHEN whole <> 0 THEN CAST(sign(part) * sign(whole) * CAST(
            (20000 * abs(part) + abs(whole)) // (2 * abs(whole)) AS DECIMAL(30,0)) * 0.01
            AS DECIMAL(20,2)) END AS margin_pct
FROM g"""


# Tax rates are compared with so many decimal places.
_RATE_PLACES = 12


def sales_tax_due(orders: DataFrame, store_log: DataFrame) -> DataFrame:
    """Sales tax owed per store and UTC month, at the rate in force when each order was placed.

    ``store_log`` is the landing log of stores: a rate holds from the load that brought it; the first
    one also holds before. Order totals include the tax. Orders of an unknown store, or of
    one without a rate that is decimal text, count as ``unrated_sales``.
    """
    # A store lands anew only when it changes, so its list stays short; the orders of one store are never gathered.
    rates = store_log.groupBy(F.col("id").alias("store_id")).agg(
        F.array_sort(F.collect_set(F.struct("_load_id", "_page", "_pos", "tax_rate"))).alias("rates"))
    placed = F.unix_micros("ordered_at")
    in_force = F.filter("rates", lambda r: r["_load_id"] * 1_000_000 <= placed)
    text = F.when(F.size(in_force) > 0, F.element_at(in_force, -1)["tax_rate"]).otherwise(F.get("rates", F.lit(0))["tax_rate"])
    rate = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast(f"decimal(20,{_RATE_PLACES})"))
    rated = (orders.where(F.col("store_id").isNotNull() & F.col("ordered_at").isNotNull()).join(rates, "store_id", "left")
             .select("store_id", utc_month("ordered_at").alias("month"), parse_money("order_total").alias("amount"), rate.alias("rate")))
    one = 10 ** _RATE_PLACES
    parts = (F.col("rate") * one).cast("decimal(22,0)")
    tax = round_ratio((cents("amount").cast("decimal(12,0)") * parts).cast("decimal(36,0)"), (parts + one) * 100)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")
    return rated.withColumn("tax", tax).groupBy("store_id", "month").agg(
        total(F.col("amount")).alias("sales"), total(F.when(F.col("rate").isNull(), F.col("amount"))).alias("unrated_sales"),
        total(F.col("tax")).alias("tax_due"))


SALES_TAX_DUE_SQL = """
WITH o AS (SELECT *, CAST(trim(replace(replace(order_total, '$', ''), ',', '')) AS DECIMAL(10,2)) AS amount
           FROM raw_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
rated AS (
  SELECT o.id, o.store_id, strftime(o.ordered_at AT TIME ZONE 'UTC', '%Y-%m') AS month, o.amount,
         CASE WHEN regexp_full_match(s.tax_rate, '[0-9]+(\\.[0-9]+)?') THEN CAST(s.tax_rate AS DECIMAL(18,6)) END AS rate
  FROM o LEFT JOIN raw_stores s ON s.id = o.store_id
  WHERE o.store_id IS NOT NULL AND o.ordered_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s._load_id <= epoch(o.ordered_at) DESC,
    CASE WHEN s._load_id <= epoch(o.ordered_at) THEN -s._load_id ELSE s._load_id END,
    CASE WHEN s._load_id <= epoch(o.ordered_at) THEN -s._page ELSE s._page END,
    CASE WHEN s._load_id <= epoch(o.ordered_at) THEN -s._pos ELSE s._pos END) = 1)
SELECT store_id, month, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS sales,
       CAST(coalesce(sum(amount) FILTER (WHERE rate IS NULL), 0) AS DECIMAL(20,2)) AS unrated_sales,
       CAST(coalesce(sum(round(CAST(amount AS DOUBLE) * rate / (1 + rate) + sign(amount) * 1e-9, 2)), 0) AS DECIMAL(20,2)) AS tax_due
FROM rated GROUP BY store_id, month""".replace("\\\\", "\\")
