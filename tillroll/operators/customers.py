"""Customer behaviour: spend patterns, segments, cohorts and retention.

Orders are summed at order grain. Per-customer work is a grouped aggregate
with a map-side partial step, so a corporate account with a large share of
all orders does not gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.money import parse_money
from tillroll.functions.numbers import money_over_count, round_ratio
from tillroll.functions.text import folded
from tillroll.functions.times import month_index_text, utc_date, utc_month_index
from tillroll.operators.sales import CURRENT_TABLES_SQL
from tillroll.operators.stores import _MONEY_SQL, _duck_money_over_count

def _zero() -> F.Column:
    return F.lit(0).cast(DecimalType(20, 2))


def customer_patterns(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per current customer, idle ones included: orders, spend and timing.

    ``avg_days_between`` is the span in UTC calendar days from the first to
    the last order divided by ``order_count - 1``; null below two orders.
    """
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(parse_money("order_total")).alias("_spent"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    c = customers.select(F.col("id").alias("customer_id"))
    joined = c.join(per_customer, "customer_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    spent = F.coalesce(F.col("_spent"), _zero()).cast(DecimalType(20, 2))
    span = F.datediff(utc_date("last_order_at"), utc_date("first_order_at"))
    return joined.select(
        "customer_id",
        n.alias("order_count"),
        spent.alias("total_spent"),
        F.when(n > 0, money_over_count(spent, n)).alias("avg_order_value"),
        "first_order_at", "last_order_at",
        F.when(n >= 2, round_ratio(span, n - 1)).alias("avg_days_between"),
    )


def customer_segments(patterns: DataFrame) -> DataFrame:
    """One segment per customer: inactive, one_time, repeat or high_value.

    ``high_value`` needs two or more orders and spend at or above the exact
    mean over customers with orders, compared as ``spent * K >= S`` with the
    buyers' total ``S`` and count ``K`` (scalar subqueries, no rounding).
    """
    buyers = patterns.where(F.col("order_count") > 0)
    spend = buyers.select(F.struct(F.sum("total_spent").alias("s"),
                                   F.count(F.lit(1)).alias("k"))).scalar()
    total, count = spend.getField("s"), spend.getField("k")
    n = F.col("order_count")
    segment = (F.when(n == 0, "inactive").when(n == 1, "one_time")
               .when(F.col("total_spent") * count >= total, "high_value")
               .otherwise("repeat"))
    return patterns.select("customer_id", segment.alias("segment"))


def top_customers(patterns: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers who spent most, ties by customer id."""
    order = [F.col("total_spent").desc(), F.col("customer_id").asc()]
    top = patterns.orderBy(*order).limit(n)
    named = top.join(customers.select(F.col("id").alias("customer_id"), "name"),
                     "customer_id", "left")
    w = Window.orderBy(*order)
    return named.select(F.row_number().over(w).alias("rank"), "customer_id", "name",
                        "order_count", "total_spent")


def _customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, UTC month index) with the customer's first month."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    months = o.select("customer_id", utc_month_index("ordered_at").alias("m")).distinct()
    # At most one row per calendar month per customer reaches this window.
    w = Window.partitionBy("customer_id")
    return months.withColumn("first_m", F.min("m").over(w))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly retention per first-order cohort."""
    cm = _customer_months(orders)
    active = cm.groupBy(F.col("first_m").alias("cohort"),
                        (F.col("m") - F.col("first_m")).cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per (cohort, month offset); the cohort window spans its offsets.
    w = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(w)
    return active.select(month_index_text(F.col("cohort")).alias("cohort_month"),
                         "months_since", "active_customers", size.alias("cohort_size"))


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per UTC month: first-time customers and customers who came back."""
    cm = _customer_months(orders)
    return cm.groupBy("m").agg(
        F.count_if(F.col("m") == F.col("first_m")).alias("new_customers"),
        F.count_if(F.col("m") > F.col("first_m")).alias("returning_customers"),
    ).select(month_index_text(F.col("m")).alias("month"), "new_customers",
             "returning_customers")


def customer_recommendations(lines: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """For each current customer, the ``k`` SKUs it is likeliest to buy next.

    Offers are the products most customers buy among those the customer never
    bought, spellings of a SKU taken as one product; ``buyer_share`` is the
    share of buying customers who bought it. A customer who bought nearly
    everything gets fewer.

    Products are numbered by popularity. In a customer's sorted numbers
    ``n_1 < n_2 < ...`` just ``n_i - i`` are missing before the i-th, so the
    j-th missing number is ``j`` plus the count of ``i`` with ``n_i - i < j``:
    one aggregate per customer, without pairing customers and products.
    """
    bought = lines.where(F.col("customer_id").isNotNull() & F.col("sku").isNotNull()) \
        .select("customer_id", folded("sku").alias("product"), "sku")
    pairs = bought.select("customer_id", "product").distinct()
    buyers = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    spellings = bought.groupBy("product", "sku").agg(F.count(F.lit(1)).alias("units")) \
        .groupBy("product").agg(F.min_by("sku", F.struct(-F.col("units"), "sku")).alias("sku"))
    # One row per product of the catalogue.
    ranked = buyers.join(spellings, "product").select(
        "product", "sku", "buyers",
        F.row_number().over(Window.orderBy(F.col("buyers").desc(), "product")).alias("number"))
    everyone = pairs.select(F.countDistinct("customer_id")).scalar()
    own = Window.partitionBy("customer_id").orderBy("number")
    missing = pairs.join(ranked.select("product", "number"), "product").select(
        "customer_id", (F.col("number") - F.row_number().over(own)).alias("missing"))
    offers = F.array(*[F.count_if(F.col("missing") < j) + j for j in range(1, k + 1)])
    numbers = missing.groupBy("customer_id").agg(offers.alias("numbers"))
    first = F.array(*[F.lit(j).cast("long") for j in range(1, k + 1)])
    return customers.select(F.col("id").alias("customer_id")).join(numbers, "customer_id", "left") \
        .select("customer_id", F.posexplode(F.coalesce("numbers", first)).alias("_at", "number")) \
        .join(ranked, "number").select(
            "customer_id", (F.col("_at") + 1).alias("rank"), "sku",
            (F.col("buyers") / everyone).alias("buyer_share"))


CUSTOMER_PATTERNS_CTE = """
agg AS (SELECT customer_id, count(*) AS n,
               sum(""" + _MONEY_SQL.format(c="order_total") + """) AS s,
               min(ordered_at) AS f, max(ordered_at) AS l
        FROM cur_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
patterns AS (
  SELECT c.id AS customer_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS order_count,
         CAST(COALESCE(a.s, 0) AS DECIMAL(20,2)) AS total_spent,
         CASE WHEN a.n > 0 THEN """ + _duck_money_over_count("COALESCE(a.s, 0)", "a.n") + """
         END AS avg_order_value,
         a.f AS first_order_at, a.l AS last_order_at,
         CASE WHEN a.n >= 2 THEN CAST(CAST(
             sign(date_diff('day', CAST(timezone('UTC', a.f) AS DATE),
                                   CAST(timezone('UTC', a.l) AS DATE)))
             * ((200 * abs(date_diff('day', CAST(timezone('UTC', a.f) AS DATE),
                                     CAST(timezone('UTC', a.l) AS DATE)))
                 + (a.n - 1)) // (2 * (a.n - 1)))
             AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_days_between
  FROM cur_customers c LEFT JOIN agg a ON c.id = a.customer_id)"""

CUSTOMER_PATTERNS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + CUSTOMER_PATTERNS_CTE
                         + "\nSELECT * FROM patterns")

CUSTOMER_SEGMENTS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + CUSTOMER_PATTERNS_CTE + """,
m AS (SELECT sum(total_spent) AS s, count(*) AS k FROM patterns WHERE order_count > 0)
SELECT customer_id, CASE WHEN order_count = 0 THEN 'inactive'
                         WHEN order_count = 1 THEN 'one_time'
                         WHEN total_spent * m.k >= m.s THEN 'high_value'
                         ELSE 'repeat' END AS segment
FROM patterns, m""")

TOP_CUSTOMERS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + CUSTOMER_PATTERNS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, p.customer_id ASC) AS INTEGER) AS rank,
       p.customer_id, c.name, order_count, total_spent
FROM patterns p JOIN cur_customers c ON p.customer_id = c.id
ORDER BY rank LIMIT 20""")

_CUSTOMER_MONTHS_CTE = """
cm AS (SELECT DISTINCT customer_id,
              (year(timezone('UTC', ordered_at)) - 1970) * 12
                + month(timezone('UTC', ordered_at)) - 1 AS m
       FROM cur_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL),
cmf AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first_m FROM cm)"""


def _duck_month_text(idx: str) -> str:
    return f"printf('%04d-%02d', CAST(({idx}) // 12 + 1970 AS INTEGER), CAST(({idx}) % 12 + 1 AS INTEGER))"


CUSTOMER_COHORTS_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + _CUSTOMER_MONTHS_CTE + """,
a AS (SELECT first_m, CAST(m - first_m AS INTEGER) AS months_since, count(*) AS active_customers
      FROM cmf GROUP BY 1, 2)
SELECT """ + _duck_month_text("first_m") + """ AS cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END)
         OVER (PARTITION BY first_m) AS cohort_size
FROM a""")

NEW_VS_RETURNING_SQL = ("WITH " + CURRENT_TABLES_SQL + "," + _CUSTOMER_MONTHS_CTE + """
SELECT """ + _duck_month_text("m") + """ AS month,
       count(*) FILTER (WHERE m = first_m) AS new_customers,
       count(*) FILTER (WHERE m > first_m) AS returning_customers
FROM cmf GROUP BY m""")
