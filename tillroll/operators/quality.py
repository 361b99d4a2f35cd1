"""Data-quality reports over the landed tables.

They make visible what the sales reports silently drop or repeat: orders
without lines, lines without orders, dangling references, late landings,
duplicate landings and how fresh each table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from tillroll.functions.lineage import LINEAGE, first_per_key
from tillroll.functions.text import folded
from tillroll.operators.sales import CURRENT_TABLES_SQL
from tillroll.sources.landed import RECORD_FIELDS

WEEK_SECONDS = 7 * 24 * 3600


def sku_spellings(items: DataFrame) -> DataFrame:
    """SKUs that come in several spellings, which reports list as several products.

    Texts that differ only in case and outer white space name one product;
    its main spelling is the one with the most current lines (ties: the
    smallest text).
    """
    per_sku = items.where(F.col("sku").isNotNull()).groupBy("sku") \
        .agg(F.count(F.lit(1)).alias("units"))
    product = Window.partitionBy("_product")  # one row per spelling
    ranked = product.orderBy(F.col("units").desc(), F.col("sku"))
    return per_sku.withColumn("_product", folded("sku")).select(
        "sku", F.first("sku").over(ranked).alias("main_sku"), "units",
        F.sum("units").over(product).alias("product_units"),
        F.count(F.lit(1)).over(product).alias("_spellings"),
    ).where(F.col("_spellings") > 1).drop("_spellings")


def itemless_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders that no current order line points to.

    Lines are reduced to distinct order ids first, so an order with very
    many lines does not put them all in one task of the anti-join.
    """
    referenced = items.where(F.col("order_id").isNotNull()) \
        .select(F.col("order_id").alias("id")).distinct()
    return orders.join(referenced, "id", "left_anti").select(
        F.col("id").alias("order_id"), "ordered_at", "order_total")


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Current order lines whose order is null or not a current order.

    Lines without an order id cannot match and skip the join, so a large
    share of them never gathers in one join partition.
    """
    known = orders.select(F.col("id").alias("order_id"))
    cols = [F.col("id").alias("item_id"), "order_id", "sku", "_load_id"]
    unmatched = items.where(F.col("order_id").isNotNull()).join(known, "order_id", "left_anti")
    return unmatched.select(*cols).unionByName(
        items.where(F.col("order_id").isNull()).select(*cols))


def _missing(orders: DataFrame, ref: str, known: DataFrame, flag: str) -> DataFrame:
    """Orders whose non-null ``ref`` is not among ``known`` ids, flagged."""
    ids = known.select(F.col("id").alias(ref))
    return orders.where(F.col(ref).isNotNull()).join(ids, ref, "left_anti") \
        .select(F.col("id").alias("order_id"), "customer_id", "store_id",
                F.lit(True).alias(flag))


def orphan_orders(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Current orders whose customer or store is not a current one.

    Null references are not orphans and skip the joins. The two orphan
    sets are small and are combined by order id.
    """
    mc = _missing(orders, "customer_id", customers, "missing_customer")
    ms = _missing(orders, "store_id", stores, "missing_store")
    both = mc.join(ms, ["order_id", "customer_id", "store_id"], "full_outer")
    return both.select("order_id", "customer_id", "store_id",
                       F.coalesce("missing_customer", F.lit(False)).alias("missing_customer"),
                       F.coalesce("missing_store", F.lit(False)).alias("missing_store"))


def late_arrivals(raw_orders: DataFrame, threshold_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Orders whose first landing came more than a week after they were placed."""
    first = first_per_key(raw_orders.select("id", "ordered_at", *LINEAGE), "id")
    delay_us = F.col("_load_id") * 1_000_000 - F.unix_micros("ordered_at")
    hour_us = 3_600 * 1_000_000
    hours = ((delay_us - F.pmod(delay_us, F.lit(hour_us))) / hour_us).cast("long")
    return first.where(F.col("ordered_at").isNotNull()
                       & (delay_us > threshold_seconds * 1_000_000)).select(
        "id", "ordered_at", F.col("_load_id").alias("first_load_id"),
        hours.alias("delay_hours"))


def _landing_counts(raw: DataFrame, table_name: str) -> DataFrame:
    payload = [c for c in raw.columns if c not in LINEAGE and c != "id"]
    body = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(0)
    # Copies share a lineage: collapse them first, keeping how many there were.
    per_version = raw.groupBy("id", *LINEAGE).agg(
        F.count(F.lit(1)).alias("copies"), F.min(body).alias("lo"), F.max(body).alias("hi"))
    per_key = per_version.groupBy("id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return per_key.agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("versions") >= 2).alias("multi_version_keys"),
        F.count_if(F.col("lo") != F.col("hi")).alias("changed_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def duplicate_landings(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows landed twice and keys with several versions."""
    parts = [_landing_counts(df, name) for name, df in raw_tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                      for c in ["rows", "repeated_rows", "keys",
                                                "multi_version_keys", "changed_keys"]])


def _freshness(raw: DataFrame, table_name: str) -> DataFrame:
    per_load = raw.groupBy("_load_id").agg(F.count(F.lit(1)).alias("n"))
    return per_load.agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("_load_id").alias("first_load_id"),
        F.max("_load_id").alias("last_load_id"),
        F.max_by("n", "_load_id").alias("rows_last_load"),
    ).select(F.lit(table_name).alias("table_name"), "loads", "first_load_id", "last_load_id",
             F.timestamp_seconds("last_load_id").alias("last_load_at"), "rows_last_load")


def load_freshness(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: loads seen, first and last load, rows of the last load."""
    return reduce(DataFrame.unionByName,
                  [_freshness(df, name) for name, df in raw_tables.items()])


ITEMLESS_ORDERS_SQL = "WITH " + CURRENT_TABLES_SQL + """
SELECT id AS order_id, ordered_at, order_total FROM cur_orders o
WHERE NOT EXISTS (SELECT 1 FROM cur_items i WHERE i.order_id = o.id)"""

ORPHAN_ITEMS_SQL = "WITH " + CURRENT_TABLES_SQL + """
SELECT id AS item_id, order_id, sku, _load_id FROM cur_items i
WHERE NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.id = i.order_id)"""

ORPHAN_ORDERS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
f AS (SELECT id AS order_id, customer_id, store_id,
             customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM cur_customers)
               AS missing_customer,
             store_id IS NOT NULL AND store_id NOT IN (SELECT id FROM cur_stores)
               AS missing_store
      FROM cur_orders)
SELECT * FROM f WHERE missing_customer OR missing_store"""

LATE_ARRIVALS_SQL = """
WITH first AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id, _page, _pos) = 1),
d AS (SELECT id, ordered_at, _load_id,
             CAST(_load_id AS HUGEINT) * 1000000 - epoch_us(ordered_at) AS us FROM first)
SELECT id, ordered_at, _load_id AS first_load_id, CAST(us // 3600000000 AS BIGINT) AS delay_hours
FROM d WHERE ordered_at IS NOT NULL AND us > 604800000000"""

_DUP_TEMPLATE = """
SELECT '{name}' AS table_name, count(*) AS rows,
       count(*) - count(DISTINCT row(_load_id, _page, _pos)) AS repeated_rows,
       count(DISTINCT id) AS keys,
       (SELECT count(*) FROM (SELECT id FROM raw_{name} GROUP BY id
                              HAVING count(DISTINCT row(_load_id, _page, _pos)) >= 2)) AS multi_version_keys,
       (SELECT count(*) FROM (SELECT id FROM raw_{name} GROUP BY id
                              HAVING count(DISTINCT row({payload})) >= 2)) AS changed_keys
FROM raw_{name}"""

_PAYLOADS = {
    "orders": "customer_id, store_id, ordered_at, order_total",
    "items": "order_id, sku",
    "customers": "name",
    "supplies": "name, sku, cost, perishable",
    "stores": "name, opened_at, tax_rate",
}

DUPLICATE_LANDINGS_SQL = " UNION ALL ".join(
    _DUP_TEMPLATE.format(name=n, payload=p) for n, p in _PAYLOADS.items())

LOAD_FRESHNESS_SQL = " UNION ALL ".join(f"""
SELECT '{n}' AS table_name, count(DISTINCT _load_id) AS loads, min(_load_id) AS first_load_id,
       max(_load_id) AS last_load_id, to_timestamp(max(_load_id)) AS last_load_at,
       count(*) FILTER (WHERE _load_id = (SELECT max(_load_id) FROM raw_{n})) AS rows_last_load
FROM raw_{n}""" for n in _PAYLOADS)

SKU_SPELLINGS_SQL = "WITH " + CURRENT_TABLES_SQL + """,
u AS (SELECT sku, lower(trim(sku, ' \t\n\r')) AS product, count(*) AS units
      FROM cur_items WHERE sku IS NOT NULL GROUP BY ALL),
p AS (SELECT product, sum(units) AS total, max(units) AS most
      FROM u GROUP BY product HAVING count(*) > 1)
SELECT u.sku, (SELECT min(x.sku) FROM u x WHERE x.product = p.product AND x.units = p.most)
         AS main_sku, u.units, CAST(p.total AS BIGINT) AS product_units
FROM u JOIN p ON u.product = p.product"""


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values, range and commonest value, as text.

    Lineage columns are left out. Times are given in UTC with microseconds. Equal values are
    counted first, so neither a common value nor a long column gathers in one task.
    """
    def text(f: StructField) -> Column:
        if isinstance(f.dataType, TimestampType):
            return F.date_format(F.to_utc_timestamp(f.name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        return F.col(f.name).cast("string")

    parts = []
    for name, table in tables.items():
        fields = [f for f in table.schema.fields if f.name not in LINEAGE]
        cells = table.select(F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in fields])))
        # A column of an empty table has a row too.
        none = table.sparkSession.createDataFrame([(f.name, None, 0) for f in fields], "column_name string, value string, n long")
        parts.append(cells.withColumn("n", F.lit(1).cast("long")).unionByName(none)
                     .select(F.lit(name).alias("table_name"), "column_name", "value", "n"))
    values = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n"))
    given = F.col("value").isNotNull()
    top = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "value")))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~given, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        top.alias("top")).select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value",
        F.col("top.value").alias("top_value"), (-F.col("top.n")).alias("top_count"))


def _profile_sql(table: str, column: str) -> str:
    time = "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')" if column.endswith("_at") else "CAST({} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, first(v ORDER BY n DESC, v) FILTER (WHERE v IS NOT NULL) AS top_value,
       max(n) FILTER (WHERE v IS NOT NULL) AS top_count
FROM (SELECT {time.format(column)} AS v, count(*) AS n FROM (
    SELECT * FROM raw_{table} QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1) GROUP BY v)"""


TABLE_PROFILE_SQL = "\nUNION ALL".join(
    _profile_sql(table, column) for table, fields in RECORD_FIELDS.items() for column, _ in fields)
