"""One wide table of orders with everything that belongs to them nested inside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import parse_money


def _nested(rows: DataFrame, key: str, name: str, fields: list[Column]) -> DataFrame:
    """Rows of one order as a list, in order of their first field."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("order_id")).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def order_documents(orders: DataFrame, items: DataFrame, customers: DataFrame, stores: DataFrame,
                    refunds: DataFrame) -> DataFrame:
    """Per current order: its customer, store, lines and refunds.

    Names are null for unknown customers and stores. Lists are empty where nothing matches.
    """
    lines = _nested(items, "order_id", "lines", [F.col("id").alias("item_id"), F.col("sku")])
    back = _nested(refunds, "original_order_id", "refunds", [
        F.col("id").alias("refund_id"), parse_money("refund_total").alias("refund_amount"), F.col("reason")])
    wide = (orders.withColumnRenamed("id", "order_id").join(lines, "order_id", "left").join(back, "order_id", "left")
            .join(customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")), "customer_id", "left")
            .join(stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name")), "store_id", "left"))

    def filled(name: str) -> Column:
        return F.coalesce(name, F.array().cast(wide.schema[name].dataType)).alias(name)
    return wide.select("order_id", "ordered_at", "customer_id", "customer_name", "store_id", "store_name",
                       parse_money("order_total").alias("amount"), filled("lines"), filled("refunds"))


ORDER_DOCUMENTS_SQL = """
WITH o AS (SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
i AS (SELECT * FROM raw_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
c AS (SELECT * FROM raw_customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
s AS (SELECT * FROM raw_stores QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
r AS (SELECT * FROM raw_refunds QUALIFY row_number() OVER (PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
l AS (SELECT order_id, list({'item_id': id, 'sku': sku} ORDER BY id) AS lines FROM i GROUP BY order_id),
b AS (SELECT original_order_id, list({'refund_id': id, 'refund_amount':
        CAST(trim(replace(replace(refund_total, '$', ''), ',', '')) AS DECIMAL(10,2)), 'reason': reason} ORDER BY id) AS refunds
      FROM r GROUP BY original_order_id)
SELECT o.id AS order_id, o.ordered_at, o.customer_id, c.name AS customer_name, o.store_id, s.name AS store_name,
       CAST(trim(replace(replace(o.order_total, '$', ''), ',', '')) AS DECIMAL(10,2)) AS amount,
       coalesce(l.lines, []) AS lines, coalesce(b.refunds, []) AS refunds
FROM o LEFT JOIN l ON l.order_id = o.id LEFT JOIN b ON b.original_order_id = o.id
LEFT JOIN c ON c.id = o.customer_id LEFT JOIN s ON s.id = o.store_id"""
