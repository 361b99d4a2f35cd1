"""Sales per SKU that follow from changed lines alone.

A count of distinct customers can't be lowered when one of them goes. So lines are
counted per SKU and customer, per SKU and store, and per SKU: a customer
counts as long as a line is left. Counts of removed and added lines are added up with
the old ones, and the sales report is read off the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.money import parse_money
from tillroll.operators.sales import sales_lines

KEYS = ["sku", "kind", "member"]


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("priced").alias("priced"),
        F.sum("revenue").cast(DecimalType(20, 2)).alias("revenue"))


def line_counts(lines: DataFrame, sign: int = 1) -> DataFrame:
    """Lines per SKU (``total``), per SKU and ``customer`` and per SKU and ``store``.

    ``priced`` counts the lines whose order has a total, ``revenue`` sums those totals; both
    are kept for ``total`` only. With ``sign`` -1 the lines are taken away.
    """
    def member(kind: str, of: Column, amount: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), of.cast("string").alias("member"), amount.alias("amount"))
    amount, none = F.col("amount"), F.lit(None).cast("decimal(10,2)")
    each = lines.select("sku", parse_money("order_total").alias("amount"), "customer_id", "store_id").select(
        "sku", F.inline(F.array(member("total", F.lit(None), amount), member("customer", F.col("customer_id"), none),
                                member("store", F.col("store_id"), none))))
    return _sums(each.where("kind = 'total' or member is not null").select(
        *KEYS, F.lit(sign).cast("long").alias("lines"), F.when(F.col("amount").isNotNull(), sign).otherwise(0).cast("long").alias("priced"),
        (F.coalesce("amount", F.lit(0)) * sign).alias("revenue")))


def changed_lines(items: DataFrame, orders: DataFrame, item_ids: DataFrame, order_ids: DataFrame) -> DataFrame:
    """The sales lines of the given items and of all items in the given orders."""
    of_orders = items.join(order_ids.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
    ids = of_orders.unionByName(item_ids.select("id")).distinct()
    return sales_lines(items.join(ids, "id", "left_semi"), orders)


def touched_rows(tables: dict[str, DataFrame], known: dict[str, DataFrame], newer: dict[str, DataFrame],
                 keep: Callable[[DataFrame, str], DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The part of ``items`` and ``orders`` that a change can bear on, before and after it.

    ``newer`` rows replace the ``known`` ones of ``tables``. Items that stay belong to it too if their
    order is replaced. ``keep`` writes what is read more than once, so that each table is gone
    through once.
    """
    columns = ["id", "order_id", "sku"]
    replaced = newer["orders"].select(F.col("id").alias("order_id"))
    staying = keep(tables["items"].select(*columns).join(replaced, "order_id", "left_semi")
                   .join(newer["items"].select("id"), "id", "left_anti").select(*columns), "staying")
    old, new = (staying.unionByName(rows["items"].select(*columns)) for rows in (known, newer))
    wanted = old.unionByName(new).select(F.col("order_id").alias("id")).distinct()
    orders = keep(tables["orders"].join(wanted, "id", "left_semi"), "wanted")
    merged = orders.join(newer["orders"].select("id"), "id", "left_anti").unionByName(newer["orders"])
    return {"items": old, "orders": orders}, {"items": new, "orders": merged}


def updated_counts(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``counts`` after some lines went and others came."""
    return _sums(counts.unionByName(line_counts(removed, -1)).unionByName(line_counts(added))).where("lines <> 0")


def counted_sales(counts: DataFrame) -> DataFrame:
    """The report ``sku_sales`` gives for the counted lines."""
    total = F.col("kind") == "total"
    return counts.groupBy("sku").agg(
        F.sum(F.when(total, F.col("lines"))).alias("total_sales"),
        F.count_if(F.col("kind") == "customer").alias("unique_customers"),
        F.count_if(F.col("kind") == "store").alias("stores_sold_in"),
        F.sum(F.when(total & (F.col("priced") > 0), F.col("revenue"))).cast(DecimalType(20, 2)).alias("total_revenue"))
