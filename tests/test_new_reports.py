"""Order documents, tax, profiles, version history and SKU counts against SQL and full recounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for, norm_value
from tillroll import jobs
from tillroll.operators import documents, models, quality, stores
from tillroll.operators.sales import sales_lines, sku_sales
from tillroll.operators.sku_counts import changed_lines, counted_sales, line_counts, touched_rows, updated_counts
from tillroll.plans import history
from tillroll.plans.dataset import Dataset
from tillroll.sources.landed import Landed


def plain(value):
    """Rows and lists of either engine in one form."""
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    return norm_value(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.order_documents, documents.ORDER_DOCUMENTS_SQL), (jobs.sales_tax_due, stores.SALES_TAX_DUE_SQL),
    (jobs.table_profile, quality.TABLE_PROFILE_SQL), (jobs.record_versions, history.RECORD_VERSIONS_SQL)])
def test_report_equals_its_sql(spark, data_root, folder, job, sql):
    data = f"{data_root}/{folder}"
    expected = duck_for(data).sql(sql).fetchall()
    assert sorted(map(plain, job(spark, data).collect()), key=repr) == sorted(map(plain, expected), key=repr)


def test_counts_follow_changed_lines(spark):
    # Made-up orders and lines: one order changes its customer and total, one line its SKU, one line is new.
    order = "id string, customer_id string, store_id string, ordered_at timestamp, order_total string"
    before = (spark.createDataFrame([("1", "o1", "a"), ("2", "o1", "a"), ("3", "o2", "b"), ("4", "o3", None)], "id string, order_id string, sku string"),
              spark.createDataFrame([("o1", "c1", "s1", None, "$5.00"), ("o2", "c1", "s2", None, None), ("o3", None, "s1", None, "-$1.00")], order))
    after = (spark.createDataFrame([("1", "o1", "a"), ("2", "o1", "b"), ("3", "o2", "b"), ("4", "o3", None), ("5", "o3", "c")], "id string, order_id string, sku string"),
             spark.createDataFrame([("o1", "c2", "s1", None, None), ("o2", "c1", "s2", None, None), ("o3", None, "s1", None, "-$1.00")], order))
    items, orders = (spark.createDataFrame([(i,) for i in ids], "id string") for ids in ("25", ["o1"]))
    counts = updated_counts(line_counts(sales_lines(*before)), changed_lines(*before, items, orders), changed_lines(*after, items, orders))
    assert sorted(map(tuple, counted_sales(counts).collect()), key=repr) == sorted(map(tuple, sku_sales(sales_lines(*after)).collect()), key=repr)


def test_later_loads_add_versions_without_a_replay(spark, data_root, scratch):
    shop = Landed(spark, f"{data_root}/sf0.001")
    logs = {name: shop.raw(name) for name in history.VERSIONED}
    loads = sorted(r[0] for r in logs["supplies"].select("_load_id").distinct().collect())
    cut = loads[len(loads) // 2]
    apart = Dataset(spark, scratch, "apart")
    history.keep_versions(apart, {name: log.where(F.col("_load_id") <= cut) for name, log in logs.items()})
    rows = history.keep_versions(apart, logs).collect()
    whole = history.keep_versions(Dataset(spark, scratch, "whole"), logs).collect()
    assert sorted(map(plain, rows), key=repr) == sorted(map(plain, whole), key=repr)


def test_return_odds_beat_the_average(spark, data_root):
    shop = Landed(spark, f"{data_root}/sf0.1")
    orders = shop.orders().where("ordered_at is not null")
    end = orders.agg(F.max("ordered_at").alias("t")).select(F.col("t") - F.expr("interval 90 days")).scalar()
    odds = models.customer_return_odds(orders.where(F.col("ordered_at") <= end), shop.customers())
    back = orders.where(F.col("ordered_at") > end).select("customer_id").distinct().withColumn("back", F.lit(1.0))
    told = odds.join(back, "customer_id", "left").withColumn("back", F.coalesce("back", F.lit(0.0)))
    error, share, n = told.agg(F.avg((F.col("return_probability") - F.col("back")) ** 2), F.avg("back"), F.count("*")).first()
    assert n >= 1000 and error < share * (1 - share)


def test_a_change_goes_through_each_table_once(spark):
    # Made-up orders and items: one order gets another customer, one item moves, one is new.
    order = "id string, customer_id string, store_id string, ordered_at timestamp, order_total string"
    orders = {o: (o, f"c{o}", "s", None, "$1.00") for o in "abcd"}
    items = {i: (i, o, f"k{i}") for i, o in zip("123456", "aabbcd")}
    new_orders, new_items = {"b": ("b", "other", "s", None, "$2.00")}, {"1": ("1", "c", "k1"), "7": ("7", "d", "k7")}

    def tables(own_items, own_orders):
        return {"items": spark.createDataFrame(list(own_items.values()), "id string, order_id string, sku string"),
                "orders": spark.createDataFrame(list(own_orders.values()), order)}
    known = tables({"1": items["1"]}, {"b": orders["b"]})
    written = []
    before, after = touched_rows(tables(items, orders), known, tables(new_items, new_orders),
                                 lambda rows, name: written.append(name) or rows.localCheckpoint())
    assert written == ["staying", "wanted"]
    assert {r["id"] for r in before["items"].collect()} == {"1", "3", "4"}
    assert {(r["id"], r["order_id"]) for r in after["items"].collect()} == {("1", "c"), ("3", "b"), ("4", "b"), ("7", "d")}
    assert {(r["id"], r["customer_id"]) for r in before["orders"].collect()} == {("a", "ca"), ("b", "cb"), ("c", "cc"), ("d", "cd")}
    assert {(r["id"], r["customer_id"]) for r in after["orders"].collect()} == {("a", "ca"), ("b", "other"), ("c", "cc"), ("d", "cd")}
