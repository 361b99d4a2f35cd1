"""Runs over several loads, the run from API to reports, and reports worked out by hand.

All rows and pages are made up for the tests.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal as D

from tillroll.operators import baskets, changes, customers, quality, refunds, stores
from tillroll.plans import analysis, history
from tillroll.plans.dataset import Dataset

LINEAGE = "_load_id long, _page int, _pos int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_further_load_merges_without_the_earlier_ones(spark, scratch):
    schema = f"id string, name string, {LINEAGE}"
    first = [("a", "Ann", 1, 1, 0), ("a", "Ann", 1, 1, 0), ("b", None, 1, 1, 1),
             ("a", "Anna", 2, 1, 0), ("b", None, 2, 1, 1)]
    ds = Dataset(spark, scratch, "shop")
    log = history.merge_loads(ds, {"customers": spark.createDataFrame(first, schema)})
    assert _rows(log) == [("customers", 1, 2, 2, 0, 0, 2), ("customers", 2, 2, 0, 1, 1, 2)]
    # Only the new load is there now; one more row of an old load would be skipped.
    third = spark.createDataFrame([("b", "Bo", 3, 1, 0), ("c", "Cy", 3, 1, 1), ("z", "Zoe", 2, 9, 9)],
                                  schema)
    log = history.merge_loads(ds, {"customers": third})
    assert _rows(log)[2:] == [("customers", 3, 2, 1, 1, 0, 3)]
    assert {r["id"]: r["name"] for r in ds.table("customers").collect()} == {
        "a": "Anna", "b": "Bo", "c": "Cy"}


def test_one_call_leads_from_the_api_to_reports(spark, scratch):
    pages = {
        "orders": [{"id": "o1", "customer_id": "c1", "store_id": "s1",
                    "ordered_at": "2026-07-01T10:00:00Z", "order_total": "$4.00"},
                   {"id": None, "order_total": "$1.00"}],
        "items": [{"id": "i1", "order_id": "o1", "sku": "BEV-1"},
                  {"id": "i2", "order_id": "o1", "sku": "BEV-1"}],
        "customers": [{"id": "c1", "name": "Ann"}],
        "supplies": [{"id": "p1", "name": "cup", "sku": "BEV-1", "cost": "$0.50",
                      "perishable": False}],
        "stores": [],
    }
    for endpoint, records in pages.items():
        os.makedirs(f"{scratch}/api/{endpoint}")
        with open(f"{scratch}/api/{endpoint}/1.json", "w") as fh:
            json.dump(records, fh)
    ds = Dataset(spark, scratch, "shop")
    result, fetched = analysis.run_from_api(f"file://{scratch}/api", ds, load_id=5)
    assert fetched["orders"] == 2 and fetched["stores"] == 0
    assert result.written == {"orders": 1, "customers": 1, "items": 2, "supplies": 1, "stores": 0,
                              "top_products": 1, "category_sales": 1, "supply_chain": 1}
    assert [r["reason"] for r in ds.table("quarantine").collect()] == ["missing_id"]
    before = {name: _rows(ds.table(name)) for name in pages}
    again, _ = analysis.run_from_api(f"file://{scratch}/api", ds, load_id=5)
    assert again.written == result.written
    assert {name: _rows(ds.table(name)) for name in pages} == before


def test_recommendations_are_the_most_bought_products_still_unknown(spark):
    lines = spark.createDataFrame(
        [(c, s) for c, skus in {"a": ["A", "B", "C"], "b": ["A", "b ", "D"], "c": ["A", "B"],
                                "d": ["E", "A", "a"]}.items() for s in skus] + [(None, "Z"), ("a", None)],
        "customer_id string, sku string")
    people = spark.createDataFrame([("a",), ("b",), ("d",), ("new",)], "id string")
    got = _rows(customers.customer_recommendations(lines, people, k=2))
    assert got == [("a", 1, "D", 0.25), ("a", 2, "E", 0.25), ("b", 1, "C", 0.25), ("b", 2, "E", 0.25),
                   ("d", 1, "B", 0.75), ("d", 2, "C", 0.25), ("new", 1, "A", 1.0),
                   ("new", 2, "B", 0.75)]


def test_refund_of_listed_lines_and_of_a_whole_order(spark):
    lines = spark.createDataFrame(
        [("i1", "o1", "A"), ("i2", "o1", "A"), ("i3", "o2", None), ("i4", "o2", "A")],
        "item_id string, order_id string, sku string")
    given = spark.createDataFrame(
        [("r1", "o1", " Cold ", ["i1", "i1", "i4"]), ("r2", "o1", "cold", ["i1"]), ("r3", "o2", " ", None),
         ("r4", "o1", "late", []), ("r5", None, "cold", None)],
        "id string, original_order_id string, reason string, item_ids array<string>")
    assert _rows(refunds.sku_refund_reasons(given, lines)) == [
        ("A", "cold", 1, 3, D("33.33")), ("A", None, 1, 3, D("33.33")), (None, None, 1, 1, D("100.00"))]


def test_refund_reasons_read_the_lines_once(spark, scratch):
    spark.createDataFrame([("i1", "o1", "A"), ("i2", "gone", "A")], "item_id string, order_id string, sku string") \
        .write.parquet(f"{scratch}/lines")
    given = spark.createDataFrame([("r1", "o1", "cold", None), ("r2", "gone", "cold", ["i2"])],
                                  "id string, original_order_id string, reason string, item_ids array<string>")
    found = refunds.sku_refund_reasons(given, spark.read.parquet(f"{scratch}/lines"), spark.createDataFrame([("o1",)], "id string"))
    assert _rows(found) == [("A", "cold", 1, 1, D("100.00"))]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_units_are_charged_with_the_cost_at_their_time(spark):
    orders = spark.sql("""SELECT * FROM VALUES
        ('o1', 's', timestamp_seconds(50), '$10.00'), ('o2', 's', timestamp_seconds(150), '$10.00'),
        ('o3', 's', timestamp_seconds(200), NULL) AS t(id, store_id, ordered_at, order_total)""")
    items = spark.createDataFrame([("1", "o1", "A"), ("2", "o2", "A"), ("3", "o3", "A"), ("4", "o3", "B")],
                                  "id string, order_id string, sku string")
    log = spark.createDataFrame(
        [("p", "A", "$1.00", 100, 1, 0), ("p", "A", "$3.00", 200, 1, 0), ("q", "A", "$0.10", 100, 1, 1),
         ("r", "B", None, 100, 1, 2)], f"id string, sku string, cost string, {LINEAGE}")
    assert _rows(stores.store_profit(orders, items, log)) == [
        ("s", "1970-01", D("20.00"), 4, D("5.30"), D("14.70"), D("73.50"))]


def test_pairs_cohorts_changes_copies_and_orphans_by_hand(spark):
    lines = spark.createDataFrame(
        [("1", "o1", "A"), ("2", "o1", "B"), ("3", "o1", "A"), ("4", "o2", "B"), ("5", "o2", "A")],
        "item_id string, order_id string, sku string")
    pair = baskets.basket_pairs(lines).select("rank", "sku_a", "sku_b", "orders")
    assert _rows(pair) == [(1, "A", "B", 2)]
    orders = spark.sql("""SELECT * FROM VALUES
        ('o1', 'c1', timestamp'2026-01-05 00:00:00Z'), ('o2', 'c1', timestamp'2026-03-05 00:00:00Z'),
        ('o3', 'c2', timestamp'2026-01-09 00:00:00Z') AS t(id, customer_id, ordered_at)""")
    assert _rows(customers.new_vs_returning(orders)) == [("2026-01", 2, 0), ("2026-03", 0, 1)]
    assert _rows(customers.customer_cohorts(orders)) == [("2026-01", 0, 2, 2), ("2026-01", 2, 1, 2)]
    log = spark.createDataFrame(
        [("x", "o1", "A", 1, 1, 0), ("x", "o1", "A", 1, 1, 0), ("y", None, "A", 1, 1, 1),
         ("z", "o9", "A", 1, 1, 2), ("z", "o9", "B", 2, 1, 2)],
        f"id string, order_id string, sku string, {LINEAGE}")
    copies = quality.duplicate_landings({"items": log}).select(
        "table_name", "rows", "repeated_rows", "keys", "multi_version_keys")
    assert _rows(copies) == [("items", 5, 1, 3, 1)]
    orphans = quality.orphan_items(log.dropDuplicates(["id"]), orders)
    assert {r["item_id"] for r in orphans.collect()} == {"y", "z"}
    supplies = spark.createDataFrame(
        [("p", "cup", "A", "$1.00", 1, 1, 0), ("p", "cup", "A", "$1.00", 2, 1, 0),
         ("p", "cup", "A", "$1.50", 3, 1, 0)], f"id string, name string, sku string, cost string, {LINEAGE}")
    assert _rows(changes.supply_cost_changes(supplies)) == [
        ("p", "A", 3, D("1.00"), D("1.50"), D("50.00"))]
