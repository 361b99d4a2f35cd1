"""Hand-sized shop data with known answers.

The rows are made up for the test. They cover a multi-line order, a
thousands separator, zero revenue, an order without lines, a line without
an order, supply fan-out, a SKU without supply whose average is an exact
half cent, an unsold supply, an idle customer and an idle store.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import customers, reports, sales, stores
from tillroll.plans.loading import load_stats


def _with_lineage(rows):
    return [tuple(r) + (1, 1, i) for i, r in enumerate(rows)]


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    lin = ", _load_id bigint, _page int, _pos int"
    orders = spark.createDataFrame(_with_lineage([
        ("O1", "C1", "S1", _ts("2024-01-01T09:00:00"), "$10.00"),
        ("O2", "C2", "S1", _ts("2024-01-02T10:00:00"), "$1,200.50"),
        ("O3", "C1", "S2", _ts("2024-01-05T09:00:00"), "$6.01"),
        ("O4", "C3", "S2", _ts("2024-01-06T12:00:00"), "$0.00"),
        ("O5", "C2", "S2", _ts("2024-01-07T10:00:00"), "$4.00"),
    ]), "id string, customer_id string, store_id string, ordered_at timestamp, "
        "order_total string" + lin)
    items = spark.createDataFrame(_with_lineage([
        ("T1", "O1", "SAN-001"), ("T2", "O1", "SAN-001"), ("T3", "O2", "SAN-001"),
        ("T4", "O1", "BEV-001"), ("T5", "O3", "BEV-001"), ("T6", "O4", "BEV-002"),
        ("T7", "O9", "SAN-002"),
    ]), "id string, order_id string, sku string" + lin)
    supplies = spark.createDataFrame(_with_lineage([
        ("P1", "bread", "SAN-001", "$0.50", True),
        ("P2", "napkin", "SAN-001", "$0.10", False),
        ("P3", "cup", "BEV-002", "$0.25", False),
        ("P4", "lid", "BEV-009", "$0.05", False),
    ]), "id string, name string, sku string, cost string, perishable boolean" + lin)
    custs = spark.createDataFrame(_with_lineage([("C1", "Ada"), ("C2", "Bo"), ("C3", "Cy"),
                                                 ("C4", "Di")]), "id string, name string" + lin)
    strs = spark.createDataFrame(_with_lineage([
        ("S1", "Harbor", _ts("2020-01-01T00:00:00"), "0.06"),
        ("S2", "Hill", _ts("2021-06-01T00:00:00"), "0.04"),
        ("S3", "Lake", _ts("2023-03-01T00:00:00"), "0.075"),
    ]), "id string, name string, opened_at timestamp, tax_rate string" + lin)
    return {"orders": orders, "items": items, "supplies": supplies, "customers": custs,
            "stores": strs}


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_lines_drop_orphans_and_itemless_orders(shop):
    lines = sales.sales_lines(shop["items"], shop["orders"])
    assert sorted(r[0] for r in _rows(lines)) == ["T1", "T2", "T3", "T4", "T5", "T6"]


def test_top_products(shop):
    margins = sales.product_margins(sales.sku_sales(
        sales.sales_lines(shop["items"], shop["orders"])), shop["supplies"])
    got = [r[1:] for r in _rows(reports.top_products(margins).orderBy("rank"))]
    assert got == [
        ("bread", "SAN-001", 3, 2, 1, D("1220.50"), D("406.83"), D("0.50"), D("1219.00"),
         D("99.88")),
        ("napkin", "SAN-001", 3, 2, 1, D("1220.50"), D("406.83"), D("0.10"), D("1220.20"),
         D("99.98")),
        ("BEV-001", "BEV-001", 2, 1, 2, D("16.01"), D("8.01"), None, D("16.01"), D("100.00")),
        ("cup", "BEV-002", 1, 1, 1, D("0.00"), D("0.00"), D("0.25"), D("-0.25"), None),
    ]
    best = _rows(reports.best_seller(margins))
    assert best == [got[0]]


def test_category_sales_and_top_skus(shop):
    lines = sales.sales_lines(shop["items"], shop["orders"])
    cats = _rows(reports.category_sales(sales.sku_sales(lines)).orderBy("position"))
    assert cats == [(1, "BEV", 2, 3, D("16.01")), (2, "SAN", 1, 3, D("1220.50"))]
    top = _rows(reports.top_skus(shop["items"]).orderBy("rank"))
    assert top == [(1, "SAN-001", 3), (2, "BEV-001", 2), (3, "BEV-002", 1), (4, "SAN-002", 1)]


def test_supply_chain(shop):
    lines = sales.sales_lines(shop["items"], shop["orders"])
    got = _rows(reports.supply_chain(sales.supply_demand(shop["supplies"], lines))
                .orderBy("rank"))
    assert [r[1:] for r in got] == [
        ("bread", "SAN-001", D("0.50"), True, 3, 2, D("1.50")),
        ("napkin", "SAN-001", D("0.10"), False, 3, 2, D("0.30")),
        ("cup", "BEV-002", D("0.25"), False, 1, 1, D("0.25")),
        ("lid", "BEV-009", D("0.05"), False, 0, 0, D("0.00")),
    ]


def test_supply_side_reports(shop):
    lines = sales.sales_lines(shop["items"], shop["orders"])
    demand = sales.supply_demand(shop["supplies"], lines)
    split = dict((r[0], r[1:]) for r in _rows(reports.perishable_split(demand)))
    assert split == {True: (1, 1, 3, D("1.50")), False: (3, 3, 4, D("0.55"))}
    util = {r[0]: r[3] for r in _rows(
        reports.supply_utilization(shop["supplies"], sales.sku_units(lines)))}
    assert util == {"P1": D("50.00"), "P2": D("50.00"), "P3": D("16.67"), "P4": D("0.00")}


def test_store_performance(shop):
    got = {r[0]: r[1:] for r in _rows(stores.store_performance(shop["orders"], shop["stores"]))}
    assert got == {"S1": ("Harbor", 2, 2, D("1210.50"), D("605.25")),
                   "S2": ("Hill", 3, 3, D("10.01"), D("3.34")),
                   "S3": ("Lake", 0, 0, D("0.00"), None)}


def test_customer_patterns_and_segments(shop):
    patterns = customers.customer_patterns(shop["orders"], shop["customers"])
    got = {r[0]: (r[1], r[2], r[3], r[6]) for r in _rows(patterns)}
    assert got == {"C1": (2, D("16.01"), D("8.01"), D("4.00")),
                   "C2": (2, D("1204.50"), D("602.25"), D("5.00")),
                   "C3": (1, D("0.00"), D("0.00"), None),
                   "C4": (0, D("0.00"), None, None)}
    seg = dict(_rows(customers.customer_segments(patterns)))
    assert seg == {"C1": "repeat", "C2": "high_value", "C3": "one_time", "C4": "inactive"}


def test_load_stats(shop):
    got = _rows(load_stats({n: shop[n] for n in
                            ["orders", "customers", "items", "supplies", "stores"]}))
    assert got == [("orders", 5), ("customers", 4), ("items", 7), ("supplies", 4),
                   ("stores", 3), ("total", 23)]
