"""Page tables built in the test: the end-of-data rule, decoding and typing.

All page bodies and records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tillroll.sources import pages as P
from tillroll.sources import records as R

T0 = dt.datetime(2026, 7, 6, 3, 0, 0)


def page_table(spark, rows):
    """rows: (endpoint, page, status, body[, error[, seconds after T0]])."""
    full = []
    for r in rows:
        ep, page, status, body = r[:4]
        error = r[4] if len(r) > 4 else None
        at = T0 + dt.timedelta(seconds=r[5] if len(r) > 5 else 0)
        full.append((ep, page, status, body, error, 100, at))
    return spark.createDataFrame(full, "endpoint string, page int, status string, body string, "
                                       "error string, _load_id bigint, fetched_at timestamp")


def data_pages(pages_with_data, last_page, ep="items"):
    rows = []
    for p in range(1, last_page + 1):
        if p in pages_with_data:
            rows.append((ep, p, "ok", json.dumps([{"id": f"{ep}-{p}"}])))
        else:
            rows.append((ep, p, "empty", "[]"))
    return rows


@pytest.mark.parametrize("with_data,present,last_page,kept_records", [
    ({1, 2, 3}, 100, 80, 3),      # short table: the scan ends at page 80
    ({1, 61}, 100, 100, 2),       # two empty windows are crossed
    ({1, 81}, 100, 80, 1),        # three empty windows end the scan before page 81
    (set(), 100, 60, 0),          # nothing: the scan ends at page 60
    ({1, 2}, 30, 40, 2),          # the scan ends after the window of the highest page
])
def test_cutoff(spark, with_data, present, last_page, kept_records):
    pt = page_table(spark, data_pages(with_data, present))
    row = P.page_cutoff(pt).collect()[0]
    assert row["last_page"] == last_page
    assert row["records_kept"] == kept_records
    assert row["records_kept"] + row["records_dropped"] == len(with_data)


def test_latest_fetch_wins_and_bodies_are_classified(spark):
    rows = [
        ("orders", 1, "failed", None, "HTTP 500", 0),
        ("orders", 1, "ok", json.dumps([{"id": "a"}, {"id": "b"}]), None, 60),
        ("orders", 2, "ok", "[]"),
        ("orders", 3, "ok", None),
        ("orders", 4, "ok", "{oops"),
        ("orders", 5, "ok", json.dumps({"id": "x"})),
        ("orders", 6, "failed", None, "timeout"),
        ("orders", 6, "failed", None, "timeout"),  # the same fetch landed twice
    ]
    pt = page_table(spark, rows)
    audit = P.page_audit(pt).collect()[0]
    assert (audit["pages_ok"], audit["pages_empty"], audit["pages_failed"],
            audit["records"]) == (1, 2, 3, 2)
    recs = P.page_records(pt).orderBy("_page", "_pos").collect()
    assert [(r["_page"], r["_pos"], r["id"]) for r in recs] == [(1, 0, "a"), (1, 1, "b")]
    assert json.loads(recs[0]["record"]) == {"id": "a"}
    lost = {r["page"]: (r["reason"], r["fetches"], r["last_error"])
            for r in P.lost_pages(pt).collect()}
    assert lost == {4: ("unreadable", 1, None), 5: ("unreadable", 1, None),
                    6: ("failed", 1, "timeout")}


def test_quarantine_reasons(spark):
    body = json.dumps([
        {"id": "o1", "ordered_at": "2026-07-01T10:15:00", "order_total": "$1,204.50"},
        "not an object",
        {"customer_id": "c"},
        {"id": 7},
        {"id": "o2", "ordered_at": "yesterday", "order_total": "$1.00"},
        {"id": "o3", "ordered_at": "2026-07-01 10:15:00+02:00", "order_total": "N/A"},
        {"id": "o4", "ordered_at": None, "order_total": None},
    ])
    pt = page_table(spark, [("orders", 1, "ok", body), ("orders", 2, "ok", "{cut")])
    got = sorted((r["_page"], r["_pos"], r["reason"])
                 for r in R.quarantine_records(pt).collect())
    assert got == sorted([(1, 1, "not_object"), (1, 2, "missing_id"), (1, 3, "missing_id"),
                          (1, 4, "bad_timestamp"), (1, 5, "bad_money"), (2, None, "bad_page")],
                         key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_overlap_counts_records_served_twice(spark):
    rows = [("items", 1, "ok", json.dumps([{"id": "a"}, {"id": "b"}])),
            ("items", 2, "ok", json.dumps([{"id": "b"}, {"id": "c"}]))]
    got = [tuple(r) for r in P.page_overlap(P.page_records(page_table(spark, rows))).collect()]
    assert got == [("items", 100, "b", 2, 2, 1, 2)]


def test_infer_types(spark):
    body = json.dumps([
        {"id": "2020", "at": "2024-01-01T09:00:00", "ok": True, "cost": "$1.00", "v": 1,
         "n": 1, "x": 1.5, "tags": ["a"], "addr": {"city": "X"}},
        {"id": "2021", "at": "2024-01-01 09:00:00Z", "ok": None, "cost": "$2.00", "v": "x",
         "n": 2, "x": 2},
    ])
    got = {r["field"]: (r["type"], r["nullable"])
           for r in R.infer_types(page_table(spark, [("orders", 1, "ok", body)])).collect()}
    assert got == {"id": ("string", False), "at": ("timestamp", False), "ok": ("boolean", True),
                   "cost": ("string", False), "v": ("string", False), "n": ("bigint", False),
                   "x": ("double", False), "tags": ("array", True), "addr": ("struct", True)}


def test_schema_drift(spark):
    body = json.dumps([{"id": "a", "name": "n", "email": None}, {"id": "b", "Name": "m"}])
    got = sorted(tuple(r) for r in R.schema_drift(
        page_table(spark, [("customers", 1, "ok", body)])).collect())
    assert got == [("customers", "Name", 1), ("customers", "email", 1)]


def test_normalize_nested_keeps_latest_record_only(spark):
    older = json.dumps([{"id": "O1", "ship": {"city": "X"},
                         "lines": [{"sku": "A"}, {"sku": "B"}, {"sku": "C"}]}])
    newer = json.dumps([{"id": "O1", "ship": {"city": "X"}, "lines": [{"sku": "A"}, "B"]}])
    pt = page_table(spark, [("orders", 1, "ok", older), ("orders", 2, "ok", newer)])
    got = sorted(tuple(r) for r in R.normalize_nested(pt).collect())
    assert got == [("orders", "O1", "lines", 0, '{"sku":"A"}'), ("orders", "O1", "lines", 1, "B")]


def test_normalize_typed_records(spark):
    from tillroll.functions.nesting import normalize_nested as split
    # A made-up order with a nested ship-to and two lines.
    df = spark.createDataFrame(
        [("O1", ("X", ("1", "2")), [("A", 1), ("B", 2)]), ("O2", None, [])],
        "id string, ship struct<city:string, geo:struct<lat:string, lon:string>>, "
        "lines array<struct<sku:string, qty:int>>")
    tables = split(df, "orders")
    assert sorted(tables) == ["orders", "orders__lines"]
    assert tables["orders"].columns == ["id", "ship__city", "ship__geo__lat", "ship__geo__lon"]
    assert sorted(tuple(r) for r in tables["orders"].collect()) == [
        ("O1", "X", "1", "2"), ("O2", None, None, None)]
    assert sorted(tuple(r) for r in tables["orders__lines"].collect()) == [
        ("O1", 0, "A", 1), ("O1", 1, "B", 2)]
    assert tables["orders__lines"].columns == ["orders_id", "_pos", "value__sku", "value__qty"]


def test_cutoff_from_a_later_start_page(spark):
    pt = page_table(spark, data_pages({4, 5}, 100))
    row = P.page_cutoff(pt, start_page=4).collect()[0]
    assert (row["last_page"], row["records_kept"]) == (83, 2)


def test_page_records_with_a_schema(spark):
    body = json.dumps([{"id": "a", "qty": 2}, {"id": "b", "qty": "x"}])
    recs = P.page_records(page_table(spark, [("items", 1, "ok", body)]), "id string, qty int")
    got = sorted((r["record__id"], r["record__qty"]) for r in recs.collect())
    assert got == [("a", 2), ("b", None)]


def test_clean_money_columns(spark):
    from decimal import Decimal

    from tillroll.functions.money import clean_money
    df = spark.createDataFrame([("$1,200.50", "-$5.00", "x")], "a string, b string, c string")
    assert tuple(clean_money(df, ["a", "b"]).collect()[0]) == (
        Decimal("1200.50"), Decimal("-5.00"), "x")
