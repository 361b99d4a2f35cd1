"""Undeclared endpoints, continued scans, nested loads and merges that write only their changes.

All records are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans.dataset import Dataset
from tillroll.plans.endpoints import Endpoint, load_endpoint, merge_records
from tillroll.plans.loading import dataset_stats, load_nested
from tillroll.sources.pages import page_audit, page_records

PAGE = "endpoint string, page int, status string, body string, error string, _load_id long, fetched_at string"


def pages_of(spark, *loads: list, endpoint: str = "loans"):
    """One page per load, load ids from 1."""
    rows = [(endpoint, 1, "ok", body if isinstance(body, str) else json.dumps(body), None, i + 1, "2026-01-01 00:00:00")
            for i, body in enumerate(loads) if body is not None]
    return spark.createDataFrame(rows, PAGE).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def rows(df) -> list[dict]:
    return sorted((r.asDict(recursive=True) for r in df.collect()), key=repr)


LOADS = [
    [{"id": "a", "n": 1, "at": "2026-01-01T10:00:00Z", "tags": ["x"], "shop": {"city": "Ulm", "no": 4}},
     {"id": "b", "n": 2, "it's": True}, {"n": 3}, "text", {"id": None}],
    [{"id": "b", "n": 2.5, "extra": [1, 2]}, {"id": "c", "n": None, "Extra": "clash"}],
    [{"id": "a", "at": "yesterday", "shop": "none"}, {"id": "a", "n": 9, "at": "2026-01-02 10:00:00"}],
]


def test_an_undeclared_endpoint_gets_typed_columns(spark, scratch):
    table = merge_records(Dataset(spark, scratch, "one"), Endpoint("loans"), pages_of(spark, LOADS[0]))
    types = dict(table.dtypes)
    assert (types["n"], types["at"], types["tags"], types["shop__no"], types["it's"]) == \
        ("bigint", "timestamp", "array<string>", "bigint", "boolean")
    assert [r["id"] for r in rows(table.select("id"))] == ["a", "b"]
    rejected = Dataset(spark, scratch, "one").table("quarantine_loans")
    assert sorted(r["reason"] for r in rejected.collect()) == ["missing_key", "missing_key", "not_object"]


def test_runs_one_by_one_equal_a_single_run(spark, scratch):
    apart = Dataset(spark, scratch, "apart")
    for i in (0, 1, 2, 2):  # the last again: it changes nothing
        merged = merge_records(apart, Endpoint("loans"), pages_of(spark, *[None] * i, LOADS[i]))
    whole = merge_records(Dataset(spark, scratch, "whole"), Endpoint("loans"), pages_of(spark, *LOADS))
    assert dict(merged.dtypes) == dict(whole.dtypes)
    assert rows(merged.select(*[f"`{c}`" for c in whole.columns])) == rows(whole)
    assert {r["id"]: (r["n"], r["at"]) for r in whole.collect()} == {
        "a": (9.0, "2026-01-02 10:00:00"), "b": (2.5, None), "c": (None, None)}


def serve(folder: str, endpoint: str, first: int, records: list) -> None:
    os.makedirs(f"{folder}/{endpoint}", exist_ok=True)
    for page in range(first, first + -(-len(records) // 10)):
        with open(f"{folder}/{endpoint}/{page}.json", "w", encoding="utf-8") as file:
            json.dump(records[(page - first) * 10:(page - first + 1) * 10], file)


def test_an_endpoint_is_scanned_by_its_settings(spark, scratch):
    serve(f"{scratch}/api", "vouchers", 1, [{"code": f"v{i}", "worth": i} for i in range(25)])
    table = load_endpoint(Dataset(spark, scratch, "shop"), Endpoint("vouchers", key="code"), f"file://{scratch}/api", load_id=1)
    assert table.count() == 25 and dict(table.dtypes)["worth"] == "bigint"


def test_a_shorter_list_leaves_no_rows_behind(spark, scratch):
    schema = "id string, lines array<struct<sku:string, parts:array<string>>>"
    ds = Dataset(spark, scratch, "nested")
    load_nested(ds, spark.createDataFrame([("a", [("x", ["p", "q"]), ("y", [])]), ("b", [("z", ["r"])]), ("c", None)], schema), "bills")
    found = load_nested(ds, spark.createDataFrame([("a", [("y", ["s"])])], schema), "bills")
    assert rows(found["bills"]) == [{"id": i} for i in "abc"]
    assert sorted(tuple(r) for r in found["bills__lines"].collect()) == [("a", 0, "y"), ("b", 0, "z")]
    assert sorted(tuple(r) for r in found["bills__lines__parts"].collect()) == [("a", 0, 0, "s"), ("b", 0, 0, "r")]


def test_a_small_merge_writes_only_its_changes(spark, scratch):
    ds = Dataset(spark, scratch, "big")
    ds.write(spark.range(1000).select(F.col("id").cast("string"), F.lit("old").alias("v")), "t")
    first = ds.current_versions()["t"]
    for start, end in ((0, 10), (5, 15)):
        ids = spark.range(start, end).select(F.col("id").cast("string"))
        ds.commit(ds.stage_replaced("t", ["id"], ids, ids.where("id <> '7'").withColumn("v", F.lit(f"from {start}"))))
        assert ds.current_versions()["t"] == first
    reopened = Dataset(spark, scratch, "big")
    found = {r["id"]: r["v"] for r in reopened.table("t").collect()}
    assert len(found) == reopened.row_count("t") == 999 and "7" not in found
    assert (found["3"], found["12"], found["20"]) == ("from 0", "from 5", "old")
    ids = spark.range(500).select(F.col("id").cast("string"))
    ds.commit(ds.stage_replaced("t", ["id"], ids, ids.withColumn("v", F.lit("new"))))
    assert set(ds.current_versions()) == {"t"} and ds.row_count("t") == 1000


def test_written_rows_are_counted_on_the_way(spark, scratch):
    ds = Dataset(spark, scratch, "counted")
    ds.write_all({"orders": spark.range(7), "items": spark.range(0)})
    assert rows(dataset_stats(Dataset(spark, scratch, "counted"), ["orders", "items"])) == rows(spark.createDataFrame(
        [("orders", 7), ("items", 0), ("total", 7)], "table_name string, records long"))


@pytest.mark.parametrize("body,kind", [("null", "empty"), (" null ", "empty"), ("[]", "empty"), ("{}", "failed"), ("nul", "failed")])
def test_a_null_body_is_an_empty_page(spark, body, kind):
    assert page_audit(pages_of(spark, body)).first()[f"pages_{kind}"] == 1


def test_a_repeated_key_leaves_the_other_elements_alone(spark):
    others = ["5", 5, "true", True, None, {"id": "b", "q": 'say "5", {x}'}, 'x"s\\', [1, "2"]]
    body = '[{"id": "a", "x": 1, "x": 2}, ' + json.dumps(others)[1:]
    found = {r["_pos"]: json.loads(r["record"]) for r in page_records(pages_of(spark, body)).collect()}
    assert [found[i + 1] for i in range(len(others))] == others
