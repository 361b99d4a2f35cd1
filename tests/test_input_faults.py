"""Odd input that loads and scans must survive: white space, folders, stale reports."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tillroll.functions.money import parse_money
from tillroll.plans.dataset import Dataset, shared_root
from tillroll.sources.pages import decode_pages
from tillroll.sources.scan import paged_scan


def test_money_text_may_have_any_white_space_around(spark):
    df = spark.createDataFrame([("\t$1.50\n",), (" -$1,204.50\r",)], "t string")
    assert [str(r[0]) for r in df.select(parse_money("t")).collect()] == ["1.50", "-1204.50"]


def test_a_body_of_newlines_is_empty(spark):
    pages = spark.createDataFrame([("ok", "\n\t"), ("ok", "[1]"), ("ok", "x")], "status string, body string")
    assert [r["kind"] for r in decode_pages(pages).collect()] == ["empty", "ok", "failed"]


def test_a_repeated_key_costs_one_record(spark):
    # Made-up page bodies: a repeated key in one record, and a body cut short.
    body = '[{"id":"a"},{"id":"b","x":1,"x":2},{"id":"c"}]'
    pages = spark.createDataFrame([("ok", body), ("ok", body[:-9])], "status string, body string")
    whole, cut = decode_pages(pages).select("n", "kind", F.expr("transform(elements, e -> schema_of_variant(e))")
                                            .alias("types")).collect()
    assert (whole["n"], whole["kind"]) == (3, "ok")
    assert [t.startswith("OBJECT") for t in whole["types"]] == [True, False, True]
    assert cut["kind"] == "failed"


def test_a_scan_without_a_cap_passes_page_100(spark, scratch):
    # Made-up records, one on each page.
    os.makedirs(f"{scratch}/orders")
    for page in range(1, 151):
        with open(f"{scratch}/orders/{page}.json", "w") as file:
            json.dump([{"id": str(page)}], file)
    landing = Dataset(spark, shared_root(spark), os.path.basename(scratch))
    pages = paged_scan(spark, f"file://{scratch}", "orders", landing=landing)
    assert pages.agg(F.max("page")).first()[0] >= 150
    assert pages.where("page = 150 and body is not null").count() == 1


def test_retired_tables_are_gone_and_others_stay(spark, scratch):
    data = Dataset(spark, scratch, "reports")
    data.write_all({"old": spark.range(1), "other": spark.range(2)})
    data.commit({"new": data.stage(spark.range(3), "new")}, retired=("old",))
    assert set(Dataset(spark, scratch, "reports").current_versions()) == {"new", "other"}
