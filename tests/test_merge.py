"""Primary-key merges, the versioned dataset and money parsing."""

from __future__ import annotations

import glob
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.functions.lineage import dedup_by_key
from tillroll.functions.money import parse_money
from tillroll.plans.dataset import Dataset
from tillroll.plans.loading import merge_upsert

TARGET = [("a", 1, 1, 1, 0), ("b", 2, 1, 1, 1)]
COLS = "id string, v int, _load_id bigint, _page int, _pos int"


def _state(df):
    return sorted((r["id"], r["v"]) for r in df.collect())


@pytest.fixture()
def target(spark):
    return spark.createDataFrame(TARGET, COLS)


def test_upsert_inserts_and_replaces(spark, target):
    incoming = spark.createDataFrame([("b", 20, 2, 1, 0), ("c", 3, 2, 1, 1)], COLS)
    once = merge_upsert(target, incoming)
    assert _state(once) == [("a", 1), ("b", 20), ("c", 3)]
    assert _state(merge_upsert(once, incoming)) == _state(once)


def test_latest_page_wins_and_nulls_replace(spark, target):
    incoming = spark.createDataFrame([("b", 20, 2, 1, 0), ("b", 21, 2, 2, 0)], COLS)
    assert _state(merge_upsert(target, incoming)) == [("a", 1), ("b", 21)]
    nulls = spark.createDataFrame([("b", None, 2, 1, 0)], COLS)
    assert _state(merge_upsert(target, nulls)) == [("a", 1), ("b", None)]


def test_new_column_and_empty_incoming(spark, target):
    wider = spark.createDataFrame([("c", 3, "x", 2, 1, 0)],
                                  "id string, v int, w string, _load_id bigint, _page int, "
                                  "_pos int")
    rows = {r["id"]: r["w"] for r in merge_upsert(target, wider).collect()}
    assert rows == {"a": None, "b": None, "c": "x"}
    empty = spark.createDataFrame([], COLS)
    assert _state(merge_upsert(target, empty)) == [("a", 1), ("b", 2)]


def test_null_key_fails(spark, target):
    bad = spark.createDataFrame([(None, 5, 2, 1, 0)], COLS)
    with pytest.raises(PySparkException):
        merge_upsert(target, bad).collect()


def test_dedup_by_key_keeps_greatest_lineage(spark):
    df = spark.createDataFrame([("a", 1, 1, 2, 0), ("a", 2, 1, 1, 9), ("a", 3, 1, 2, 0)], COLS)
    got = dedup_by_key(df).collect()
    assert [(r["id"], r["v"], r["_page"]) for r in got] in ([("a", 1, 2)], [("a", 3, 2)])


def test_dataset_commit_is_atomic_and_reopens(spark, scratch, target):
    ds = Dataset(spark, scratch, "shop")
    ds.write(target, "orders")
    good = spark.createDataFrame([("c", 3, 2, 1, 0)], COLS)
    bad = spark.createDataFrame([("x", 1, 1, 1, 0)], COLS).select(
        "id", F.expr("raise_error('boom')").alias("v"), "_load_id", "_page", "_pos")
    with pytest.raises(Exception):
        ds.write_all({"orders": good, "items": bad})
    reopened = Dataset(spark, scratch, "shop")
    assert _state(reopened.table("orders")) == [("a", 1), ("b", 2)]
    assert "items" not in reopened.tables()
    ds.write(good, "orders")
    assert _state(Dataset(spark, scratch, "shop").table("orders")) == [("c", 3)]


def test_written_files_are_bounded(spark, scratch):
    df = spark.range(0, 25).select(F.col("id").cast("string").alias("id"))
    ds = Dataset(spark, scratch, "shop")
    ds.write(df.coalesce(1), "t", max_records_per_file=10)
    version = ds.current_versions()["t"][0]
    files = glob.glob(f"{scratch}/shop/{version}/*.parquet")
    assert sorted(pq.ParquetFile(f).metadata.num_rows for f in files) == [5, 10, 10]
    assert ds.table("t").count() == 25


def test_money(spark):
    df = spark.createDataFrame([("$1,200.50",), ("-$5.00",), ("7",), ("$1.005",), (None,),
                                (" $2.50 ",)], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    assert got == [D("1200.50"), D("-5.00"), D("7.00"), D("1.01"), None, D("2.50")]
    for bad in ["", "n/a", "$100,000,000.00", "1e3", "12,34 €"]:
        one = spark.createDataFrame([(bad,)], "t string")
        with pytest.raises(PySparkException):
            one.select(parse_money("t")).collect()
        assert one.select(parse_money("t", strict=False)).collect()[0][0] is None


def test_adhoc_sql_sees_plain_names_and_restores_views(spark):
    from tillroll.plans.sql import run_sql

    spark.range(3).createOrReplaceTempView("orders")
    t = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    out = run_sql(spark, {"orders": t}, "SELECT sum(v) AS s FROM orders")
    assert spark.table("orders").count() == 3
    assert out.collect()[0]["s"] == 3
    spark.catalog.dropTempView("orders")


def test_scratch_versions_are_removed_after_use(spark, scratch, target):
    import os

    ds = Dataset(spark, scratch, "shop")
    tmp = ds.stage(target, "_scratch_rows")
    kept = ds.stage(target, "orders")
    ds.commit({"orders": kept})
    ds.discard_scratch()
    assert not os.path.exists(f"{scratch}/shop/{tmp}")
    assert os.path.exists(f"{scratch}/shop/{kept}")
    assert _state(ds.table("orders")) == [("a", 1), ("b", 2)]


def test_sql_over_a_reopened_dataset(spark, scratch, target):
    from tillroll.plans.sql import dataset_sql

    Dataset(spark, scratch, "shop").write(target, "orders")
    out = dataset_sql(Dataset(spark, scratch, "shop"), "SELECT count(*) AS n FROM orders")
    assert out.collect()[0]["n"] == 2
