"""Approximate reports against exact answers computed by Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.money import parse_money
from tillroll.sources.landed import Landed


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _within(est, exact, rel=0.05):
    return (exact == 0 and est == 0) or abs(est - exact) <= rel * exact


def test_sku_reach_within_five_percent(spark, folder):
    got = jobs.approx_sku_reach(spark, folder)
    exact = jobs.sku_sales(spark, folder).select("sku", "total_sales", "unique_customers")
    rows = got.join(exact, got.sku.eqNullSafe(exact.sku)).collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r[1] == r["total_sales"] and _within(r["approx_customers"], r["unique_customers"])


def test_store_customers_within_five_percent(spark, folder):
    orders = Landed(spark, folder).orders().where(F.col("store_id").isNotNull())
    exact = orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("customer_id").alias("c"))
    rows = jobs.approx_store_customers(spark, folder).join(exact, "store_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["orders"] == r["n"] and _within(r["approx_customers"], r["c"])


def test_quantiles_lie_within_one_percent_of_rank(spark, folder):
    orders = Landed(spark, folder).orders().where(
        F.col("store_id").isNotNull() & F.col("order_total").isNotNull())
    amounts = orders.select("store_id", parse_money("order_total").alias("a"))
    q = jobs.order_total_quantiles(spark, folder)
    joined = amounts.join(q, "store_id")
    stats = joined.groupBy("store_id", "orders").agg(*[
        agg for p in ("p50", "p90", "p99") for agg in (
            F.count_if(F.col("a") <= F.col(p)).alias(f"le_{p}"),
            F.count_if(F.col("a") < F.col(p)).alias(f"lt_{p}"),
            F.count_if(F.col("a") == F.col(p)).alias(f"eq_{p}"))]).collect()
    assert len(stats) == q.count()
    for r in stats:
        n = r["orders"]
        for p, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[f"eq_{p}"] > 0
            assert r[f"le_{p}"] >= (frac - 0.01) * n
            assert r[f"lt_{p}"] <= (frac + 0.01) * n
