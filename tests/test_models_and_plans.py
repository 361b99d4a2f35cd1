"""Models against brute force and held-out data; plan shape of the reports; the page scan."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import models
from tillroll.plans.dataset import Dataset
from tillroll.sources.landed import Landed
from tillroll.sources.pages import page_audit
from tillroll.sources.scan import paged_scan


def test_forecast_matches_brute_force(spark):
    # A made-up weekly series for two SKUs, with gaps.
    start = dt.date(2026, 1, 5)
    rows = [("A", start + dt.timedelta(weeks=w), u) for w, u in
            [(0, 4), (1, 6), (3, 10), (9, 2), (10, 8), (11, 5)]] + \
           [("B", start + dt.timedelta(weeks=2), 7)]
    weekly = spark.createDataFrame(rows, "sku string, week date, units bigint")
    got = {r["sku"]: r["forecast_units"]
           for r in models.demand_forecast(weekly, weeks=8, decay=0.5).collect()}
    last = start + dt.timedelta(weeks=11)
    expected = {}
    for sku in ("A", "B"):
        series = {w: u for s, w, u in rows if s == sku}
        num = sum(series.get(last - dt.timedelta(weeks=a), 0) * 0.5 ** a for a in range(8))
        expected[sku] = num / sum(0.5 ** a for a in range(8))
    assert got == pytest.approx(expected)


def test_forecast_beats_a_flat_mean_over_held_out_weeks(spark, data_root):
    """Mean absolute error over six weeks; the flat mean counts weeks without sales too."""
    weekly = models.weekly_units(jobs.sales_lines(spark, f"{data_root}/sf0.1")).toPandas()
    units = weekly.pivot(index="sku", columns="week", values="units").fillna(0)
    table = spark.createDataFrame(weekly)
    errors, flat = [], []
    for i in range(-7, -1):  # the newest week is incomplete
        known = units.iloc[:, :i]
        known = known[known.sum(axis=1) > 0]
        actual = units.loc[known.index].iloc[:, i]
        forecast = models.demand_forecast(table, as_of=str(known.columns[-1])).toPandas() \
            .set_index("sku")["forecast_units"]
        errors.append((forecast[known.index] - actual).abs().mean())
        flat.append((known.mean(axis=1) - actual).abs().mean())
    assert np.mean(errors) < np.mean(flat)


def test_clusters_assign_each_buyer_to_nearest_centre(spark, sf001):
    df = jobs.customer_clusters(spark, sf001).toPandas()
    assert len(df) > 0 and set(df["cluster"]) <= {1, 2, 3, 4}
    feats = np.column_stack([df["recency_days"], np.log1p(df["frequency"]),
                             np.log1p(df["monetary"].clip(lower=0))])
    z = (feats - feats.mean(axis=0)) / feats.std(axis=0, ddof=1)
    centres = pd.DataFrame(z).groupby(df["cluster"].values).mean()
    nearest = centres.index.values[
        np.argmin(((z[:, None, :] - centres.values[None, :, :]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == df["cluster"].values).mean() > 0.97
    spend = df.groupby("cluster")["monetary"].mean()
    assert list(spend.index[np.argsort(spend.values)]) == sorted(spend.index)


# Every job except those that run a stream, fetch pages or train a model.
REPORTS = sorted(name for name, fn in vars(jobs).items()
                 if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__
                 and not name.startswith("_")
                 and name not in {"incremental_load_orders", "incremental_load_items",
                                  "stream_sku_units", "customer_clusters", "full_run",
                                  "product_analysis", "supply_chain_analysis"})


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_dedup_limits_each_key_before_the_shuffle_and_prunes(spark, sf001):
    shop = Landed(spark, sf001)
    current = shop.items().select("id", "sku")
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and all("order_id" not in line for line in scan)


def test_paged_scan_from_page_files(spark, scratch):
    # Page files made up for the test: data on pages 1-3 and 61, a page that fails.
    folder = os.path.join(scratch, "api")
    os.makedirs(os.path.join(folder, "items"))
    for p in (1, 2, 3, 61):
        with open(os.path.join(folder, "items", f"{p}.json"), "w") as fh:
            json.dump([{"id": f"i{p}-{k}"} for k in range(3)], fh)
    with open(os.path.join(folder, "items", "5.json"), "w") as fh:
        fh.write("{cut off")
    ds = Dataset(spark, scratch, "landing")
    pt = paged_scan(spark, "file://" + folder, "items", landing=ds, load_id=7, max_pages=200)
    assert pt.agg(F.max("page")).first()[0] == 140  # data on 61 moves the end to page 140
    uncapped = paged_scan(spark, "file://" + folder, "items", landing=ds, load_id=7)
    assert uncapped.agg(F.max("page")).first()[0] == 140
    audit = page_audit(pt).collect()[0]
    assert (audit["pages_ok"], audit["pages_failed"], audit["records"]) == (4, 1, 12)
    capped = paged_scan(spark, "file://" + folder, "items", start_page=2, max_pages=5,
                        landing=ds, load_id=8)
    assert sorted(r["page"] for r in capped.collect()) == [2, 3, 4, 5]


def test_failed_fetch_is_kept_as_failed(spark, scratch):
    ds = Dataset(spark, scratch, "landing")
    # Nothing listens on this local port, so every fetch fails fast.
    pt = paged_scan(spark, "http://127.0.0.1:9", "orders", max_pages=2, timeout=1, landing=ds,
                    load_id=1)
    assert {r["status"] for r in pt.collect()} == {"failed"}


def test_reorder_plan_matches_brute_force(spark):
    # Made-up forecast and supplies: a SKU with two supplies, one without a forecast,
    # one supply without a cost.
    forecast = spark.createDataFrame([("A", 3.5), ("B", 1.0)], "sku string, forecast_units double")
    supplies = spark.createDataFrame(
        [("s1", "flour", "A", "$0.50"), ("s2", "cup", "A", "$1,000.10"), ("s3", "lid", "C", "$0.05"),
         ("s4", "napkin", "B", None)], "id string, name string, sku string, cost string")
    week = F.lit("2026-07-06").cast("date")
    got = {r["supply_id"]: (r["forecast_units"], r["planned_cost"])
           for r in models.supply_reorder_plan(forecast, supplies, week).collect()}
    assert got == {"s1": (3.5, 1.75), "s2": (3.5, round(3.5 * 1000.10, 2)), "s3": (0.0, 0.0),
                   "s4": (1.0, None)}
