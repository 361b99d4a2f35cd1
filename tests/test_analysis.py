"""The analysis jobs: fallback on bad totals, independence of the supply report."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.plans import analysis
from tillroll.plans.dataset import Dataset
from tillroll.sources.landed import ENDPOINTS, Landed


def _dataset(spark, scratch, folder, orders_fn=lambda o: o):
    shop = Landed(spark, folder)
    ds = Dataset(spark, scratch, "shop")
    ds.write_all({"orders": orders_fn(shop.orders()), "items": shop.items(),
                  "supplies": shop.supplies()})
    return ds


def test_product_analysis_writes_all_reports(spark, scratch, sf0001):
    out = analysis.product_analysis(_dataset(spark, scratch, sf0001))
    assert not out.errors
    assert sorted(out.tables) == ["best_seller", "category_sales", "top_products"]
    top = out.tables["top_products"].orderBy("rank").collect()
    best = out.tables["best_seller"].collect()
    assert len(top) == 20 and tuple(best[0]) == tuple(top[0])[1:]


def test_bad_total_falls_back_to_sku_count(spark, scratch, sf0001):
    # One order total is made unreadable for the test.
    def spoil(orders):
        first = orders.select(F.min("id")).first()[0]
        return orders.withColumn("order_total", F.when(F.col("id") == first, F.lit("N/A"))
                                 .otherwise(F.col("order_total")))

    ds = _dataset(spark, scratch, sf0001, spoil)
    out = analysis.product_analysis(ds)
    assert "top_products" in out.errors and sorted(out.tables) == ["top_skus"]
    assert out.tables["top_skus"].count() == 10
    supply = analysis.supply_chain_analysis(ds)
    assert not supply.errors and supply.tables["supply_chain"].count() == 15


def test_no_sales_gives_a_warning(spark, scratch, sf0001):
    ds = _dataset(spark, scratch, sf0001, lambda o: o.limit(0))
    out = analysis.product_analysis(ds)
    assert out.warnings and out.tables["top_products"].count() == 0


def test_full_run_reports_every_written_table(spark, sf0001):
    from tillroll import jobs

    got = {r["table_name"]: r["rows"] for r in jobs.full_run(spark, sf0001).collect()}
    assert set(got) == {"orders", "customers", "items", "supplies", "stores", "top_products",
                        "category_sales", "supply_chain"}
    stats = {r["table_name"]: r["records"] for r in jobs.load_dataset(spark, sf0001).collect()}
    assert all(got[t] == stats[t] for t in ("orders", "customers", "items", "supplies", "stores"))
    assert 0 < got["top_products"] <= 20 and 0 < got["supply_chain"] <= 15


def test_merging_into_the_current_tables_matches_the_landing_logs(spark, scratch, sf0001):
    from tillroll.plans.loading import load_dataset

    shop = Landed(spark, sf0001)
    landed = {ep: shop.raw(ep) for ep in ENDPOINTS}
    ds = Dataset(spark, scratch, "shop")
    first = load_dataset(landed, shop.pages(), ds)
    rows = {ep: sorted(tuple(r) for r in first[ep].collect()) for ep in ENDPOINTS}
    again = load_dataset(None, shop.pages(), Dataset(spark, scratch, "shop"), from_current=True)
    for ep in ENDPOINTS:
        assert sorted(tuple(r) for r in again[ep].collect()) == rows[ep], ep


def test_a_run_joins_the_sales_lines_once(spark, scratch, sf0001, monkeypatch):
    shop, ds, joins = Landed(spark, sf0001), Dataset(spark, scratch, "once"), []
    join = analysis.sales.sales_lines
    monkeypatch.setattr(analysis.sales, "sales_lines", lambda *tables: joins.append(1) or join(*tables))
    result = analysis.run_pipeline({ep: shop.raw(ep) for ep in ENDPOINTS}, shop.pages(), ds)
    assert len(joins) == 1 and not result.product.errors and not result.supply.errors
