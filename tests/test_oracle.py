"""Each report against its check SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, norm_rows
from tillroll import jobs
from tillroll.functions import money
from tillroll.operators import (baskets, changes, customers, quality, refunds, reports, sales,
                                stores)
from tillroll.plans import history, loading
from tillroll.sources import landed, pages, records

CASES = [
    ("dedup_orders", jobs.dedup_orders, landed.DEDUP_ORDERS_SQL),
    ("dedup_items", jobs.dedup_items, landed.DEDUP_ITEMS_SQL),
    ("dedup_customers", jobs.dedup_customers, landed.DEDUP_CUSTOMERS_SQL),
    ("clean_money", jobs.clean_money, money.CLEAN_MONEY_SQL),
    ("sales_lines", jobs.sales_lines, sales.SALES_LINES_SQL),
    ("sku_sales", jobs.sku_sales, sales.SKU_SALES_SQL),
    ("product_margins", jobs.product_margins, sales.PRODUCT_MARGINS_SQL),
    ("supply_demand", jobs.supply_demand, sales.SUPPLY_DEMAND_SQL),
    ("top_products", jobs.top_products, reports.TOP_PRODUCTS_SQL),
    ("best_seller", jobs.best_seller, reports.BEST_SELLER_SQL),
    ("category_sales", jobs.category_sales, reports.CATEGORY_SALES_SQL),
    ("top_skus", jobs.top_skus, reports.TOP_SKUS_SQL),
    ("supply_chain", jobs.supply_chain, reports.SUPPLY_CHAIN_SQL),
    ("sku_rank_by_category", jobs.sku_rank_by_category, reports.SKU_RANK_BY_CATEGORY_SQL),
    ("unsupplied_skus", jobs.unsupplied_skus, reports.UNSUPPLIED_SKUS_SQL),
    ("supply_fanout", jobs.supply_fanout, reports.SUPPLY_FANOUT_SQL),
    ("perishable_split", jobs.perishable_split, reports.PERISHABLE_SPLIT_SQL),
    ("supply_utilization", jobs.supply_utilization, reports.SUPPLY_UTILIZATION_SQL),
    ("store_performance", jobs.store_performance, stores.STORE_PERFORMANCE_SQL),
    ("store_daily_sales", jobs.store_daily_sales, stores.STORE_DAILY_SALES_SQL),
    ("monthly_revenue", jobs.monthly_revenue, stores.MONTHLY_REVENUE_SQL),
    ("category_store_units", jobs.category_store_units, stores.CATEGORY_STORE_UNITS_SQL),
    ("order_size_distribution", jobs.order_size_distribution,
     stores.ORDER_SIZE_DISTRIBUTION_SQL),
    ("store_best_sellers", jobs.store_best_sellers, stores.STORE_BEST_SELLERS_SQL),
    ("refunds_by_store", jobs.refunds_by_store, stores.REFUNDS_BY_STORE_SQL),
    ("refund_orders", jobs.refund_orders, refunds.REFUND_ORDERS_SQL),
    ("sku_refund_reasons", jobs.sku_refund_reasons, refunds.SKU_REFUND_REASONS_SQL),
    ("store_category_mix_change", jobs.store_category_mix_change,
     stores.STORE_CATEGORY_MIX_CHANGE_SQL),
    ("store_profit", jobs.store_profit, stores.STORE_PROFIT_SQL),
    ("sku_spellings", jobs.sku_spellings, quality.SKU_SPELLINGS_SQL),
    ("load_history", jobs.load_history, history.LOAD_HISTORY_SQL),
    ("customer_patterns", jobs.customer_patterns, customers.CUSTOMER_PATTERNS_SQL),
    ("customer_segments", jobs.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    ("top_customers", jobs.top_customers, customers.TOP_CUSTOMERS_SQL),
    ("customer_cohorts", jobs.customer_cohorts, customers.CUSTOMER_COHORTS_SQL),
    ("new_vs_returning", jobs.new_vs_returning, customers.NEW_VS_RETURNING_SQL),
    ("basket_pairs", jobs.basket_pairs, baskets.BASKET_PAIRS_SQL),
    ("sku_repeat_buyers", jobs.sku_repeat_buyers, baskets.SKU_REPEAT_BUYERS_SQL),
    ("itemless_orders", jobs.itemless_orders, quality.ITEMLESS_ORDERS_SQL),
    ("orphan_items", jobs.orphan_items, quality.ORPHAN_ITEMS_SQL),
    ("orphan_orders", jobs.orphan_orders, quality.ORPHAN_ORDERS_SQL),
    ("late_arrivals", jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    ("duplicate_landings", jobs.duplicate_landings, quality.DUPLICATE_LANDINGS_SQL),
    ("load_freshness", jobs.load_freshness, quality.LOAD_FRESHNESS_SQL),
    ("order_total_changes", jobs.order_total_changes, changes.ORDER_TOTAL_CHANGES_SQL),
    ("supply_cost_changes", jobs.supply_cost_changes, changes.SUPPLY_COST_CHANGES_SQL),
    ("page_audit", jobs.page_audit, pages.PAGE_AUDIT_SQL),
    ("lost_pages", jobs.lost_pages, pages.LOST_PAGES_SQL),
    ("page_overlap", jobs.page_overlap, pages.PAGE_OVERLAP_SQL),
    ("load_stats", jobs.load_stats, loading.LOAD_STATS_SQL),
    ("merge_upsert", jobs.merge_upsert, loading.MERGE_UPSERT_SQL),
    ("write_table", jobs.write_table, landed.DEDUP_ITEMS_SQL),
    ("page_cutoff", jobs.page_cutoff, pages.PAGE_CUTOFF_SQL),
    ("load_orders", jobs.load_orders, loading.LOAD_ORDERS_SQL),
    ("load_items", jobs.load_items, loading.LOAD_ITEMS_SQL),
    ("load_customers", jobs.load_customers, loading.LOAD_CUSTOMERS_SQL),
    ("load_supplies", jobs.load_supplies, loading.LOAD_SUPPLIES_SQL),
    ("load_stores", jobs.load_stores, loading.LOAD_STORES_SQL),
    ("full_refresh_orders", jobs.full_refresh_orders, loading.FULL_REFRESH_ORDERS_SQL),
    ("load_dataset", jobs.load_dataset, loading.LOAD_DATASET_SQL),
    ("quarantine_records", jobs.quarantine_records, records.QUARANTINE_RECORDS_SQL),
    ("schema_drift", jobs.schema_drift, records.SCHEMA_DRIFT_SQL),
    ("infer_types", jobs.infer_types, records.INFER_TYPES_SQL),
    ("incremental_load_orders", jobs.incremental_load_orders,
     loading.INCREMENTAL_LOAD_ORDERS_SQL),
    ("incremental_load_items", jobs.incremental_load_items, loading.INCREMENTAL_LOAD_ITEMS_SQL),
    ("stream_sku_units", jobs.stream_sku_units, loading.STREAM_SKU_UNITS_SQL),
    ("merge_changes", jobs.merge_changes, loading.MERGE_CHANGES_SQL),
    ("sku_sales_refresh", jobs.sku_sales_refresh, loading.SKU_SALES_REFRESH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, folder, name, job, sql):
    got = norm_rows(job(spark, folder).collect())
    expected = norm_rows(duck_for(folder).sql(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
