"""One function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as Parquet
(``raw_orders.parquet``, ``raw_items.parquet``, ``raw_customers.parquet``,
``raw_supplies.parquet``, ``raw_stores.parquet``) and the newest fetch's
page table (``api_pages.parquet``). Each function reads what it needs,
composes the operators and returns a DataFrame; jobs that write tables put
them under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.lineage import dedup_by_key, require_not_null
from tillroll.operators import (approx, baskets, changes, customers, documents, models, quality,
                                refunds, reports, sales, sku_counts, stores)
from tillroll.plans import analysis, history, loading
from tillroll.plans.dataset import Dataset, shared_root
from tillroll.sources import pages as page_ops
from tillroll.sources import records as record_ops
from tillroll.sources.landed import ENDPOINTS, Landed
from tillroll.streaming import incremental

log = logging.getLogger(__name__)

# The dataset the jobs write to, under the session's shared folder.
SHOP_DATASET = "shop"
LANDED_DATASET = "shop_landed"
HISTORY_DATASET = "shop_history"
# Written tables that other tools read get files of at most so many records.
EXPORT_RECORDS_PER_FILE = 10_000


def _lines(shop: Landed) -> DataFrame:
    return sales.sales_lines(shop.items(), shop.orders())


# --- current tables --------------------------------------------------------------

def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current orders: latest landed record per order id."""
    return Landed(spark, data_dir).orders()


def dedup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order lines: latest landed record per line id."""
    return Landed(spark, data_dir).items()


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customers: latest landed record per customer id."""
    return Landed(spark, data_dir).customers()


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order totals converted from money text to exact decimals."""
    from tillroll.functions.money import parse_money

    orders = Landed(spark, data_dir).orders()
    return orders.select("id", "order_total", parse_money("order_total").alias("amount"))


# --- sales and product reports -------------------------------------------

def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current order line with its current order."""
    return _lines(Landed(spark, data_dir))


def sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: units, distinct customers, distinct stores and revenue."""
    return sales.sku_sales(_lines(Landed(spark, data_dir)))


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and supply: sales, revenue, unit cost, profit and margin."""
    shop = Landed(spark, data_dir)
    return sales.product_margins(sales.sku_sales(_lines(shop)), shop.supplies())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most purchased products."""
    shop = Landed(spark, data_dir)
    return reports.top_products(sales.product_margins(sales.sku_sales(_lines(shop)),
                                                      shop.supplies()))


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most purchased product."""
    shop = Landed(spark, data_dir)
    return reports.best_seller(sales.product_margins(sales.sku_sales(_lines(shop)),
                                                     shop.supplies()))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, products and revenue per SKU category."""
    return reports.category_sales(sales.sku_sales(_lines(Landed(spark, data_dir))))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent SKUs among current order lines."""
    return reports.top_skus(Landed(spark, data_dir).items())


def supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current supply with its SKU's units, customers and total cost."""
    shop = Landed(spark, data_dir)
    return sales.supply_demand(shop.supplies(), _lines(shop))


def supply_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 supplies whose SKUs sell most."""
    shop = Landed(spark, data_dir)
    return reports.supply_chain(sales.supply_demand(shop.supplies(), _lines(shop)))


def sku_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling SKUs in each category."""
    return reports.sku_rank_by_category(sales.sku_sales(_lines(Landed(spark, data_dir))))


def unsupplied_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold SKUs with no supply."""
    shop = Landed(spark, data_dir)
    return reports.unsupplied_skus(sales.sku_sales(_lines(shop)), shop.supplies())


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with customer, store, lines and refunds nested inside, stored as ``order_documents``."""
    shop = Landed(spark, data_dir)
    wide = documents.order_documents(shop.orders(), shop.items(), shop.customers(), shop.stores(), shop.refunds())
    return Dataset.open(spark, SHOP_DATASET).write(wide, "order_documents")


def supply_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs served by two or more supplies."""
    shop = Landed(spark, data_dir)
    return reports.supply_fanout(shop.supplies(), _lines(shop))


def perishable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perishable against non-perishable supplies."""
    shop = Landed(spark, data_dir)
    return reports.perishable_split(sales.supply_demand(shop.supplies(), _lines(shop)))


def supply_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supply, the share of all units sold that use it."""
    shop = Landed(spark, data_dir)
    # Written once: both the supplies' units and the total come from it.
    units = Dataset.open(spark, SHOP_DATASET).write(sales.sku_units(_lines(shop)), "sku_units")
    return reports.supply_utilization(shop.supplies(), units)


# --- stores and chain over time --------------------------------------------

def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, idle ones included: orders, customers, revenue, AOV."""
    shop = Landed(spark, data_dir)
    return stores.store_performance(shop.orders(), shop.stores())


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC day: orders, revenue and units."""
    shop = Landed(spark, data_dir)
    return stores.store_daily_sales(shop.orders(), shop.items())


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: orders, customers, revenue, units and AOV."""
    shop = Landed(spark, data_dir)
    return stores.monthly_revenue(shop.orders(), shop.items())


def category_store_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and orders per store and category."""
    return stores.category_store_units(_lines(Landed(spark, data_dir)))


def store_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's best-selling SKU by units."""
    return stores.store_best_sellers(_lines(Landed(spark, data_dir)))


def refunds_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: orders, refunds and the amount refunded."""
    return stores.refunds_by_store(Landed(spark, data_dir).orders())


def refund_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund paired with the order it refunds."""
    shop = Landed(spark, data_dir)
    return refunds.refund_orders(shop.refunds(), shop.orders())


def sku_refund_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU and reason: units refunded and their share of units sold."""
    shop = Landed(spark, data_dir)
    return refunds.sku_refund_reasons(shop.refunds(), shop.items().withColumnRenamed("id", "item_id"), shop.orders())


def store_category_mix_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and category: the change in unit share between the last two full months."""
    shop = Landed(spark, data_dir)
    return stores.store_category_mix_change(_lines(shop), shop.orders())


def store_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and month: revenue less the supply costs in force at each sale."""
    shop = Landed(spark, data_dir)
    return stores.store_profit(shop.orders(), shop.items(), shop.raw("supplies"))


def sales_tax_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales tax owed per store and month."""
    shop = Landed(spark, data_dir)
    return stores.sales_tax_due(shop.orders(), shop.raw("stores"))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have one, two, three or more lines."""
    return stores.order_size_distribution(_lines(Landed(spark, data_dir)))


# --- customers ---------------------------------------------------------------

def customer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, spend, AOV, first/last order, days between."""
    shop = Landed(spark, data_dir)
    return customers.customer_patterns(shop.orders(), shop.customers())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer in one segment."""
    shop = Landed(spark, data_dir)
    return customers.customer_segments(
        customers.customer_patterns(shop.orders(), shop.customers()))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customers who spent most."""
    shop = Landed(spark, data_dir)
    cur = shop.customers()
    return customers.top_customers(customers.customer_patterns(shop.orders(), cur), cur)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention per first-order cohort."""
    return customers.customer_cohorts(Landed(spark, data_dir).orders())


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: new and returning customers."""
    return customers.new_vs_returning(Landed(spark, data_dir).orders())


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five SKUs for each customer to buy next, among those it never bought."""
    shop = Landed(spark, data_dir)
    return customers.customer_recommendations(_lines(shop), shop.customers())


# --- baskets and approximate reports ---------------------------------------------

def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 SKU pairs bought together in the most orders."""
    return baskets.basket_pairs(_lines(Landed(spark, data_dir)))


def sku_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: buyers who bought it in more than one order."""
    return baskets.sku_repeat_buyers(_lines(Landed(spark, data_dir)))


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: approximate distinct customers reached."""
    return approx.approx_sku_reach(_lines(Landed(spark, data_dir)))


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: approximate distinct customers."""
    return approx.approx_store_customers(Landed(spark, data_dir).orders())


def order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: approximate median, p90 and p99 of order value."""
    return approx.order_total_quantiles(Landed(spark, data_dir).orders())


# --- data quality and history ----------------------------------------------------

def sku_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs in several spellings, with each product's main one."""
    return quality.sku_spellings(Landed(spark, data_dir).items())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, extreme and commonest values of every column of the current tables."""
    shop = Landed(spark, data_dir)
    return quality.table_profile({ep: shop.current(ep) for ep in ENDPOINTS})


def itemless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without order lines."""
    shop = Landed(spark, data_dir)
    return quality.itemless_orders(shop.orders(), shop.items())


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that point to no known order."""
    shop = Landed(spark, data_dir)
    return quality.orphan_items(shop.items(), shop.orders())


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer or store is unknown."""
    shop = Landed(spark, data_dir)
    return quality.orphan_orders(shop.orders(), shop.customers(), shop.stores())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that first landed more than a week after they were placed."""
    return quality.late_arrivals(Landed(spark, data_dir).raw("orders"))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed twice and keys with several versions, per table."""
    shop = Landed(spark, data_dir)
    return quality.duplicate_landings({n: shop.raw(n) for n in
                                       ("orders", "items", "customers", "supplies", "stores")})


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads seen, first and last load and rows of the last load, per table."""
    shop = Landed(spark, data_dir)
    return quality.load_freshness({n: shop.raw(n) for n in
                                   ("orders", "items", "customers", "supplies", "stores")})


def order_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of order totals across loads."""
    return changes.order_total_changes(Landed(spark, data_dir).raw("orders"))


def supply_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit cost changes of supplies across loads."""
    return changes.supply_cost_changes(Landed(spark, data_dir).raw("supplies"))


# --- API pages ------------------------------------------------------------------

def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched page bodies as one row per record, latest fetch per page."""
    return page_ops.page_records(Landed(spark, data_dir).pages())


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok, empty and failed pages and records fetched, per endpoint and run."""
    return page_ops.page_audit(Landed(spark, data_dir).pages())


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-of-data rule per endpoint: last page, pages and records kept."""
    ds = Dataset.open(spark, SHOP_DATASET)
    return page_ops.page_cutoff(Landed(spark, data_dir).pages(),
                                keep=lambda windows: ds.read_version(ds.stage(windows, "_page_windows")))


def lost_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose latest fetch failed or was unreadable."""
    return page_ops.lost_pages(Landed(spark, data_dir).pages())


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids served on more than one page of a fetch."""
    return page_ops.page_overlap(page_ops.page_records(Landed(spark, data_dir).pages()))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected page or record with its reason, written as ``quarantine``."""
    rejected = record_ops.quarantine_records(Landed(spark, data_dir).pages())
    return Dataset.open(spark, SHOP_DATASET).write(rejected, "quarantine")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undocumented fields in fetched records."""
    return record_ops.schema_drift(Landed(spark, data_dir).pages())


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each endpoint's column types, inferred from every fetched record."""
    return record_ops.infer_types(Landed(spark, data_dir).pages())


def normalize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array-valued record fields as child rows of the latest record per id."""
    return record_ops.normalize_nested(Landed(spark, data_dir).pages())


# --- loads and merges ----------------------------------------------------------------

def _load_one(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    shop = Landed(spark, data_dir)
    ds = Dataset.open(spark, SHOP_DATASET)
    pages = shop.pages().where(F.col("endpoint") == endpoint)
    fetch = loading.FetchDecode.from_pages(pages, staging=ds)
    merged = loading.load_endpoint(shop.raw(endpoint), fetch, endpoint)
    written = ds.write_all({endpoint: merged,
                            f"quarantine_{endpoint}": fetch.quarantine(endpoint)})
    ds.discard_scratch()
    return written[endpoint]


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest fetch's orders into the landed orders."""
    return _load_one(spark, data_dir, "orders")


def load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest fetch's order lines into the landed lines."""
    return _load_one(spark, data_dir, "items")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest fetch's customers into the landed customers."""
    return _load_one(spark, data_dir, "customers")


def load_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest fetch's supplies (with tags) into the landed supplies."""
    return _load_one(spark, data_dir, "supplies")


def load_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest fetch's stores (address flattened) into the landed stores."""
    return _load_one(spark, data_dir, "stores")


def _landed_tables(shop: Landed) -> dict[str, DataFrame]:
    return {ep: shop.raw(ep) for ep in ENDPOINTS}


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the newest fetch to all five tables; records per table and total."""
    shop = Landed(spark, data_dir)
    ds = Dataset.open(spark, SHOP_DATASET)
    loading.load_dataset(_landed_tables(shop), shop.pages(), ds)
    return loading.dataset_stats(ds, ENDPOINTS)


def full_refresh_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orders table from the newest fetch alone."""
    pages = Landed(spark, data_dir).pages().where(F.col("endpoint") == "orders")
    ds = Dataset.open(spark, SHOP_DATASET)
    fetch = loading.FetchDecode.from_pages(pages, staging=ds)
    written = ds.write(loading.full_refresh(fetch, "orders"), "orders")
    ds.discard_scratch()
    return written


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest landed load of orders into the state of all earlier loads."""
    raw = Landed(spark, data_dir).raw("orders")
    newest = raw.select(F.max("_load_id")).scalar()
    target = dedup_by_key(raw.where(F.col("_load_id") < newest), "id")
    incoming = raw.where(F.col("_load_id") == newest)
    merged = loading.merge_upsert(target, incoming).select(*raw.columns)
    return Dataset.open(spark, SHOP_DATASET).write(merged, "orders")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table load by load; what each load inserted and updated."""
    return history.merge_loads(Dataset.open(spark, HISTORY_DATASET),
                               _landed_tables(Landed(spark, data_dir)), rebuild=True)


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer, supply and store with the loads it was valid for."""
    shop = Landed(spark, data_dir)
    ds = _stream_state(spark, data_dir, "record_versions")
    return history.keep_versions(ds, {name: shop.raw(name) for name in history.VERSIONED})


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the current order lines as ``items`` and read them back by name."""
    Dataset.open(spark, SHOP_DATASET).write(Landed(spark, data_dir).items(), "items",
                                            EXPORT_RECORDS_PER_FILE)
    return Dataset.open(spark, SHOP_DATASET).table("items")


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated, unchanged and kept by the newest fetch, per table."""
    shop = Landed(spark, data_dir)
    fetch = loading.FetchDecode.from_pages(shop.pages(),
                                           staging=Dataset.open(spark, SHOP_DATASET))
    return loading.merge_changes(_landed_tables(shop), fetch)


def sku_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-SKU aggregate after the newest fetch is merged, stored as ``sku_sales``.

    The merged orders and lines and their counts per SKU are kept; a fetch changes only the counts of
    the lines it touches. They are made anew when the landing tables have changed.
    """
    shop = Landed(spark, data_dir)
    landings = "-".join(incremental.written_files(spark, f"{data_dir}/raw_{ep}.parquet") for ep in ("orders", "items"))
    ds = _stream_state(spark, f"{data_dir}#{landings}", "sku_sales")
    if "sku_counts" not in ds.tables():
        start = ds.write_all({ep: loading.widen(shop.current(ep), ep) for ep in ("orders", "items")})
        ds.write(sku_counts.line_counts(sales.sales_lines(start["items"], start["orders"])), "sku_counts")
    pages = shop.pages().where(F.col("endpoint").isin("orders", "items"))
    return loading.refresh_sku_sales(ds, loading.FetchDecode.from_pages(pages, staging=ds))


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per shop table and in total."""
    shop = Landed(spark, data_dir)
    tables = loading.readable_tables({ep: (lambda ep=ep: shop.raw(ep)) for ep in ENDPOINTS})
    return loading.load_stats({
        ep: df.select(require_not_null("id", "null primary key id")).distinct()
        for ep, df in tables.items()})


# --- streams -------------------------------------------------------------------------

def _stream_state(spark: SparkSession, data_dir: str, prefix: str) -> Dataset:
    """The dataset holding one stream's state over ``data_dir``'s pages."""
    name = incremental.state_name(prefix, data_dir.rstrip("/"))
    return Dataset(spark, shared_root(spark), name)


def _page_feed(spark: SparkSession, data_dir: str, state: Dataset) -> tuple[DataFrame, str]:
    """The page table as a stream, and the checkpoint for the table as it is now written."""
    written = incremental.written_files(spark, f"{data_dir}/api_pages.parquet")
    return (incremental.page_stream(spark, data_dir, "api_pages.parquet"),
            f"{state.path}/_feeds/{written}")


def _incremental(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    ds = _stream_state(spark, data_dir, f"incremental_{endpoint}")
    stream, checkpoint = _page_feed(spark, data_dir, ds)
    return incremental.incremental_load(spark, stream, ds, endpoint,
                                        Landed(spark, data_dir).raw(endpoint), checkpoint)


def incremental_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order pages as a stream of micro-batches merged into the orders table."""
    return _incremental(spark, data_dir, "orders")


def incremental_load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pages as a stream of micro-batches merged into the items table."""
    return _incremental(spark, data_dir, "items")


def stream_sku_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units per SKU over item records arriving as a page stream."""
    ds = _stream_state(spark, data_dir, "sku_units")
    stream, checkpoint = _page_feed(spark, data_dir, ds)
    return incremental.running_sku_units(spark, stream, ds, checkpoint)


# --- analysis jobs -------------------------------------------------------------------

def _snapshot(spark: SparkSession, data_dir: str, endpoints: tuple[str, ...]) -> Dataset:
    """Write the current landed tables into a dataset of their own and reopen it by name.

    The loaded dataset may hold newer records, so its tables are never replaced.
    """
    shop = Landed(spark, data_dir)
    Dataset.open(spark, LANDED_DATASET).write_all({ep: shop.current(ep) for ep in endpoints})
    return Dataset.open(spark, LANDED_DATASET)


def product_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product job: top products, best seller and categories, or the SKU count."""
    ds = _snapshot(spark, data_dir, ("orders", "items", "supplies"))
    out = analysis.product_analysis(ds)
    for name, err in out.errors.items():
        log.error("%s failed: %s", name, err)
    if "top_products" in out.tables:
        return out.tables["top_products"]
    empty = reports.top_products(sales.product_margins(
        sales.sku_sales(sales.sales_lines(ds.table("items"), ds.table("orders"))),
        ds.table("supplies")))
    return empty.limit(0)


def supply_chain_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supply chain job: the 15 supplies whose SKUs sell most."""
    ds = _snapshot(spark, data_dir, ("orders", "items", "supplies"))
    out = analysis.supply_chain_analysis(ds)
    if "supply_chain" in out.tables:
        return out.tables["supply_chain"]
    raise RuntimeError(out.errors.get("supply_chain", "supply chain analysis failed"))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newest fetch, report statistics, build every report; rows written."""
    shop = Landed(spark, data_dir)
    ds = Dataset.open(spark, SHOP_DATASET)
    result = analysis.run_pipeline(_landed_tables(shop), shop.pages(), ds)
    return spark.createDataFrame(list(result.written.items()),
                                 "table_name string, rows bigint")


# A question a user might ask of the loaded tables in plain SQL. Orders are
# summed per store before the join, so a store with many orders needs no task
# of its own.
ADHOC_EXAMPLE_SQL = """
WITH per_order AS (
  SELECT o.id, o.store_id, count(i.id) AS units
  FROM orders o LEFT JOIN items i ON i.order_id = o.id
  GROUP BY o.id, o.store_id),
per_store AS (
  SELECT store_id, count(*) AS orders, sum(units) AS units FROM per_order GROUP BY store_id)
SELECT s.name AS store, coalesce(sum(p.orders), 0) AS orders, coalesce(sum(p.units), 0) AS units
FROM stores s LEFT JOIN per_store p ON p.store_id = s.id
GROUP BY s.name
"""


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = ADHOC_EXAMPLE_SQL) -> DataFrame:
    """Run any Spark SQL over the current shop tables by their plain names."""
    from tillroll.plans.sql import run_sql

    shop = Landed(spark, data_dir)
    return run_sql(spark, {ep: shop.current(ep) for ep in ENDPOINTS}, query)


# --- models ----------------------------------------------------------------------------

def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers clustered by recency, frequency and spend (k-means, k=4)."""
    shop = Landed(spark, data_dir)
    orders = shop.orders()
    patterns = customers.customer_patterns(orders, shop.customers())
    # Written once: the clustering reads its features many times.
    features = Dataset.open(spark, SHOP_DATASET).write(models.rfm_features(patterns, orders),
                                                       "customer_features")
    return models.customer_clusters(features)


def customer_return_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's chance to order again within 90 days."""
    shop = Landed(spark, data_dir)
    return models.customer_return_odds(shop.orders(), shop.customers())


def _forecast(spark: SparkSession, shop: Landed) -> tuple[DataFrame, F.Column]:
    """Next week's units per SKU, and the week they are for."""
    # Written once: the newest week, the SKUs and their history come from it.
    weekly = Dataset.open(spark, SHOP_DATASET).write(models.weekly_units(_lines(shop)),
                                                     "weekly_units")
    last = models.last_complete_week(weekly)
    return models.demand_forecast(weekly, as_of=last), F.date_add(last, 7)


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's units per SKU from its weekly sales history."""
    return _forecast(spark, Landed(spark, data_dir))[0]


def supply_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supply: next week's forecast units of its SKU and their planned cost."""
    shop = Landed(spark, data_dir)
    forecast, week = _forecast(spark, shop)
    return models.supply_reorder_plan(forecast, shop.supplies(), week)
