"""The analysis jobs over a loaded dataset, and the whole run.

Reports are built from the dataset's current tables and written back to
it as tables. A failing report is reported, not raised, so other reports
still run; a failing load stops the run before any report is written.
Errors in Spark surface when data is written, so each fallback wraps the
write, not the plan construction.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import reports, sales
from tillroll.plans.dataset import Dataset
from tillroll.plans.loading import dataset_stats, load_dataset
from tillroll.sources.landed import ENDPOINTS
from tillroll.sources.scan import paged_scan_all

log = logging.getLogger(__name__)

PRODUCT_REPORTS = ("sku_sales", "top_products", "best_seller", "category_sales")


@dataclass
class Outcome:
    """What a job wrote: table name to the table read back, plus any errors."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)


def _written_lines(dataset: Dataset) -> DataFrame:
    """The sales lines with what the reports need of them, joined and written once."""
    lines = sales.sales_lines(dataset.table("items"), dataset.table("orders"))
    return dataset.read_version(dataset.stage(
        lines.select("sku", "customer_id", "store_id", "order_total"), "_sales_lines"))


def product_analysis(dataset: Dataset, lines: DataFrame | None = None) -> Outcome:
    """Top 20 products, the best seller and the category report.

    Reopens the dataset's ``orders``, ``items`` and ``supplies``. If the
    product report cannot be computed or written (for example an order
    total that is not money text), the ten most frequent SKUs are written
    instead and the failure is recorded in the outcome. With no sales
    lines, nothing is written beyond the empty product report and a
    warning is recorded. ``lines`` are the sales lines, if they are at hand.
    """
    out = Outcome()
    items, orders = dataset.table("items"), dataset.table("orders")
    lines = sales.sales_lines(items, orders) if lines is None else lines
    try:
        # Both the product and the category report start from the per-SKU
        # aggregate: write it once rather than computing it twice.
        per_sku = dataset.write(sales.sku_sales(lines), "sku_sales")
        margins = sales.product_margins(per_sku, dataset.table("supplies"))
        top = dataset.write(reports.top_products(margins), "top_products")
        out.tables["top_products"] = top
        if top.limit(1).count() == 0:
            msg = "no sales data: load the dataset first"
            log.warning(msg)
            out.warnings.append(msg)
            # Reports of earlier sales must not stand beside the empty one.
            dataset.commit({}, retired=("best_seller", "category_sales", "top_skus"))
            return out
        parts = {"best_seller": top.where("rank = 1").drop("rank"),
                 "category_sales": reports.category_sales(per_sku)}
        versions = {name: dataset.stage(df, name) for name, df in parts.items()}
        # The fallback of an earlier failure is out of date now.
        dataset.commit(versions, retired=("top_skus",))
        out.tables.update({name: dataset.read_version(v) for name, v in versions.items()})
    except Exception as exc:  # the product report degrades to the SKU count
        log.error("product analysis failed, writing the SKU count instead: %s", exc)
        out.errors["top_products"] = str(exc)
        for name in PRODUCT_REPORTS:
            out.tables.pop(name, None)
        try:
            # Reports of an earlier run must not stand beside the fallback.
            version = dataset.stage(reports.top_skus(items), "top_skus")
            dataset.commit({"top_skus": version}, retired=PRODUCT_REPORTS)
            out.tables["top_skus"] = dataset.read_version(version)
        except Exception as fallback:  # reported alongside the first failure
            log.error("SKU count failed too: %s", fallback)
            out.errors["top_skus"] = str(fallback)
    return out


def supply_chain_analysis(dataset: Dataset, lines: DataFrame | None = None) -> Outcome:
    """The 15 supplies whose SKUs sell most, written as ``supply_chain``.

    Never reads order totals, so a bad total cannot fail it. ``lines`` are the
    sales lines, if they are at hand.
    """
    out = Outcome()
    try:
        if lines is None:
            lines = sales.sales_lines(dataset.table("items"), dataset.table("orders"))
        demand = sales.supply_demand(dataset.table("supplies"), lines)
        out.tables["supply_chain"] = dataset.write(reports.supply_chain(demand),
                                                   "supply_chain")
    except Exception as exc:  # reported; other reports stay in place
        log.error("supply chain analysis failed: %s", exc)
        out.errors["supply_chain"] = str(exc)
    return out


@dataclass
class RunResult:
    """Row counts of every table a run wrote, the load stats and the outcomes."""

    written: dict[str, int]
    stats: DataFrame
    product: Outcome
    supply: Outcome
    duration_s: float


def run_pipeline(landed: dict[str, DataFrame] | None, pages, dataset: Dataset,
                 refresh: bool = False, from_current: bool = False) -> RunResult:
    """Load the newest fetch, report statistics, then build the reports.

    A load error propagates and no report is written. The merged tables are
    written before any report runs, and reports read them back by name.
    ``refresh`` and ``from_current`` are those of ``load_dataset``.
    """
    start = time.monotonic()
    load_dataset(landed, pages, dataset, refresh=refresh, from_current=from_current)
    duration = time.monotonic() - start
    stats = dataset_stats(dataset, ENDPOINTS, duration)
    counts = {r["table_name"]: r["records"] for r in stats.collect()}
    for name, n in counts.items():
        log.info("%s: %d records (%.0f per second)", name, n, n / duration)
    lines = _written_lines(dataset)
    product = product_analysis(dataset, lines)
    supply = supply_chain_analysis(dataset, lines)
    dataset.discard_scratch()
    written = {ep: counts[ep] for ep in ENDPOINTS}
    for outcome in (product, supply):
        for name, df in outcome.tables.items():
            if name not in ("best_seller", "sku_sales"):
                written[name] = df.count()
    return RunResult(written, stats, product, supply, time.monotonic() - start)


def run_from_api(base_url: str, dataset: Dataset, endpoints: dict[str, int | None] | None = None,
                 load_id: int | None = None, **scan) -> tuple[RunResult, dict[str, int]]:
    """The whole run: scan the API, merge into the dataset's tables, write the reports.

    ``endpoints`` maps endpoints to page caps (default: all five, uncapped);
    ``scan`` takes the other settings of ``paged_scan_all``. Fetched pages
    are kept in a dataset of their own beside ``dataset``. Returns the run's
    result and the records fetched per endpoint, repeats included. Running
    again over the same pages changes no table.
    """
    landing = Dataset(dataset.spark, dataset.root, f"{dataset.name}_pages")
    pages = paged_scan_all(dataset.spark, base_url, endpoints or dict.fromkeys(ENDPOINTS),
                           landing, load_id=load_id, **scan)
    fetched = {r["endpoint"]: r["n"] or 0 for r in pages.groupBy("endpoint").agg(
        F.sum(F.json_array_length("body")).alias("n")).collect()}
    return run_pipeline(None, pages, dataset, from_current=True), fetched
