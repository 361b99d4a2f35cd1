"""Scanning paginated endpoints in waves, with the end-of-data rule.

Spark plans input partitions up front, but the number of pages is unknown.
The scan therefore fetches waves of pages, for every endpoint still open in
one read, lands each wave in the dataset before looking at it (recomputing
a wave would call the API again and could see different data), and applies
the end-of-data rule to everything landed so far: an endpoint stops once
three consecutive 20-page windows came back without records, or at its page
cap. Waves grow fourfold, so a long endpoint needs few rounds; at most one
wave's worth of empty pages past the end is fetched.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.dataset import Dataset
from tillroll.sources.http import ShopApiDataSource
from tillroll.sources.pages import PATIENCE, WINDOW_PAGES, cutoff_pages

NO_CAP = 2**31 - 1
WAVE_GROWTH = 2


def register(spark: SparkSession) -> None:
    """Make ``format("shop_api")`` available in this session."""
    spark.dataSource.register(ShopApiDataSource)


def _last_pages(sizes: DataFrame, starts: dict[str, int], window: int,
                patience: int) -> dict[str, int]:
    """The last page the rule scans per endpoint, pages counted from each start."""
    start = F.create_map(*[x for ep, p in starts.items() for x in (F.lit(ep), F.lit(p))])
    offset = start[F.col("endpoint")] - 1
    shifted = sizes.withColumn("page", F.col("page") - offset)
    cut = cutoff_pages(shifted, window, patience)
    # One row per endpoint of this scan.
    return {r["endpoint"]: int(r["last_page"]) + starts[r["endpoint"]] - 1
            for r in cut.collect()}


def paged_scan_all(spark: SparkSession, base_url: str, endpoints: dict[str, int | None],
                   landing: Dataset | None = None, start_page: int = 1, page_size: int = 100,
                   timeout: float = 10, load_id: int | None = None,
                   pages_per_partition: int = 10, window: int = WINDOW_PAGES,
                   patience: int = PATIENCE, paths: dict[str, str] | None = None
                   ) -> DataFrame:
    """Fetch several paginated endpoints in parallel into one page table.

    ``endpoints`` maps each endpoint to its page cap (the last page number;
    0 or None means no cap). Pages past each endpoint's cutoff are dropped;
    the result is written to ``landing`` (default: the ``landing`` dataset
    under the shared folder) as ``pages`` and returned.
    """
    register(spark)
    landing = landing or Dataset.open(spark, "landing")
    caps = {ep: (cap or NO_CAP) for ep, cap in endpoints.items()}
    starts = {ep: start_page for ep in caps}
    load_id = load_id if load_id is not None else int(time.time())
    next_page = dict(starts)
    last_page = dict(caps)
    open_eps = {ep for ep in caps if start_page <= caps[ep]}
    wave_windows = patience
    landed: list[DataFrame] = []
    sizes: list[DataFrame] = []
    while open_eps:
        ranges = {ep: [next_page[ep], min(next_page[ep] + wave_windows * window - 1, caps[ep])]
                  for ep in sorted(open_eps)}
        wave = (spark.read.format("shop_api").option("base_url", base_url)
                .option("ranges", json.dumps(ranges)).option("paths", json.dumps(paths or {}))
                .option("page_size", page_size).option("timeout", timeout)
                .option("pages_per_partition", pages_per_partition)
                .option("load_id", load_id).load())
        # Each page's record count is kept with the landed wave: the rule
        # reads only that column, never the bodies again.
        sized = wave.withColumn("n", F.json_array_length("body"))
        landed.append(landing.read_version(landing.stage(sized, "_wave")))
        sizes.append(landed[-1].select("endpoint", "_load_id", "page", "n"))
        so_far = reduce(DataFrame.unionByName, sizes).where(F.col("endpoint").isin(*open_eps))
        cut = _last_pages(so_far, {ep: starts[ep] for ep in open_eps}, window, patience)
        for ep in list(open_eps):
            end = ranges[ep][1]
            last_page[ep] = min(cut.get(ep, end), caps[ep])
            if last_page[ep] < end or end >= caps[ep]:
                open_eps.discard(ep)
            else:
                next_page[ep] = end + 1
        wave_windows = wave_windows * WAVE_GROWTH
    bound = F.create_map(*[x for ep, p in last_page.items() for x in (F.lit(ep), F.lit(p))])
    pages = reduce(DataFrame.unionByName, landed).where(F.col("page") <= bound[F.col("endpoint")]) \
        .drop("n")
    written = landing.write(pages, "pages")
    landing.discard_scratch()
    return written


def paged_scan(spark: SparkSession, base_url: str, endpoint: str, start_page: int = 1,
               max_pages: int | None = None, page_size: int = 100, timeout: float = 10,
               landing: Dataset | None = None, load_id: int | None = None,
               pages_per_partition: int = 10, window: int = WINDOW_PAGES,
               patience: int = PATIENCE) -> DataFrame:
    """Fetch the pages of one endpoint in parallel into a page table.

    Pages run from ``start_page`` to the end-of-data cutoff or to
    ``max_pages`` (the last page number; 0 or None means no cap).
    """
    return paged_scan_all(spark, base_url, {endpoint: max_pages}, landing,
                          start_page=start_page, page_size=page_size, timeout=timeout,
                          load_id=load_id, pages_per_partition=pages_per_partition,
                          window=window, patience=patience)
