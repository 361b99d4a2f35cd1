"""Micro-batch page loads: batch boundaries, restarts and replays change nothing."""

from __future__ import annotations

import glob
import os
import shutil
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans.loading import FetchDecode, load_endpoint
from tillroll.sources.landed import Landed


def _split_pages(spark, data_dir, folder, parts):
    """Write the page table as several files, to be streamed one file per batch."""
    pages = Landed(spark, data_dir).pages()
    pieces = pages.withColumn("_part", F.pmod(F.hash("endpoint", "page", "fetched_at"),
                                              F.lit(parts)))
    for i in range(parts):
        pieces.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage_files(src_dirs, dest):
    """Copy the split page files into one folder, in order, for the file stream."""
    import glob
    import shutil
    import os
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(src_dirs):
        for f in glob.glob(f"{d}/*.parquet"):
            shutil.copy(f, f"{dest}/pages-{i:03d}.parquet")


def _rows(df: DataFrame):
    return sorted(tuple(r) for r in df.collect())


def test_a_fetch_that_replaces_the_page_table_is_loaded(spark, sf0001, scratch):
    def land(pages, name):
        pages.coalesce(1).write.parquet(f"{scratch}/{name}")
        shutil.copy(glob.glob(f"{scratch}/{name}/*.parquet")[0], f"{scratch}/shop/api_pages.parquet")

    os.makedirs(f"{scratch}/shop")
    for table in ("raw_orders", "raw_items"):
        os.symlink(f"{sf0001}/{table}.parquet", f"{scratch}/shop/{table}.parquet")
    first = spark.read.parquet(f"{sf0001}/api_pages.parquet")
    land(first, "first")
    before = _rows(jobs.incremental_load_orders(spark, f"{scratch}/shop").select("id"))
    # A made-up order on the only page of a later fetch.
    land(first.where("endpoint = 'orders'").limit(1).withColumns({
        "_load_id": F.col("_load_id") + 1, "page": F.lit(1), "status": F.lit("ok"),
        "body": F.lit('[{"id": "made-up order"}]'),
        "fetched_at": F.col("fetched_at") + F.expr("interval 1 day")}), "second")
    for _ in range(2):  # the second run finds nothing new
        after = _rows(jobs.incremental_load_orders(spark, f"{scratch}/shop").select("id"))
        assert after == sorted([*before, ("made-up order",)])
