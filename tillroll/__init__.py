"""tillroll: retail shop analytics on Spark.

The library lands the paginated JSON feeds of a shop (orders, order lines,
customers, supplies, stores), keeps one current row per primary key with
"latest landed record wins" merges, and answers product, supply, store and
customer questions as composable DataFrame functions.

Layout:

- ``tillroll.functions``: column expressions (money text, exact rounding,
  UTC calendar parts, JSON records, latest-lineage selection).
- ``tillroll.sources``: readers for landed tables, API page tables and a
  parallel HTTP page reader.
- ``tillroll.operators``: the analytics, each a function of DataFrames.
- ``tillroll.plans``: the load/merge jobs, the on-disk dataset and the
  whole-run orchestration.
- ``tillroll.streaming``: micro-batch loads of page feeds.
- ``tillroll.jobs``: one function per report or job taking
  ``(spark, data_dir)``, reading the landed tables from ``data_dir``.
"""

__version__ = "0.1.0"
