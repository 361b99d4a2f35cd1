"""Ad-hoc SQL over the shop tables by their plain names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.dataset import Dataset


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run Spark SQL in which ``tables`` are visible under their names.

    The names are registered as temporary views only while the query is
    analysed; the returned DataFrame keeps its own reference to the data.
    Views of the same names that existed before are put back afterwards.
    """
    shadowed = {}
    for name in tables:
        if spark.catalog.tableExists(name) and any(
                t.name == name and t.isTemporary for t in spark.catalog.listTables()):
            shadowed[name] = spark.table(name)
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        result = spark.sql(query)
        result.schema  # analysed now, while the views exist
        return result
    finally:
        for name in tables:
            if name in shadowed:
                shadowed[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def dataset_sql(dataset: Dataset, query: str) -> DataFrame:
    """Run Spark SQL over the current tables of a reopened dataset."""
    tables = {name: dataset.table(name) for name in dataset.tables() if not name.startswith("_")}
    return run_sql(dataset.spark, tables, query)
