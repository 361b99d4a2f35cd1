"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.dataset import shared_root


class Scratch:
    """Tables that one job writes for itself and reads again.

    Writing cuts the lineage: a lost executor costs only the tasks since the
    last written table. The folder lies under the session's
    ``spark.checkpoint.dir``, which every executor reaches, and goes when the program ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def keep(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Write ``df`` and return the written table.

        ``tasks``, for tables whose size is about known, is how many tasks write it at most. Without
        it, a small table can get a file for every shuffle partition.
        """
        if tasks is not None:
            df = df.coalesce(tasks)
        path = f"{self.path}/{len(self._written)}"
        self._written[len(self._written)] = path
        df.write.option("compression", "zstd").parquet(path)
        if len(self._written) == 1:
            # Results may be read until this program ends, but no longer.
            jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
            folder = jvm.org.apache.hadoop.fs.Path(self.path)
            folder.getFileSystem(conf).deleteOnExit(folder)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.scratch_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = getattr(table, "scratch_path", None)
            if path in self._written.values():
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
