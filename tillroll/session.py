"""Spark settings the jobs are designed for.

The jobs set no session configuration themselves. These are the settings a
large run should use: adaptive execution (so shuffle partitions are
coalesced to ~256 MB and skewed join partitions are split), input splits of
256 MB, UTC as the session time zone, and a shuffle partition count sized
to the data. ``settings`` returns them; ``session`` builds a session with
them, keeping any value the cluster already sets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def shuffle_partitions(input_bytes: int, target_bytes: int = 256 * MB,
                       minimum: int = 8, maximum: int = 100_000) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input.

    Adaptive execution coalesces partitions that turn out small, so this
    errs on the large side; the cap keeps map-output bookkeeping bounded.
    """
    return min(maximum, max(minimum, -(-input_bytes // target_bytes)))


def settings(input_bytes: int | None = None) -> dict[str, str]:
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.session.timeZone": "UTC",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes))
    return conf


def session(app_name: str = "tillroll", master: str | None = None,
            input_bytes: int | None = None, extra: dict[str, str] | None = None
            ) -> SparkSession:
    """A session with :func:`settings`, not overriding values already set."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in {**settings(input_bytes), **(extra or {})}.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
