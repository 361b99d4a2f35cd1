"""Merging landed loads one after another, with a log of what each one changed.

A merge keeps the newest landed record per id. What a load inserts, updates
or leaves as it was follows from each id's record in that load and the one
before it, so one pass over the records gives every load's counts, however
many loads there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lineage import LINEAGE, dedup_by_key
from tillroll.plans.dataset import Dataset
from tillroll.plans.loading import merge_upsert
from tillroll.sources.landed import ENDPOINTS, RECORD_FIELDS

LOG_TABLE = "load_log"


def load_changes(landed: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Per load: records, ids inserted, updated and unchanged, and rows afterwards.

    ``landed`` holds the records of one or more loads, ``table`` what earlier
    loads left (one row per id; default: nothing). Copies of a record count
    once. An update differs in some column other than the lineage.
    """
    fields = F.struct(*[c for c in landed.columns if c != "id" and c not in LINEAGE])
    versions = dedup_by_key(landed, ["id", "_load_id"]).select(
        "id", "_load_id", fields.alias("now"), F.lit(True).alias("landed"))
    before = F.lit(0)
    if table is not None:
        touched = table.join(landed.select("id").distinct(), "id", "left_semi")
        versions = versions.unionByName(touched.select(
            "id", "_load_id", fields.alias("now"), F.lit(False).alias("landed")))
        before = table.select(F.count(F.lit(1))).scalar()
    by_load = Window.partitionBy("id").orderBy("_load_id")
    known = F.lag(F.lit(True), 1, False).over(by_load)
    same = F.lag("now").over(by_load).eqNullSafe(F.col("now"))
    counts = versions.select("_load_id", "landed", known.alias("known"), same.alias("same")) \
        .where("landed").groupBy("_load_id").agg(
            F.count_if(~F.col("known")).alias("inserted"),
            F.count_if(F.col("known") & ~F.col("same")).alias("updated"),
            F.count_if(F.col("known") & F.col("same")).alias("unchanged"))
    records = landed.select(*LINEAGE).distinct().groupBy("_load_id") \
        .agg(F.count(F.lit(1)).alias("records"))
    so_far = F.sum("inserted").over(Window.orderBy("_load_id"))  # one row per load
    return records.join(counts, "_load_id").select(
        "_load_id", "records", "inserted", "updated", "unchanged",
        (before + so_far).cast("long").alias("rows_after"))


def merge_loads(dataset: Dataset, landed: dict[str, DataFrame], rebuild: bool = False) -> DataFrame:
    """Merge all loads newer than the log's into the dataset's tables; the whole log.

    ``landed`` gives the landing log of each table. Loads already in the log
    are not read again; ``rebuild`` forgets the tables and the log first.
    Tables and log are switched together.
    """
    done = {} if rebuild or LOG_TABLE not in dataset.tables() else {
        r["table_name"]: r["newest"] for r in dataset.table(LOG_TABLE)  # one row per table
        .groupBy("table_name").agg(F.max("_load_id").alias("newest")).collect()}
    merged, logs = {}, [dataset.table(LOG_TABLE)] if done else []
    for name, records in landed.items():
        table = None
        if name in done:
            table = dataset.table(name)
            records = records.where(F.col("_load_id") > done[name])
        merged[name] = dedup_by_key(records) if table is None else \
            merge_upsert(table, records).select(*table.columns)
        changes = load_changes(records, table)
        logs.append(changes.select(F.lit(name).alias("table_name"), *changes.columns))
    merged[LOG_TABLE] = reduce(DataFrame.unionByName, logs)
    return dataset.write_all(merged)[LOG_TABLE]


VERSIONS_TABLE = "record_versions"
VERSIONED = ("customers", "supplies", "stores")
_VERSION_FIELDS = ("name", "sku", "cost", "perishable", "opened_at", "tax_rate")
_FIELD_TYPES = {name: dtype for endpoint in VERSIONED for name, dtype in RECORD_FIELDS[endpoint]}


def record_versions(landed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every version of each record with the loads between which it was valid.

    A record starts a new version when a load brings it with other values than the load before.
    ``known`` holds the last versions that earlier loads left; ``landed`` then only the loads since.
    """
    fields = [F.col(c) if c in landed.columns else F.lit(None).cast(_FIELD_TYPES[c]).alias(c) for c in _VERSION_FIELDS]
    rows = dedup_by_key(landed, ["id", "_load_id"]).select(
        "id", F.lit(0).alias("version"), F.col("_load_id").alias("valid_from"), F.struct(*fields).alias("now"))
    if known is not None:
        rows = rows.unionByName(known.select("id", "version", "valid_from", F.struct(*_VERSION_FIELDS).alias("now")))
    by_load = Window.partitionBy("id").orderBy("valid_from")
    starts = rows.withColumn("first", F.row_number().over(by_load) == 1) \
        .withColumn("same", F.lag("now").over(by_load).eqNullSafe(F.col("now"))).where("first or not same")
    before = F.greatest(F.max("version").over(by_load), F.lit(1))
    return starts.select("id", (before + F.row_number().over(by_load) - 1).cast("int").alias("version"), "valid_from",
                         F.lead("valid_from").over(by_load).alias("valid_to"), "now.*")


def keep_versions(dataset: Dataset, landed: dict[str, DataFrame]) -> DataFrame:
    """Add the versions that newly landed loads bring to the dataset's version table; the table.

    ``landed`` gives the landing log of each table. Only loads newer than the last one seen are read, and
    only versions they close or add are written.
    """
    seen_table, keys = "_versioned_loads", ["table_name", "id"]
    first = VERSIONS_TABLE not in dataset.tables()
    seen = {} if first else {r["table_name"]: r["newest"] for r in dataset.table(seen_table).collect()}
    parts, newest = [], []
    for name, log in landed.items():
        known = None
        if name in seen:
            log = log.where(F.col("_load_id") > seen[name])
            known = dataset.table(VERSIONS_TABLE).where((F.col("table_name") == name) & F.col("valid_to").isNull()) \
                .join(log.select("id").distinct(), "id", "left_semi")
        parts.append(record_versions(log, known).select(F.lit(name).alias("table_name"), "*"))
        newest.append(log.select(F.lit(name).alias("table_name"), "_load_id"))
    changed = dataset.read_version(dataset.stage(reduce(DataFrame.unionByName, parts), "_new_versions"))
    loads = reduce(DataFrame.unionByName, newest)
    if not first:
        loads = loads.unionByName(dataset.table(seen_table).withColumnRenamed("newest", "_load_id"))
    staged = {seen_table: dataset.stage(loads.groupBy("table_name").agg(F.max("_load_id").alias("newest")), seen_table)}
    if first:
        staged[VERSIONS_TABLE] = dataset.stage(changed, VERSIONS_TABLE)
    else:
        touched = changed.select(*keys, "version")
        staged |= dataset.stage_replaced(VERSIONS_TABLE, [*keys, "version"], touched, changed)
    dataset.commit(staged)
    dataset.discard_scratch()
    return dataset.table(VERSIONS_TABLE)


RECORD_VERSIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, id, CAST(row_number() OVER w AS INTEGER) AS version, _load_id AS valid_from,
       lead(_load_id) OVER w AS valid_to,
       {', '.join(c if c in dict(RECORD_FIELDS[name]) else 'NULL AS ' + c for c in _VERSION_FIELDS)}
FROM (SELECT *, row({', '.join(n for n, _ in RECORD_FIELDS[name])}) AS now,
             lag(now) OVER (PARTITION BY id ORDER BY _load_id) AS old
      FROM (SELECT * FROM raw_{name} QUALIFY row_number() OVER (
          PARTITION BY id, _load_id ORDER BY _page DESC, _pos DESC) = 1))
WHERE old IS NULL OR old IS DISTINCT FROM now WINDOW w AS (PARTITION BY id ORDER BY _load_id)""" for name in VERSIONED)


LOAD_HISTORY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, _load_id, records, inserted, updated, unchanged,
       CAST(sum(inserted) OVER (ORDER BY _load_id) AS BIGINT) AS rows_after
FROM (SELECT _load_id, any_value(records) AS records,
             count(*) FILTER (WHERE old IS NULL) AS inserted,
             count(*) FILTER (WHERE old IS NOT NULL AND old IS DISTINCT FROM now) AS updated,
             count(*) FILTER (WHERE old IS NOT DISTINCT FROM now) AS unchanged
      FROM (SELECT _load_id, now, lag(now) OVER (PARTITION BY id ORDER BY _load_id) AS old
            FROM (SELECT id, _load_id, row({', '.join(n for n, _ in RECORD_FIELDS[name])}) AS now
                  FROM raw_{name} QUALIFY row_number() OVER (
                      PARTITION BY id, _load_id ORDER BY _page DESC, _pos DESC) = 1))
      JOIN (SELECT _load_id, count(DISTINCT (_page, _pos)) AS records
            FROM raw_{name} GROUP BY _load_id) USING (_load_id)
      GROUP BY _load_id)""" for name in ENDPOINTS)
