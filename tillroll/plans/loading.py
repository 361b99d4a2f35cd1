"""Loading the newest API fetch into the shop tables.

For each endpoint: keep each page's latest fetch, apply the end-of-data
cutoff, decode the JSON-array bodies into records with lineage, validate
and type them, then merge them into the landed state by primary key: per
id the row with the greatest ``(_load_id, _page, _pos)`` wins, whole rows
replacing whole rows. Rejected records go to a quarantine table with their
reason.

The merge is one latest-per-id selection over the union of the landed rows
and the incoming records (a key-partitioned window with a partial step
before the shuffle), so copies and superseded versions collapse map-side.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.lineage import LINEAGE, dedup_by_key
from tillroll.functions.nesting import normalize_nested
from tillroll.operators.sku_counts import changed_lines, counted_sales, touched_rows, updated_counts
from tillroll.plans.dataset import Dataset
from tillroll.sources.landed import ENDPOINTS, RECORD_FIELDS, TAGS_TYPE
from tillroll.sources.pages import decode_pages, kept_pages, latest_fetches
from tillroll.sources.records import (
    QUARANTINE_COLUMNS,
    duck_money_ok,
    duck_time,
    duck_time_ok,
    checked_records,
    typed_records,
)

log = logging.getLogger(__name__)

# Columns each merged table gains beyond the landed ones.
EXTRA_COLUMNS = {
    "orders": [("tax_paid", StringType())],
    "supplies": [("tags", TAGS_TYPE)],
    "stores": [("address__city", StringType()), ("address__postcode", StringType())],
}


def merged_columns(endpoint: str) -> list[str]:
    fields = [n for n, _ in RECORD_FIELDS[endpoint]]
    return fields + [n for n, _ in EXTRA_COLUMNS.get(endpoint, [])] + list(LINEAGE)


def widen(df: DataFrame, endpoint: str) -> DataFrame:
    """Give a landed table the merged table's columns; new ones are null."""
    cols = []
    for name in merged_columns(endpoint):
        if name in df.columns:
            cols.append(F.col(name))
        else:
            dtype = dict(EXTRA_COLUMNS[endpoint])[name]
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def merge_upsert(target: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``incoming`` into ``target`` by ``key``.

    New keys are inserted, matching rows are replaced whole (nulls
    included) and other target rows are kept. Incoming rows are reduced
    to their latest lineage per key first, so applying the same incoming
    rows twice changes nothing.
    """
    latest_in = dedup_by_key(incoming, key)
    kept = target.join(latest_in.select(key), key, "left_anti")
    return kept.unionByName(latest_in, allowMissingColumns=True)


def replace_rows(dataset: Dataset, table: str, keys: list[str], touched: DataFrame,
                 rows: DataFrame) -> dict[str, str]:
    """Stage ``rows`` in place of all rows of the ``touched`` keys; the versions to commit.

    The table is made if there is none. A column it lacks is added, null in
    the other rows; then the table is written anew.
    """
    if table not in dataset.tables():
        return {table: dataset.stage(rows, table)}
    current = dataset.table(table)
    if set(rows.columns) <= set(current.columns):
        missing = [F.lit(None).cast(f.dataType).alias(f.name)
                   for f in current.schema.fields if f.name not in rows.columns]
        return dataset.stage_replaced(table, keys, touched, rows.select("*", *missing))
    kept = current.join(touched.select(*keys), keys, "left_anti")
    return {table: dataset.stage(rows.unionByName(kept, allowMissingColumns=True), table)}


def load_nested(dataset: Dataset, records: DataFrame, name: str,
                key: str = "id") -> dict[str, DataFrame]:
    """Merge nested records into linked tables, one for each level of lists.

    ``records`` has one row per ``key``. A record that is loaded again replaces
    its rows at every level, so a shortened list leaves none behind. All
    tables are switched together.
    """
    # Written once: every level is split from it.
    records = dataset.read_version(dataset.stage(records, f"_{name}"))
    staged, parts = {}, normalize_nested(records, name, key)
    for table, rows in parts.items():
        link = key if table == name else f"{name}_{key}"
        touched = records.select(F.col(key).alias(link))
        staged |= replace_rows(dataset, table, [link], touched, rows)
    dataset.commit(staged)
    dataset.discard_scratch()
    return {table: dataset.table(table) for table in parts}


@dataclass
class FetchDecode:
    """The newest fetch's records, validated, for every endpoint at once."""

    checked: DataFrame  # one row per array element with id and reject reason
    bad_pages: DataFrame  # ok pages whose body is not a JSON array

    @classmethod
    def from_pages(cls, pages: DataFrame, cutoff: bool = True,
                   staging: Dataset | None = None) -> "FetchDecode":
        """Decode the pages' latest fetches (up to the cutoff by default).

        With ``staging``, the decoded pages and their checked records are
        written once to that dataset and read back: each body is parsed
        once, whatever the cutoff, the endpoints and the quarantine need.
        """
        decoded = decode_pages(latest_fetches(pages)) \
            .select("endpoint", "_load_id", "page", "status", "n", "elements")
        if staging is not None:
            decoded = staging.read_version(staging.stage(decoded, "_decoded_pages"))
        if cutoff:
            decoded = kept_pages(decoded)
        bad = decoded.where((F.col("status") == "ok") & F.col("elements").isNull()).select(
            "endpoint", "_load_id", F.col("page").alias("_page"),
            F.lit(None).cast("int").alias("_pos"), F.lit(None).cast("string").alias("id"),
            F.lit("bad_page").alias("reason"))
        checked = checked_records(decoded)
        if staging is not None:
            checked = staging.read_version(staging.stage(checked, "_decoded_records"))
        return cls(checked, bad)

    def incoming(self, endpoint: str) -> DataFrame:
        """Valid typed records of one endpoint, with lineage."""
        return typed_records(self.checked, endpoint)

    def quarantine(self, endpoint: str | None = None) -> DataFrame:
        """Rejected records (and unreadable ok pages), with reasons."""
        bad = self.checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
            .unionByName(self.bad_pages)
        return bad if endpoint is None else bad.where(F.col("endpoint") == endpoint)


def load_endpoint(landed: DataFrame, fetch: FetchDecode, endpoint: str) -> DataFrame:
    """The merged table of one endpoint: latest row per id over landed and incoming."""
    union = widen(landed, endpoint).unionByName(fetch.incoming(endpoint))
    return dedup_by_key(union, "id").select(*merged_columns(endpoint))


def refresh_sku_sales(dataset: Dataset, fetch: FetchDecode) -> DataFrame:
    """Merge fetched orders and lines into the dataset and update ``sku_sales`` from what changed.

    The dataset has ``orders``, ``items`` and their ``sku_counts``. All tables are switched together.
    """
    def keep(rows: DataFrame, name: str) -> DataFrame:
        return dataset.read_version(dataset.stage(rows, f"_{name}"))

    before, known, newer, staged = {}, {}, {}, {}
    for ep in ("orders", "items"):
        before[ep] = dataset.table(ep)
        incoming = keep(dedup_by_key(fetch.incoming(ep), "id"), f"incoming_{ep}")
        known[ep] = keep(before[ep].join(incoming.select("id"), "id", "left_semi"), f"known_{ep}")
        newer[ep] = keep(dedup_by_key(incoming.unionByName(known[ep]), "id").select(*merged_columns(ep)), f"newer_{ep}")
        staged |= dataset.stage_replaced(ep, ["id"], newer[ep].select("id"), newer[ep])
    removed, added = (changed_lines(t["items"], t["orders"], newer["items"].select("id"), newer["orders"].select("id"))
                      for t in touched_rows(before, known, newer, keep))
    version = dataset.stage(updated_counts(dataset.table("sku_counts"), removed, added), "sku_counts")
    staged |= {"sku_counts": version, "sku_sales": dataset.stage(counted_sales(dataset.read_version(version)), "sku_sales")}
    dataset.commit(staged)
    dataset.discard_scratch()
    return dataset.table("sku_sales")


def full_refresh(fetch: FetchDecode, endpoint: str) -> DataFrame:
    """The table rebuilt from the newest fetch alone, earlier state discarded."""
    return dedup_by_key(fetch.incoming(endpoint), "id").select(*merged_columns(endpoint))


def load_stats(tables: dict[str, DataFrame], duration_s: float | None = None) -> DataFrame:
    """Rows per table plus a ``total`` row; a rate column only with a duration.

    Tables are given in report order. Each count is one aggregate; the
    total is a roll-up over the per-table rows, not a second scan.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("records"))
             .select(F.lit(i).alias("_i"), F.lit(n).alias("table_name"), "records")
             for i, (n, df) in enumerate(tables.items())]
    counts = reduce(DataFrame.unionByName, parts)
    rolled = counts.rollup("_i", "table_name").agg(F.sum("records").alias("records")) \
        .where(F.col("table_name").isNotNull() | F.col("_i").isNull())
    out = rolled.select(F.coalesce(F.col("_i"), F.lit(len(tables))).alias("_i"),
                        F.coalesce(F.col("table_name"), F.lit("total")).alias("table_name"),
                        F.col("records").cast("long").alias("records"))
    if duration_s and duration_s > 0:
        out = out.withColumn("records_per_second", F.col("records") / F.lit(duration_s))
    return out.orderBy("_i").drop("_i")


def dataset_stats(dataset: Dataset, tables: Sequence[str],
                  duration_s: float | None = None) -> DataFrame:
    """The same report for tables of a dataset, from the rows counted when they were written."""
    counts = [(name, dataset.row_count(name)) for name in tables]
    counts.append(("total", sum(n for _, n in counts)))
    out = dataset.spark.createDataFrame(counts, "table_name string, records bigint").coalesce(1)
    if duration_s and duration_s > 0:
        out = out.withColumn("records_per_second", F.col("records") / F.lit(duration_s))
    return out


def readable_tables(loaders: dict[str, callable]) -> dict[str, DataFrame]:
    """Tables that can be opened; the others are skipped with a warning."""
    out = {}
    for name, load in loaders.items():
        try:
            df = load()
            df.schema  # resolves the files now
            out[name] = df
        except Exception as exc:  # an unreadable table must not stop the stats
            log.warning("skipping table %s: %s", name, exc)
    return out


def load_dataset(landed: dict[str, DataFrame] | None, pages: DataFrame, dataset: Dataset,
                 refresh: bool = False, from_current: bool = False) -> dict[str, DataFrame]:
    """Apply the newest fetch to all five tables and switch them together.

    Writes the merged tables (or, with ``refresh``, the tables rebuilt from
    the fetch alone) and the quarantine table, then commits them in one
    snapshot: a failure in any endpoint leaves every table as it was. With
    ``from_current``, an endpoint whose table already exists in the dataset
    merges into that table (one row per id) instead of the landing log; with
    neither table nor log, the fetch alone makes the table.
    """
    fetch = FetchDecode.from_pages(pages, staging=dataset)
    existing = dataset.current_versions() if from_current else {}
    tables = {}
    for ep in ENDPOINTS:
        if refresh or (ep not in existing and landed is None):
            tables[ep] = full_refresh(fetch, ep)
            continue
        target = dataset.table(ep) if ep in existing else landed[ep]
        tables[ep] = load_endpoint(target, fetch, ep)
    tables["quarantine"] = fetch.quarantine()
    written = dataset.write_all(tables)
    dataset.discard_scratch()
    return written


def merge_changes(landed: dict[str, DataFrame], fetch: FetchDecode) -> DataFrame:
    """Per endpoint: keys inserted, updated, unchanged and kept by the newest fetch.

    Only documented fields are compared (null equals null; timestamps as
    instants; text exactly).
    """
    parts = []
    for ep in ENDPOINTS:
        fields = [n for n, _ in RECORD_FIELDS[ep] if n != "id"]
        inc = dedup_by_key(fetch.incoming(ep), "id") \
            .select("id", F.struct(*fields).alias("_in"), F.lit(True).alias("_has_in"))
        cur = dedup_by_key(landed[ep], "id") \
            .select("id", F.struct(*fields).alias("_cur"), F.lit(True).alias("_has_cur"))
        j = inc.join(cur, "id", "full_outer")
        both = F.col("_has_in") & F.col("_has_cur")
        same = F.col("_in").eqNullSafe(F.col("_cur"))
        parts.append(j.agg(
            F.count_if(F.col("_has_in") & F.col("_has_cur").isNull()).alias("inserted"),
            F.count_if(both & ~same).alias("updated"),
            F.count_if(both & same).alias("unchanged"),
            F.count_if(F.col("_has_cur") & F.col("_has_in").isNull()).alias("kept"),
        ).select(F.lit(ep).alias("endpoint"), "inserted", "updated", "unchanged", "kept"))
    return reduce(DataFrame.unionByName, parts)


# Check SQL (DuckDB): distinct ids per landed table, then the total.
LOAD_STATS_SQL = """
WITH c AS (
  SELECT 0 AS i, 'orders' AS table_name, count(DISTINCT id) AS records FROM raw_orders
  UNION ALL SELECT 1, 'customers', count(DISTINCT id) FROM raw_customers
  UNION ALL SELECT 2, 'items', count(DISTINCT id) FROM raw_items
  UNION ALL SELECT 3, 'supplies', count(DISTINCT id) FROM raw_supplies
  UNION ALL SELECT 4, 'stores', count(DISTINCT id) FROM raw_stores)
SELECT table_name, records FROM c
UNION ALL SELECT 'total', CAST(sum(records) AS BIGINT) FROM c"""

# Check SQL (DuckDB): the newest landed load upserted into the earlier state.
MERGE_UPSERT_SQL = """
WITH l AS (SELECT max(_load_id) AS l FROM raw_orders),
target AS (SELECT r.* FROM raw_orders r, l WHERE r._load_id < l.l
           QUALIFY row_number() OVER (PARTITION BY id
                                      ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1),
incoming AS (SELECT r.* FROM raw_orders r, l WHERE r._load_id = l.l
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY _page DESC, _pos DESC) = 1)
SELECT * FROM incoming
UNION ALL SELECT * FROM target WHERE id NOT IN (SELECT id FROM incoming)"""


# Check SQL (DuckDB) for the loads: records of the latest fetch of each page
# up to the cutoff, validated per endpoint, merged with the landed rows.
_DUCK_RECORDS_CTE = """
recs AS (SELECT endpoint, _load_id, page AS _page,
                CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS _pos, unnest(l) AS rec
         FROM (SELECT a.*, CAST(json_extract(a.body, '$[*]') AS JSON[]) AS l
               FROM arr a JOIN cut c USING (endpoint, _load_id)
               WHERE a.n > 0 AND (a.page <= c.last_page OR NOT {cutoff}))),
objs AS (SELECT * FROM recs WHERE json_type(rec) = 'OBJECT'
                                AND json_type(rec, '$.id') = 'VARCHAR')"""

_DUCK_INCOMING = {
    "orders": ("rec ->> '$.id' AS id, rec ->> '$.customer_id' AS customer_id, "
               "rec ->> '$.store_id' AS store_id, " + duck_time("ordered_at")
               + " AS ordered_at, rec ->> '$.order_total' AS order_total, "
               "rec ->> '$.tax_paid' AS tax_paid",
               duck_time_ok("ordered_at") + " AND " + duck_money_ok("order_total")),
    "items": ("rec ->> '$.id' AS id, rec ->> '$.order_id' AS order_id, rec ->> '$.sku' AS sku",
              "true"),
    "customers": ("rec ->> '$.id' AS id, rec ->> '$.name' AS name", "true"),
    "supplies": ("rec ->> '$.id' AS id, rec ->> '$.name' AS name, rec ->> '$.sku' AS sku, "
                 "rec ->> '$.cost' AS cost, CAST(rec -> '$.perishable' AS BOOLEAN) AS perishable, "
                 "CASE WHEN json_type(rec, '$.tags') = 'ARRAY' "
                 "THEN json_extract_string(rec, '$.tags[*]') END AS tags",
                 duck_money_ok("cost")),
    "stores": ("rec ->> '$.id' AS id, rec ->> '$.name' AS name, " + duck_time("opened_at")
               + " AS opened_at, rec ->> '$.tax_rate' AS tax_rate, "
               "rec ->> '$.address.city' AS address__city, "
               "rec ->> '$.address.postcode' AS address__postcode",
               duck_time_ok("opened_at")),
}

_DUCK_LANDED_EXTRA = {
    "orders": "NULL::VARCHAR AS tax_paid",
    "items": None,
    "customers": None,
    "supplies": "NULL::VARCHAR[] AS tags",
    "stores": "NULL::VARCHAR AS address__city, NULL::VARCHAR AS address__postcode",
}


def _duck_load_sql(endpoint: str, refresh: bool = False, cutoff: bool = True) -> str:
    cols = merged_columns(endpoint)
    fields, valid = _DUCK_INCOMING[endpoint]
    landed_cols = [c for c in cols if c not in dict(EXTRA_COLUMNS.get(endpoint, []))]
    extra = _DUCK_LANDED_EXTRA[endpoint]
    landed = (f"SELECT {', '.join(landed_cols)}{', ' + extra if extra else ''} "
              f"FROM raw_{endpoint}")
    incoming = (f"SELECT {fields}, _load_id, _page, _pos FROM objs "
                f"WHERE endpoint = '{endpoint}' AND {valid}")
    body = incoming if refresh else f"{landed} UNION ALL BY NAME {incoming}"
    from tillroll.sources.pages import PAGE_WINDOWS_CTE
    records = _DUCK_RECORDS_CTE.replace("{cutoff}", "true" if cutoff else "false")
    return ("WITH " + PAGE_WINDOWS_CTE + "," + records + f""",
merged AS ({body})
SELECT {', '.join(cols)} FROM merged QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1""")


LOAD_ORDERS_SQL = _duck_load_sql("orders")
LOAD_ITEMS_SQL = _duck_load_sql("items")
LOAD_CUSTOMERS_SQL = _duck_load_sql("customers")
LOAD_SUPPLIES_SQL = _duck_load_sql("supplies")
LOAD_STORES_SQL = _duck_load_sql("stores")
FULL_REFRESH_ORDERS_SQL = _duck_load_sql("orders", refresh=True)

LOAD_DATASET_SQL = " UNION ALL ".join(
    [f"SELECT '{ep}' AS table_name, (SELECT count(*) FROM ({_duck_load_sql(ep)})) AS records"
     for ep in ENDPOINTS]
    + ["SELECT 'total', " + " + ".join(f"(SELECT count(*) FROM ({_duck_load_sql(ep)}))"
                                       for ep in ENDPOINTS)])


def _duck_merge_changes_sql() -> str:
    parts = []
    for ep in ENDPOINTS:
        fields = [n for n, _ in RECORD_FIELDS[ep] if n != "id"]
        same = " AND ".join(f"i.{f} IS NOT DISTINCT FROM c.{f}" for f in fields)
        incoming = _duck_load_sql(ep, refresh=True)
        parts.append(f"""
SELECT '{ep}' AS endpoint,
       count(*) FILTER (WHERE c.id IS NULL) AS inserted,
       count(*) FILTER (WHERE c.id IS NOT NULL AND NOT ({same})) AS updated,
       count(*) FILTER (WHERE c.id IS NOT NULL AND ({same})) AS unchanged,
       (SELECT count(DISTINCT id) FROM raw_{ep}) - count(*) FILTER (WHERE c.id IS NOT NULL)
         AS kept
FROM ({incoming}) i
LEFT JOIN (SELECT * FROM raw_{ep} QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1) c ON i.id = c.id""")
    return " UNION ALL ".join(parts)


# Check SQL (DuckDB): what the newest fetch does to each table.
MERGE_CHANGES_SQL = _duck_merge_changes_sql()

# Check SQL (DuckDB): the per-SKU aggregate over the merged orders and lines.
SKU_SALES_REFRESH_SQL = f"""
WITH o AS ({LOAD_ORDERS_SQL}), i AS ({LOAD_ITEMS_SQL}),
lines AS (SELECT i.sku, o.customer_id, o.store_id,
                 CAST(trim(replace(replace(o.order_total, '$', ''), ',', '')) AS DECIMAL(10,2))
                   AS amount
          FROM i JOIN o ON i.order_id = o.id)
SELECT sku, count(*) AS total_sales, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT store_id) AS stores_sold_in,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
FROM lines GROUP BY sku"""


# Check SQL (DuckDB) for the streamed loads: every page counts (no cutoff).
INCREMENTAL_LOAD_ORDERS_SQL = _duck_load_sql("orders", cutoff=False)
INCREMENTAL_LOAD_ITEMS_SQL = _duck_load_sql("items", cutoff=False)
STREAM_SKU_UNITS_SQL = (
    "SELECT sku, count(*) AS units FROM ("
    + _duck_load_sql("items", refresh=True, cutoff=False) + ") GROUP BY sku")
