"""API page tables: decoding, auditing and the end-of-data rule.

A page table has one row per page fetch: ``endpoint, page, status, body,
error, _load_id, fetched_at``. A page may be fetched several times (a
failed page is retried later); only its latest fetch counts, and identical
rows are one fetch landed twice.

Bodies are parsed once into Spark's semi-structured VARIANT type, so
arrays, objects and scalars are told apart exactly and elements can be
inspected without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.lineage import latest_per_key
from tillroll.functions.money import WHITE_SPACE

PAGE_KEY = ["endpoint", "_load_id", "page"]
WINDOW_PAGES = 20
PATIENCE = 3


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per ``(endpoint, _load_id, page)``: its latest fetch."""
    cols = ["endpoint", "_load_id", "page", "fetched_at", "status", "body", "error"]
    return latest_per_key(pages.select(*cols), PAGE_KEY, order_by=["fetched_at"])


def _blank(body: Column) -> Column:
    return body.isNull() | (F.btrim(body, F.lit(WHITE_SPACE)) == "")


# A JSON string, with its quotes.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def _elements_one_by_one(body: Column) -> Column:
    """A JSON array's elements, each parsed alone; one that can't be is kept as plain text.

    Spark returns string elements without their quotes, so ``"5"`` and ``5`` look
    alike. A copy of the body whose strings all begin with a letter tells them apart.
    """
    texts = F.from_json(body, "array<string>")
    marked = F.from_json(F.regexp_replace(body, _JSON_STRING, '"s$1"'), "array<string>")
    return F.zip_with(texts, marked, lambda text, mark: (
        F.when(text.isNull(), F.parse_json(F.lit("null")))
        .when(mark.startswith("s"), text.cast("variant"))
        .otherwise(F.coalesce(F.try_parse_json(text), text.cast("variant")))))


def decode_pages(latest: DataFrame) -> DataFrame:
    """Classify each fetch and parse its body.

    Adds ``elements`` (the body as ``array<variant>``, null unless the body
    is a JSON array), ``n`` (its length) and ``kind``: ``failed`` when the
    status is failed or the body is neither blank, ``null`` nor a JSON array,
    ``empty`` for a blank body, ``null`` or an empty array, else ``ok``. An element
    that repeats a key is kept as plain text, so it costs no other record.
    """
    whole = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    # One repeated key makes the parser refuse the whole body.
    singly = _elements_one_by_one(F.col("body"))
    d = latest.withColumn("elements", F.coalesce(whole, singly)).withColumn("n", F.size("elements"))
    d = d.withColumn("n", F.when(F.col("elements").isNotNull(), F.col("n")))
    nothing = _blank(F.col("body")) | (F.btrim("body", F.lit(WHITE_SPACE)) == "null")
    kind = (F.when((F.col("status") == "failed") | (~nothing & F.col("elements").isNull()), "failed")
            .when(nothing | (F.col("n") == 0), "empty")
            .otherwise("ok"))
    return d.withColumn("kind", kind)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def text_field(v: Column, name: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    f = _field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def exploded_records(decoded: DataFrame) -> DataFrame:
    """One row per element of each JSON-array body, with lineage.

    Columns: ``endpoint, _load_id, _page, _pos, value`` (the element as
    VARIANT). Elements repeated on two pages give two rows.
    """
    return decoded.where(F.col("elements").isNotNull()).select(
        "endpoint", "_load_id", F.col("page").alias("_page"),
        F.posexplode("elements").alias("_pos", "value"))


def page_records(pages: DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """Fetched page bodies turned into one row per record, with lineage.

    Only each page's latest fetch counts; any JSON array body yields its
    elements, whatever the status. ``id`` is the element's id when it is a
    JSON string, ``record`` the element as JSON text. With a ``schema``,
    the record's fields are added as typed columns (missing or mistyped
    fields are null).
    """
    recs = exploded_records(decode_pages(latest_fetches(pages)))
    out = recs.select("endpoint", "_load_id", "_page", F.col("_pos").cast("int").alias("_pos"),
                      text_field(F.col("value"), "id").alias("id"),
                      F.to_json("value").alias("record"))
    if schema is None:
        return out
    typed = F.from_json("record", schema, {"mode": "PERMISSIVE"}).alias("_typed")
    return out.select("*", typed).select(
        *out.columns, *[F.col(f"_typed.{f}").alias(f"record__{f}")
                        for f in _field_names(schema)])


def _field_names(schema: StructType | str) -> list[str]:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return [f.name for f in schema.fields]


def page_audit(pages: DataFrame) -> DataFrame:
    """Pages ok, empty and failed, and records fetched, per endpoint and run."""
    d = decode_pages(latest_fetches(pages))
    return d.groupBy("endpoint", "_load_id").agg(
        F.count_if(F.col("kind") == "ok").alias("pages_ok"),
        F.count_if(F.col("kind") == "empty").alias("pages_empty"),
        F.count_if(F.col("kind") == "failed").alias("pages_failed"),
        F.coalesce(F.sum(F.when(F.col("kind") == "ok", F.col("n"))),
                   F.lit(0)).cast("long").alias("records"),
    )


# Windows are summarised in stretches of so many.
_STRETCH = 1000


def page_windows(decoded: DataFrame, window: int = WINDOW_PAGES) -> DataFrame:
    """Pages present and records per window of ``window`` pages, counted from page 1."""
    w = F.floor((F.col("page") - 1) / window).cast("long")
    return decoded.groupBy("endpoint", "_load_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("records"))


def _first_stop(seen: Column, spans: Column, patience: int) -> Column:
    """The last data window and the first window that ends a scan, over ordered spans.

    A span has its ``first`` and ``last`` data window and the ``stop`` inside
    it, if a gap there is long enough; ``seen`` is the last data window before.
    """
    start = F.struct(seen.cast("long").alias("last"), F.lit(None).cast("long").alias("stop"))
    return F.aggregate(spans, start, lambda so_far, span: F.struct(
        span["last"].alias("last"),
        F.coalesce(so_far["stop"],
                   F.when(span["first"] > so_far["last"] + patience, so_far["last"] + patience),
                   span["stop"]).alias("stop")))


def cutoff_windows(windows: DataFrame, window: int = WINDOW_PAGES,
                   patience: int = PATIENCE) -> DataFrame:
    """The last page scanned per ``(endpoint, _load_id)`` under the end-of-data rule.

    Scanning windows in order, one without records adds one to a counter and
    one with records resets it; the scan ends after the window that brings
    the counter to ``patience``, or after the window holding the highest page.

    Windows are summarised twice by the gaps between those with data: first
    in stretches of a thousand, then the stretches of a run. So no task orders
    all windows of a long run.
    """
    run = ["endpoint", "_load_id"]
    data = F.sort_array(F.collect_set(F.when(F.col("records") > 0, F.col("w"))))
    single = F.transform(data, lambda w: F.struct(w.alias("first"), w.alias("last"),
                                                  F.lit(None).cast("long").alias("stop")))
    stretches = windows.groupBy(*run, F.floor(F.col("w") / _STRETCH).alias("stretch")).agg(
        F.max("w").alias("high"), single.alias("data"))
    first = F.col("data")[0]["first"]
    gaps = _first_stop(first, F.col("data"), patience)
    span = F.when(F.size("data") > 0, F.struct(first.alias("first"), gaps["last"].alias("last"),
                                               gaps["stop"].alias("stop")))
    runs = stretches.select(*run, "high", span.alias("span")).groupBy(*run).agg(
        F.max("high").alias("high"), F.sort_array(F.collect_list("span")).alias("spans"))
    # A run starts as if the window before page 1 had data.
    end = _first_stop(F.lit(-1), F.col("spans"), patience)
    end_w = F.least("high", F.coalesce(end["stop"], end["last"] + patience))
    return runs.select(*run, ((end_w + 1) * window).cast("int").alias("last_page"))


def cutoff_pages(decoded: DataFrame, window: int = WINDOW_PAGES,
                 patience: int = PATIENCE) -> DataFrame:
    """The last page scanned per ``(endpoint, _load_id)``; see :func:`cutoff_windows`."""
    return cutoff_windows(page_windows(decoded, window), window, patience)


def page_cutoff(pages: DataFrame, window: int = WINDOW_PAGES, patience: int = PATIENCE,
                start_page: int = 1, keep: Callable[[DataFrame], DataFrame] | None = None
                ) -> DataFrame:
    """What the end-of-data rule keeps and drops per endpoint and run.

    Windows are counted from ``start_page`` (pages before it are ignored).
    ``keep``, if given, writes a table and returns it read back: the small table
    of windows then serves both the rule and the counts, and each page
    body is parsed once.
    """
    if start_page != 1:
        pages = pages.where(F.col("page") >= start_page) \
            .withColumn("page", F.col("page") - (start_page - 1))
    windows = page_windows(decode_pages(latest_fetches(pages)), window)
    if keep is not None:
        windows = keep(windows)
    # One row per endpoint and run.
    cut = F.broadcast(cutoff_windows(windows, window, patience))
    # The rule always stops at the end of a window.
    kept = (F.col("w") + 1) * window <= F.col("last_page")

    def total(of: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(of))), F.lit(0)).cast("long")
    return windows.join(cut, ["endpoint", "_load_id"]).groupBy("endpoint", "_load_id", "last_page").agg(
        total("pages", kept).alias("pages_kept"), total("records", kept).alias("records_kept"),
        total("records", ~kept).alias("records_dropped"),
    ).select("endpoint", "_load_id",
             (F.col("last_page") + (start_page - 1)).cast("int").alias("last_page"),
             "pages_kept", "records_kept", "records_dropped")


def kept_pages(decoded: DataFrame, window: int = WINDOW_PAGES,
               patience: int = PATIENCE) -> DataFrame:
    """Decoded fetches up to each run's cutoff page."""
    # One row per endpoint and run, so the bodies need no shuffle.
    cut = F.broadcast(cutoff_pages(decoded, window, patience))
    return decoded.join(cut, ["endpoint", "_load_id"]) \
        .where(F.col("page") <= F.col("last_page")).drop("last_page")


def lost_pages(pages: DataFrame) -> DataFrame:
    """Pages whose latest fetch failed or returned unreadable text."""
    fetches = pages.groupBy(*PAGE_KEY).agg(F.countDistinct("fetched_at").alias("fetches"))
    d = decode_pages(latest_fetches(pages))
    unreadable = ~_blank(F.col("body")) & F.col("elements").isNull()
    reason = F.when(F.col("status") == "failed", "failed").when(unreadable, "unreadable")
    lost = d.select(*PAGE_KEY, "error", reason.alias("reason")).where(F.col("reason").isNotNull())
    return lost.join(fetches, PAGE_KEY).select(
        "endpoint", "_load_id", "page", "fetches",
        F.when(F.col("reason") == "failed", F.col("error")).alias("last_error"), "reason")


def page_overlap(records: DataFrame) -> DataFrame:
    """Record ids served more than once within one fetch run."""
    r = records.where(F.col("id").isNotNull())
    return r.groupBy("endpoint", "_load_id", "id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("_page").alias("pages"),
        F.min("_page").alias("first_page"),
        F.max("_page").alias("last_page"),
    ).where(F.col("occurrences") > 1)


_LATEST_PAGES_SQL = """
latest AS (SELECT * FROM api_pages QUALIFY row_number() OVER (
    PARTITION BY endpoint, _load_id, page ORDER BY fetched_at DESC) = 1),
kinds AS (SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
         THEN json_array_length(body) END AS n
    FROM latest)"""

# Check SQL (DuckDB) for the page audit.
PAGE_AUDIT_SQL = "WITH " + _LATEST_PAGES_SQL + """
SELECT endpoint, _load_id,
  count(*) FILTER (WHERE status <> 'failed' AND n > 0) AS pages_ok,
  count(*) FILTER (WHERE status <> 'failed' AND (body IS NULL OR trim(body) IN ('', 'null') OR n = 0))
    AS pages_empty,
  count(*) FILTER (WHERE status = 'failed' OR (body IS NOT NULL AND trim(body) NOT IN ('', 'null')
                                               AND n IS NULL)) AS pages_failed,
  CAST(COALESCE(sum(n) FILTER (WHERE status <> 'failed' AND n > 0), 0) AS BIGINT) AS records
FROM kinds GROUP BY endpoint, _load_id"""

# Check SQL (DuckDB) for pages whose data never arrived.
LOST_PAGES_SQL = "WITH " + _LATEST_PAGES_SQL + """,
f AS (SELECT endpoint, _load_id, page, count(DISTINCT fetched_at) AS fetches
      FROM api_pages GROUP BY ALL)
SELECT k.endpoint, k._load_id, k.page, f.fetches,
       CASE WHEN k.status = 'failed' THEN k.error END AS last_error,
       CASE WHEN k.status = 'failed' THEN 'failed' ELSE 'unreadable' END AS reason
FROM kinds k JOIN f USING (endpoint, _load_id, page)
WHERE k.status = 'failed' OR (k.body IS NOT NULL AND trim(k.body) <> '' AND k.n IS NULL)"""

# Check SQL (DuckDB): ids served more than once within one fetch.
PAGE_OVERLAP_SQL = "WITH " + _LATEST_PAGES_SQL + """,
e AS (SELECT endpoint, _load_id, page, unnest(CAST(json(body) AS JSON[])) AS r
      FROM kinds WHERE n > 0),
ids AS (SELECT endpoint, _load_id, page,
               CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN r ->> '$.id' END AS id FROM e)
SELECT endpoint, _load_id, id, count(*) AS occurrences, count(DISTINCT page) AS pages,
       min(page) AS first_page, max(page) AS last_page
FROM ids WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

# Check SQL (DuckDB): the end-of-data rule as a sliding count over every
# window from the first to the highest present.
PAGE_WINDOWS_CTE = """
latest AS (SELECT * FROM api_pages QUALIFY row_number() OVER (
    PARTITION BY endpoint, _load_id, page ORDER BY fetched_at DESC) = 1),
arr AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                            AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
        FROM latest),
wins AS (SELECT endpoint, _load_id, (page - 1) // 20 AS w, bool_or(COALESCE(n, 0) > 0) AS has
         FROM arr GROUP BY ALL),
bounds AS (SELECT endpoint, _load_id, max(w) AS max_w FROM wins GROUP BY ALL),
grid AS (SELECT b.endpoint, b._load_id, g.w
         FROM bounds b, LATERAL (SELECT unnest(range(0, b.max_w + 1)) AS w) g),
gw AS (SELECT grid.*, COALESCE(wins.has, false) AS has
       FROM grid LEFT JOIN wins USING (endpoint, _load_id, w)),
runs AS (SELECT *,
           sum(CASE WHEN has THEN 0 ELSE 1 END) OVER (PARTITION BY endpoint, _load_id ORDER BY w
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS empties,
           count(*) OVER (PARTITION BY endpoint, _load_id ORDER BY w
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS span
         FROM gw),
stops AS (SELECT endpoint, _load_id, min(w) AS stop_w FROM runs
          WHERE empties = 3 AND span = 3 GROUP BY ALL),
cut AS (SELECT b.endpoint, b._load_id,
               CAST((least(b.max_w, COALESCE(s.stop_w, b.max_w)) + 1) * 20 AS INTEGER) AS last_page
        FROM bounds b LEFT JOIN stops s USING (endpoint, _load_id))"""

PAGE_CUTOFF_SQL = "WITH " + PAGE_WINDOWS_CTE + """
SELECT a.endpoint, a._load_id, c.last_page,
       count(*) FILTER (WHERE a.page <= c.last_page) AS pages_kept,
       CAST(COALESCE(sum(a.n) FILTER (WHERE a.page <= c.last_page), 0) AS BIGINT) AS records_kept,
       CAST(COALESCE(sum(a.n) FILTER (WHERE a.page > c.last_page), 0) AS BIGINT)
         AS records_dropped
FROM arr a JOIN cut c USING (endpoint, _load_id) GROUP BY a.endpoint, a._load_id, c.last_page"""
