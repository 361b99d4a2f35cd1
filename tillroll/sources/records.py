"""Records of fetched pages: validation, typing, schema checks and nesting.

Every element of a JSON-array page body is a candidate record with lineage
``(_load_id, _page, _pos)``. A record must be a JSON object with a text
``id``; orders and stores must carry ISO-8601 times and orders and supplies
money text where those fields are set. Rejected records keep their reason
so a load can write them to a quarantine table instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.lineage import latest_per_key
from tillroll.functions.money import is_valid_money
from tillroll.functions.times import is_iso_datetime, parse_iso_datetime
from tillroll.sources.fields import kinds_type, value_kind
from tillroll.sources.landed import RECORD_FIELDS, TAGS_TYPE
from tillroll.sources.pages import (
    decode_pages,
    exploded_records,
    is_object,
    latest_fetches,
    text_field,
)

QUARANTINE_COLUMNS = ["endpoint", "_load_id", "_page", "_pos", "id", "reason"]


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_text(v: Column, name: str) -> Column:
    """A field as text: strings as they are, other scalars as their JSON text."""
    f = _field(v, name)
    return F.when(F.is_variant_null(f), F.lit(None).cast(StringType())) \
        .otherwise(F.try_variant_get(f, "$", "string"))


def reject_reason(endpoint: Column, v: Column) -> Column:
    """The first failed check of a record, or null for a valid record."""
    id_ok = F.coalesce(_kind(_field(v, "id")) == "STRING", F.lit(False))
    time_val = F.when(endpoint == "orders", _field(v, "ordered_at")) \
        .when(endpoint == "stores", _field(v, "opened_at"))
    time_bad = time_val.isNotNull() & ~F.is_variant_null(time_val) & ~(
        (_kind(time_val) == "STRING")
        & is_iso_datetime(F.try_variant_get(time_val, "$", "string")))
    money_val = F.when(endpoint == "orders", _field(v, "order_total")) \
        .when(endpoint == "supplies", _field(v, "cost"))
    money_text = F.try_variant_get(money_val, "$", "string")
    money_bad = money_val.isNotNull() & ~F.is_variant_null(money_val) & ~(
        (_kind(money_val) == "STRING") & F.coalesce(is_valid_money(money_text), F.lit(False)))
    return (F.when(~is_object(v), "not_object")
            .when(~id_ok, "missing_id")
            .when(F.coalesce(time_bad, F.lit(False)), "bad_timestamp")
            .when(F.coalesce(money_bad, F.lit(False)), "bad_money"))


def checked_records(decoded: DataFrame) -> DataFrame:
    """Exploded records with ``id`` (text or null) and ``reason`` (null if valid)."""
    recs = exploded_records(decoded)
    return recs.select("endpoint", "_load_id", "_page", F.col("_pos").cast("int").alias("_pos"),
                       "value", text_field(F.col("value"), "id").alias("id"),
                       reject_reason(F.col("endpoint"), F.col("value")).alias("reason"))


def quarantine_records(pages: DataFrame) -> DataFrame:
    """Every fetched page or record a load must reject, with the reason."""
    d = decode_pages(latest_fetches(pages))
    # A page whose body is no array gives one row without position.
    recs = d.select("endpoint", "_load_id", F.col("page").alias("_page"), "status",
                    F.col("elements").isNull().alias("no_array"),
                    F.posexplode_outer("elements").alias("_pos", "value"))
    reason = F.when(F.col("_pos").isNotNull(), reject_reason(F.col("endpoint"), F.col("value"))) \
        .when(F.col("no_array") & (F.col("status") == "ok"), "bad_page")
    return recs.select("endpoint", "_load_id", "_page", F.col("_pos").cast("int").alias("_pos"),
                       text_field(F.col("value"), "id").alias("id"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def typed_records(checked: DataFrame, endpoint: str) -> DataFrame:
    """Valid records of one endpoint as typed rows with lineage.

    Orders gain ``tax_paid``, supplies ``tags`` and stores the flattened
    ``address__city`` and ``address__postcode``; all are null where absent.
    """
    v = F.col("value")
    r = checked.where((F.col("endpoint") == endpoint) & F.col("reason").isNull())
    cols: list[Column] = []
    for name, dtype in RECORD_FIELDS[endpoint]:
        if name == "id":
            cols.append(F.col("id"))
        elif name in ("ordered_at", "opened_at"):
            cols.append(parse_iso_datetime(F.try_variant_get(_field(v, name), "$", "string"))
                        .alias(name))
        elif name == "perishable":
            cols.append(F.try_variant_get(_field(v, name), "$", "boolean").alias(name))
        else:
            cols.append(as_text(v, name).alias(name))
    if endpoint == "orders":
        cols.append(as_text(v, "tax_paid").alias("tax_paid"))
    if endpoint == "supplies":
        tags = F.try_variant_get(_field(v, "tags"), "$", "array<variant>")
        cols.append(F.transform(tags, lambda t: F.when(
            ~F.is_variant_null(t), F.try_variant_get(t, "$", "string"))).cast(TAGS_TYPE)
            .alias("tags"))
    if endpoint == "stores":
        cols.append(as_text(v, "address.city").alias("address__city"))
        cols.append(as_text(v, "address.postcode").alias("address__postcode"))
    return r.select(*cols, "_load_id", "_page", "_pos")


def object_records(pages: DataFrame) -> DataFrame:
    """JSON-object records of the latest fetches, every array element counted."""
    recs = exploded_records(decode_pages(latest_fetches(pages)))
    return recs.where(is_object(F.col("value")))


def _fields(objects: DataFrame) -> DataFrame:
    """One row per (record, top-level field) with the field's value."""
    m = F.try_variant_get(F.col("value"), "$", "map<string,variant>")
    return objects.select("endpoint", "_load_id", "_page", "_pos",
                          F.explode(m).alias("field", "fvalue"))


def schema_drift(pages: DataFrame) -> DataFrame:
    """Record fields the documented endpoint schemas do not have."""
    documented = pages.sparkSession.createDataFrame(
        [(ep, name) for ep, fields in RECORD_FIELDS.items() for name, _ in fields],
        "endpoint string, field string")
    f = _fields(object_records(pages))
    # The documented list is a fixed constant of a few rows.
    return f.join(F.broadcast(documented), ["endpoint", "field"], "left_anti") \
        .groupBy("endpoint", "field").agg(F.count(F.lit(1)).alias("records"))


def infer_types(pages: DataFrame) -> DataFrame:
    """Column types of each endpoint's records, derived from every value.

    ``boolean``, ``bigint`` or ``double`` when all non-null values are of
    that kind (integers and other numbers mixing to ``double``),
    ``timestamp`` when all are full ISO-8601 date-time strings, ``struct``
    or ``array`` for objects and arrays, otherwise ``string``. A field is
    nullable when some record lacks the field or holds null.
    """
    objects = object_records(pages)
    # An extra entry without name counts the records in the same pass.
    members = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value"))),
        F.map_entries(F.try_variant_get("value", "$", "map<string,variant>")))
    kind = value_kind(F.col("m.value"))
    per_field = objects.select("endpoint", F.explode(members).alias("m")) \
        .select("endpoint", F.col("m.key").alias("field"), kind.alias("kind")) \
        .groupBy("endpoint", "field").agg(
            F.bit_or("kind").alias("kinds"), F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("kind") != 0).alias("values"))
    records = F.max(F.when(F.col("field").isNull(), F.col("entries"))).over(Window.partitionBy("endpoint"))
    return per_field.withColumn("records", records).where(F.col("field").isNotNull()).select(
        "endpoint", "field", kinds_type(F.col("kinds")).alias("type"),
        (F.col("values") < F.col("records")).alias("nullable"))


def normalize_nested(pages: DataFrame) -> DataFrame:
    """Array-valued fields of the latest record per id as child rows.

    Records are reduced per ``(endpoint, id)`` to the greatest lineage
    first, so superseded records leave no child rows. Each array element
    becomes ``(endpoint, parent_id, field, _pos, value)``; string elements
    keep their text, others their JSON text. Object-valued fields become
    ``parent__child`` columns of the parent instead (see the store loads).
    """
    recs = checked_records(decode_pages(latest_fetches(pages))) \
        .where(is_object(F.col("value")) & F.col("id").isNotNull()) \
        .select("endpoint", "id", "_load_id", "_page", "_pos", F.to_json("value").alias("j"))
    latest = latest_per_key(recs, ["endpoint", "id"])
    v = F.parse_json("j")
    fields = latest.select("endpoint", F.col("id").alias("parent_id"),
                           F.explode(F.try_variant_get(v, "$", "map<string,variant>"))
                           .alias("field", "fvalue"))
    arrays = fields.select("endpoint", "parent_id", "field",
                           F.try_variant_get(F.col("fvalue"), "$", "array<variant>")
                           .alias("arr")).where(F.col("arr").isNotNull())
    children = arrays.select("endpoint", "parent_id", "field",
                             F.posexplode("arr").alias("_pos", "e"))
    value = F.when(F.schema_of_variant("e") == "STRING",
                   F.try_variant_get("e", "$", "string")).otherwise(F.to_json("e"))
    return children.select("endpoint", "parent_id", "field",
                           F.col("_pos").cast("int").alias("_pos"), value.alias("value"))


# DuckDB predicates for the check SQL of the loads and the quarantine.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_MONEY_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def duck_time_ok(field: str) -> str:
    return (f"(json_type(rec, '$.{field}') IS NULL OR json_type(rec, '$.{field}') = 'NULL' "
            f"OR (json_type(rec, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match(rec ->> '$.{field}', '{_ISO}') "
            f"AND try_cast(replace(rec ->> '$.{field}', ' ', 'T') AS TIMESTAMPTZ) IS NOT NULL))")


def duck_money_ok(field: str) -> str:
    digits = f"trim(replace(replace(rec ->> '$.{field}', '$', ''), ',', ''))"
    return (f"(json_type(rec, '$.{field}') IS NULL OR json_type(rec, '$.{field}') = 'NULL' "
            f"OR (json_type(rec, '$.{field}') = 'VARCHAR' "
            f"AND regexp_full_match({digits}, '{_MONEY_TEXT}') "
            f"AND try_cast({digits} AS DECIMAL(10,2)) IS NOT NULL))")


def duck_time(field: str) -> str:
    return f"CAST(replace(rec ->> '$.{field}', ' ', 'T') AS TIMESTAMPTZ)"


def _duck_sql():
    from tillroll.sources.pages import PAGE_WINDOWS_CTE
    elements = """
recs AS (SELECT endpoint, _load_id, page AS _page,
                CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS _pos, unnest(l) AS rec
         FROM (SELECT *, CAST(json_extract(body, '$[*]') AS JSON[]) AS l FROM arr WHERE n > 0))"""
    reason = (
        "CASE WHEN json_type(rec) <> 'OBJECT' THEN 'not_object' "
        "WHEN COALESCE(json_type(rec, '$.id'), '') <> 'VARCHAR' THEN 'missing_id' "
        f"WHEN (endpoint = 'orders' AND NOT {duck_time_ok('ordered_at')}) "
        f"  OR (endpoint = 'stores' AND NOT {duck_time_ok('opened_at')}) THEN 'bad_timestamp' "
        f"WHEN (endpoint = 'orders' AND NOT {duck_money_ok('order_total')}) "
        f"  OR (endpoint = 'supplies' AND NOT {duck_money_ok('cost')}) THEN 'bad_money' END")
    quarantine = "WITH " + PAGE_WINDOWS_CTE + "," + elements + f""",
checked AS (SELECT endpoint, _load_id, _page, _pos,
                   CASE WHEN json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') = 'VARCHAR'
                        THEN rec ->> '$.id' END AS id,
                   {reason} AS reason FROM recs)
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT endpoint, _load_id, page, NULL, NULL, 'bad_page' FROM arr
WHERE status = 'ok' AND n IS NULL"""
    documented = " UNION ALL ".join(
        f"SELECT '{ep}' AS endpoint, '{name}' AS field"
        for ep, fields in RECORD_FIELDS.items() for name, _ in fields)
    drift = "WITH " + PAGE_WINDOWS_CTE + "," + elements + f""",
doc AS ({documented}),
keys AS (SELECT endpoint, unnest(json_keys(rec)) AS field FROM recs
         WHERE json_type(rec) = 'OBJECT')
SELECT endpoint, field, count(*) AS records FROM keys
WHERE NOT EXISTS (SELECT 1 FROM doc WHERE doc.endpoint = keys.endpoint
                                      AND doc.field = keys.field)
GROUP BY endpoint, field"""
    types = "WITH " + PAGE_WINDOWS_CTE + "," + elements + f""",
objs AS (SELECT endpoint, rec FROM recs WHERE json_type(rec) = 'OBJECT'),
totals AS (SELECT endpoint, count(*) AS n FROM objs GROUP BY endpoint),
vals AS (SELECT endpoint, field,
                json_type(rec, '$."' || field || '"') AS k,
                rec ->> ('$."' || field || '"') AS txt
         FROM (SELECT endpoint, rec, unnest(json_keys(rec)) AS field FROM objs)),
f AS (SELECT endpoint, field,
             count(*) FILTER (WHERE k <> 'NULL') AS nonnull,
             bool_and(k IN ('BOOLEAN', 'NULL')) AS b,
             bool_and(k IN ('BIGINT', 'UBIGINT', 'NULL')) AS i,
             bool_and(k IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) AS d,
             bool_and(k = 'NULL' OR (k = 'VARCHAR' AND regexp_full_match(txt, '{_ISO}')
                      AND try_cast(replace(txt, ' ', 'T') AS TIMESTAMPTZ) IS NOT NULL)) AS t,
             bool_and(k IN ('OBJECT', 'NULL')) AS o,
             bool_and(k IN ('ARRAY', 'NULL')) AS a
      FROM vals GROUP BY endpoint, field)
SELECT f.endpoint, f.field,
       CASE WHEN nonnull = 0 THEN 'string' WHEN b THEN 'boolean' WHEN i THEN 'bigint'
            WHEN d THEN 'double' WHEN t THEN 'timestamp' WHEN o THEN 'struct'
            WHEN a THEN 'array' ELSE 'string' END AS type,
       nonnull < totals.n AS nullable
FROM f JOIN totals USING (endpoint)"""
    return quarantine, drift, types


# Check SQL (DuckDB) for the quarantine, undocumented fields and inferred types.
QUARANTINE_RECORDS_SQL, SCHEMA_DRIFT_SQL, INFER_TYPES_SQL = _duck_sql()
