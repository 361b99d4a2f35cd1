"""Types of undeclared JSON fields, summarised in a form that merges.

Every value has one kind, a bit of its own. A field's kinds, joined by "or"
over any number of records, tell its type. So the summary of new records can be
joined with the one kept from earlier ones, and no record is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import is_iso_datetime, parse_iso_datetime

NULL, BOOLEAN, INTEGER, NUMBER, TIME, TEXT, OBJECT, ARRAY = 0, 1, 2, 4, 8, 16, 32, 64
# The path step that stands for an array's elements.
ELEMENT = "[]"


def value_kind(v: Column) -> Column:
    """The kind of a VARIANT value; text holding a full ISO-8601 date-time is a time."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), NULL)
            .when(s == "BOOLEAN", BOOLEAN)
            .when(s.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), INTEGER)
            .when(s.startswith("DECIMAL") | s.isin("FLOAT", "DOUBLE"), NUMBER)
            .when(s.startswith("OBJECT"), OBJECT)
            .when(s.startswith("ARRAY"), ARRAY)
            .when(is_iso_datetime(F.try_variant_get(v, "$", "string")), TIME)
            .otherwise(TEXT))


def kinds_type(kinds: Column) -> Column:
    """The type that holds all values of the given kinds; mixed kinds are text."""
    return (F.when(kinds == BOOLEAN, "boolean")
            .when(kinds == INTEGER, "bigint")
            .when(kinds.isin(NUMBER, INTEGER | NUMBER), "double")
            .when(kinds == TIME, "timestamp")
            .when(kinds == OBJECT, "struct")
            .when(kinds == ARRAY, "array")
            .otherwise("string"))


def _members(v: Column) -> Column:
    """An object's fields and an array's elements as ``(step, value)``."""
    fields = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    elements = F.transform(F.try_variant_get(v, "$", "array<variant>"),
                           lambda e: F.struct(F.lit(ELEMENT).alias("key"), e.alias("value")))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), fields).otherwise(elements)


def field_kinds(records: DataFrame, depth: int = 1) -> DataFrame:
    """Kinds of every field at one depth of the ``value`` objects: ``path, kinds``.

    Depth 1 are the fields themselves, depth 2 the fields and elements of those, and so on.
    """
    level = records.select(F.array().cast("array<string>").alias("path"), "value")
    for _ in range(depth):
        level = level.select("path", F.explode(_members(F.col("value"))).alias("m")).select(
            F.array_append("path", F.col("m.key")).alias("path"), F.col("m.value").alias("value"))
    return level.groupBy("path").agg(F.bit_or(value_kind(F.col("value"))).alias("kinds"))


def at_path(v: Column, path: list[str]) -> Column:
    """The value at a path of field names."""
    for name in path:
        if name and "'" not in name:
            v = F.try_variant_get(v, f"$['{name}']", "variant")
        else:
            v = F.try_variant_get(v, "$", "map<string,variant>")[name]
    return v


def typed_value(v: Column, dtype: str) -> Column:
    """A VARIANT value as the given type; text holds other values as JSON."""
    if dtype in ("boolean", "bigint", "double"):
        return F.try_variant_get(v, "$", dtype)
    text = F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))
    return parse_iso_datetime(text) if dtype == "timestamp" else text
