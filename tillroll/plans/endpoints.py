"""Loading endpoints whose fields nobody has declared.

An endpoint is one settings entry: a name, a path and a key. Its columns and
their types come from the records themselves (see ``tillroll.sources.fields``).
Objects are flattened to ``parent__child`` columns, lists stay lists.

Each endpoint has three tables in the dataset: ``_records_<name>`` with the
latest record per key as it was sent, ``_kinds_<name>`` with the kinds of value
each field has ever had, and the typed table ``<name>``. A run changes only the
rows of the keys it brings. When a field changes its type, as by one value that
is no number, the typed table is built anew from the records, so that it
always equals one load of everything.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lineage import LINEAGE, latest_per_key
from tillroll.plans.dataset import Dataset
from tillroll.plans.loading import replace_rows
from tillroll.sources import fields
from tillroll.sources.pages import decode_pages, exploded_records, is_object, latest_fetches
from tillroll.sources.scan import paged_scan_all

_KEY = "_key"


@dataclass(frozen=True)
class Endpoint:
    """A paginated endpoint: its name, its path (default: ``/name``), the key field and a page cap."""

    name: str
    path: str | None = None
    key: str = "id"
    page_cap: int | None = None


def scan_endpoint(dataset: Dataset, endpoint: Endpoint, base_url: str, **scan) -> DataFrame:
    """Fetch the endpoint's pages; ``scan`` takes the settings of ``paged_scan_all``."""
    landing = Dataset(dataset.spark, dataset.root, f"{dataset.name}_pages")
    return paged_scan_all(dataset.spark, base_url, {endpoint.name: endpoint.page_cap}, landing,
                          paths={endpoint.name: endpoint.path or f"/{endpoint.name}"}, **scan)


def _columns(kinds: dict[tuple[str, ...], int]) -> list[tuple[str, tuple[str, ...], str]]:
    """The typed table's columns: name, path in the record and type."""
    def simple(kind: int) -> str:
        known = {fields.BOOLEAN: "boolean", fields.INTEGER: "bigint", fields.NUMBER: "double",
                 fields.INTEGER | fields.NUMBER: "double", fields.TIME: "timestamp"}
        return known.get(kind, "string")

    found, seen = [], Counter(LINEAGE)
    for path, kind in sorted(kinds.items()):
        inside = [kinds[path[:n]] for n in range(1, len(path))]
        if fields.ELEMENT in path or kind == fields.OBJECT or any(k != fields.OBJECT for k in inside):
            continue
        dtype = simple(kind)
        if kind == fields.ARRAY:
            dtype = f"array<{simple(kinds.get((*path, fields.ELEMENT), fields.NULL))}>"
        name = "__".join(path)
        seen[name.lower()] += 1
        # Spark's column names ignore case.
        found.append((name if seen[name.lower()] == 1 else f"{name}__{seen[name.lower()]}", path, dtype))
    return found


def _typed(records: DataFrame, columns: list[tuple[str, tuple[str, ...], str]]) -> DataFrame:
    def column(name: str, path: tuple[str, ...], dtype: str) -> Column:
        value = fields.at_path(F.col("value"), list(path))
        if not dtype.startswith("array"):
            return fields.typed_value(value, dtype).alias(name)
        items = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(items, lambda v: fields.typed_value(v, dtype[len("array<"):-1])).alias(name)
    return records.select(_KEY, *[column(*c) for c in columns], *LINEAGE)


def _new_kinds(records: DataFrame) -> dict[tuple[str, ...], int]:
    """Kinds per field path in these records: one entry per field name."""
    found: dict[tuple[str, ...], int] = {}
    depth, nested = 1, True
    while nested:
        level = {tuple(r["path"]): r["kinds"] for r in fields.field_kinds(records, depth).collect()}
        found |= level
        nested = any(kinds & (fields.OBJECT | fields.ARRAY) for path, kinds in level.items()
                     if fields.ELEMENT not in path)
        depth += 1
    return found


def merge_records(dataset: Dataset, endpoint: Endpoint, pages: DataFrame) -> DataFrame:
    """Merge the records on fetched pages into the endpoint's typed table; the table.

    Of a key's records the latest by lineage counts and replaces the whole
    row. A new field becomes a column, null on other rows. Elements that are no
    object or have no key go to ``quarantine_<name>``. Merging the same pages
    again changes nothing.
    """
    name = endpoint.name
    decoded = exploded_records(decode_pages(latest_fetches(pages)))
    key = fields.typed_value(fields.at_path(F.col("value"), [endpoint.key]), "string")
    decoded = dataset.read_version(dataset.stage(
        decoded.withColumn(_KEY, F.when(is_object(F.col("value")), key)), f"_decoded_{name}"))
    good = decoded.where(F.col(_KEY).isNotNull()).select(_KEY, "value", *LINEAGE)
    rejected = decoded.where(F.col(_KEY).isNull()).select(
        "endpoint", *LINEAGE, F.when(is_object(F.col("value")), "missing_key").otherwise("not_object").alias("reason"))

    known_kinds = {} if f"_kinds_{name}" not in dataset.tables() else {
        tuple(r["path"]): r["kinds"] for r in dataset.table(f"_kinds_{name}").collect()}
    kinds = dict(known_kinds)
    for path, kind in _new_kinds(good).items():
        kinds[path] = kinds.get(path, fields.NULL) | kind
    before, columns = _columns(known_kinds), _columns(kinds)
    # Earlier rows stand as they are if their columns do and only fields never seen are new.
    stable = set(before) <= set(columns) and not any(
        path in known_kinds for _, path, _ in set(columns) - set(before))
    state = f"_records_{name}"
    latest = latest_per_key(good, _KEY)
    if state in dataset.tables():
        known = dataset.table(state).join(good.select(_KEY).distinct(), _KEY, "left_semi")
        latest = latest_per_key(latest.unionByName(known), _KEY)
    latest = dataset.read_version(dataset.stage(latest, f"_latest_{name}"))
    touched = latest.select(_KEY)

    staged = replace_rows(dataset, state, [_KEY], touched, latest)
    typed = _typed(latest, columns)
    if stable:
        staged |= replace_rows(dataset, name, [_KEY], touched, typed)
    else:
        others = dataset.table(state).join(touched, _KEY, "left_anti")
        staged[name] = dataset.stage(_typed(others.unionByName(latest), columns), name)
    summary = dataset.spark.createDataFrame([(list(p), k) for p, k in kinds.items()], "path array<string>, kinds int")
    staged[f"_kinds_{name}"] = dataset.stage(summary, f"_kinds_{name}")
    staged[f"quarantine_{name}"] = dataset.stage(rejected, f"quarantine_{name}")
    dataset.commit(staged)
    dataset.discard_scratch()
    return dataset.table(name).drop(_KEY)


def load_endpoint(dataset: Dataset, endpoint: Endpoint, base_url: str, **scan) -> DataFrame:
    """Scan an endpoint and merge what it serves into its typed table."""
    return merge_records(dataset, endpoint, scan_endpoint(dataset, endpoint, base_url, **scan))
