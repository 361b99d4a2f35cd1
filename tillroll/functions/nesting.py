"""Making nested records relational, driven by the schema.

Struct fields become ``parent__child`` columns of their table (nested
structs flatten recursively). Each array field becomes a child table
``<name>__<field>`` with the record's key, the element's 0-based position
``_pos`` and the element (flattened the same way when it is a struct).
Arrays inside elements become tables of their own in turn, at any depth: they
keep the positions above theirs, so every row names its parent row
(``_pos``, ``_pos_2``, ...). Everything is a ``select`` or a ``posexplode``: one pass, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SEP = "__"


def normalize_nested(df: DataFrame, name: str, key: str = "id") -> dict[str, DataFrame]:
    """Split a nested table into a flat parent and one table per array, at every depth.

    Arrays nested inside structs become children too, named by their full
    path. Empty or null arrays give no child rows.
    """
    tables: dict[str, DataFrame] = {}

    def split(rows: DataFrame, table: str, links: list[Column], fields: list, depth: int) -> None:
        flat: list[Column] = []
        arrays: list[tuple[str, Column, ArrayType]] = []

        def walk(col: Column, dtype, column: str, path: str) -> None:
            if isinstance(dtype, StructType):
                for f in dtype.fields:
                    walk(col.getField(f.name), f.dataType, f"{column}{SEP}{f.name}",
                         f"{path}{SEP}{f.name}" if path else f.name)
            elif isinstance(dtype, ArrayType):
                arrays.append((path or "value", col, dtype))
            else:
                flat.append(col.alias(column))

        for field in fields:
            walk(*field)
        tables[table] = rows.select(*links, *flat)
        above = [F.col(key).alias(f"{name}_{key}")] if depth == 0 else links
        place = "_pos" if depth == 0 else f"_pos_{depth + 1}"
        for path, col, dtype in arrays:
            elements = rows.select(*above, F.posexplode(col).alias(place, "_value"))
            below = [F.col(c) for c in elements.columns[:-2]] + [F.col(place).cast("int").alias(place)]
            split(elements, f"{table}{SEP}{path}", below,
                  [(F.col("_value"), dtype.elementType, "value", "")], depth + 1)

    own = [F.col(key)]
    split(df, name, own, [(F.col(f.name), f.dataType, f.name, f.name)
                          for f in df.schema.fields if f.name != key], 0)
    return tables
