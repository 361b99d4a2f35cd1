"""Landed shop tables.

A loader appends every record the shop API returns to a landing table with
its lineage, so each ``raw_<name>`` table is an append log: a key appears
once per landing. :class:`Landed` reads those logs with explicit schemas
and derives the current tables (latest landed record per id).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions.lineage import dedup_by_key

_LINEAGE_FIELDS = [
    StructField("_load_id", LongType()),
    StructField("_page", IntegerType()),
    StructField("_pos", IntegerType()),
]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields] + _LINEAGE_FIELDS)


# Documented record fields per endpoint, in the API's order, with their
# landed types. Money and tax rates stay text.
RECORD_FIELDS: dict[str, list[tuple[str, object]]] = {
    "orders": [("id", StringType()), ("customer_id", StringType()),
               ("store_id", StringType()), ("ordered_at", TimestampType()),
               ("order_total", StringType())],
    "items": [("id", StringType()), ("order_id", StringType()), ("sku", StringType())],
    "customers": [("id", StringType()), ("name", StringType())],
    "supplies": [("id", StringType()), ("name", StringType()), ("sku", StringType()),
                 ("cost", StringType()), ("perishable", BooleanType())],
    "stores": [("id", StringType()), ("name", StringType()),
               ("opened_at", TimestampType()), ("tax_rate", StringType())],
}

ENDPOINTS = ("orders", "customers", "items", "supplies", "stores")

LANDED_SCHEMAS: dict[str, StructType] = {
    name: _schema(*fields) for name, fields in RECORD_FIELDS.items()
}
# Refund records are handed over by the refund desk; no endpoint serves them.
LANDED_SCHEMAS["refunds"] = _schema(
    ("id", StringType()), ("original_order_id", StringType()), ("refunded_at", TimestampType()),
    ("refund_total", StringType()), ("reason", StringType()),
    ("item_ids", ArrayType(StringType())))

PAGES_SCHEMA = StructType([
    StructField("endpoint", StringType()),
    StructField("page", IntegerType()),
    StructField("status", StringType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("_load_id", LongType()),
    StructField("fetched_at", TimestampType()),
])

TAGS_TYPE = ArrayType(StringType())


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """The landing log of one endpoint (``raw_<endpoint>``), schema enforced."""
    return spark.read.schema(LANDED_SCHEMAS[endpoint]).parquet(
        table_path(data_dir, f"raw_{endpoint}"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page table of the newest API fetch (``api_pages``)."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "api_pages"))


@dataclass
class Landed:
    """The landing logs under one folder, and their current state."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, endpoint: str) -> DataFrame:
        if endpoint not in self._cache:
            self._cache[endpoint] = read_landed(self.spark, self.data_dir, endpoint)
        return self._cache[endpoint]

    def current(self, endpoint: str) -> DataFrame:
        """One row per id, the landed row with the greatest lineage."""
        return dedup_by_key(self.raw(endpoint), "id")

    def pages(self) -> DataFrame:
        return read_pages(self.spark, self.data_dir)

    # Shorthands for the current tables.
    def orders(self) -> DataFrame:
        return self.current("orders")

    def items(self) -> DataFrame:
        return self.current("items")

    def customers(self) -> DataFrame:
        return self.current("customers")

    def supplies(self) -> DataFrame:
        return self.current("supplies")

    def stores(self) -> DataFrame:
        return self.current("stores")

    def refunds(self) -> DataFrame:
        return self.current("refunds")


def _current_sql(endpoint: str) -> str:
    return (f"SELECT * FROM raw_{endpoint} QUALIFY row_number() OVER (PARTITION BY id "
            f"ORDER BY _load_id DESC, _page DESC, _pos DESC) = 1")


# Check SQL (DuckDB) for the current tables.
DEDUP_ORDERS_SQL = _current_sql("orders")
DEDUP_ITEMS_SQL = _current_sql("items")
DEDUP_CUSTOMERS_SQL = _current_sql("customers")
