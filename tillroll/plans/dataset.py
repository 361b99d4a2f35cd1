"""A named dataset of Parquet tables that later sessions can reopen.

Layout under ``<root>/<name>/``:

- ``<table>/v-<time>-<token>/``: one directory per written version of a
  table. A version is written once into a fresh directory and never
  modified, so readers of an older version are never disturbed.
- ``_snapshots/<commit time>-<token>/``: one small Parquet file per commit
  holding the complete mapping after it: ``table_name, version, batch_id,
  rows`` for every table, the rows counted while the version was written. Folder names start with the commit time in microseconds
  since the epoch (zero-padded, independent of any session time zone), so
  the current state is the last complete folder by name: a listing and one
  small read, however many commits came before.

A commit that switches several tables writes one snapshot, so a
multi-table load switches every table at once or none. Spark's job commit
makes each version directory and each snapshot appear whole (a folder
without its success marker is ignored). One writer per dataset is assumed.

A small change need not rewrite a table: :meth:`Dataset.stage_replaced`
writes only the rows of the keys that changed, as a table of changes beside it
(``orders@id`` for ``orders`` keyed by ``id``), and :meth:`Dataset.table` lays
them over the rest. Once they reach a share of the table, both are written as
one again.

A version that one program writes and replaces again, or never commits, is deleted
when that program ends, so that none of its readers loses it. Versions of earlier programs
are kept; removing them is left to the dataset's owner. Scratch versions a job
stages for itself (names starting with ``_``) are removed by the same job
once it no longer needs them.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CATALOG = "_snapshots"
NO_LIMIT = 0
# Changes are merged into their table once they hold more than one in so many of its rows.
MERGE_SHARE = 8
_CATALOG_SCHEMA = "table_name string, version string, batch_id bigint, rows bigint"
_REPLACED = "_replaced"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session (or the folder the
    context checkpoints into). A cluster names a folder every executor can
    reach; tests set their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        context_dir = spark.sparkContext.getCheckpointDir()
        root = context_dir.rsplit("/", 1)[0] if context_dir else None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set: name a shared folder for "
                         "checkpoints and written tables")
    return root.rstrip("/")


def _overlay(rows: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with those of changed keys replaced."""
    return rows.join(changes.select(*keys).distinct(), keys, "left_anti").select(*rows.columns) \
        .unionByName(changes.where(~F.col(_REPLACED)).drop(_REPLACED))


class Dataset:
    """A named set of versioned Parquet tables under a root folder."""

    # Full paths of the versions this program has written.
    _written: set[str] = set()

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.path = f"{self.root}/{name}"
        self._scratch: set[str] = set()
        self._known: dict[str, tuple[str, int | None]] | None = None
        self._rows: dict[str, int | None] = {}

    @classmethod
    def open(cls, spark: SparkSession, name: str, root: str | None = None) -> "Dataset":
        """Reopen a dataset by name under ``root`` (default: the shared folder)."""
        return cls(spark, root or shared_root(spark), name)

    # --- writing ---------------------------------------------------------

    def _new_version(self, table: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def stage(self, df: DataFrame, table: str,
              max_records_per_file: int = NO_LIMIT) -> str:
        """Write ``df`` as a new, not yet current, version of ``table``."""
        version = self._new_version(table)
        if table.startswith("_"):
            self._scratch.add(version)
        counted = Observation()
        df.observe(counted, F.count(F.lit(1)).alias("rows")) \
            .write.option("maxRecordsPerFile", max_records_per_file).option("compression", "zstd") \
            .parquet(f"{self.path}/{version}")
        self._rows[version] = counted.get["rows"]
        Dataset._written.add(f"{self.path}/{version}")
        # Unless it is committed, nothing reads it once this program has ended.
        fs, path = self._fs(f"{self.path}/{version}")
        fs.deleteOnExit(path)
        return version

    def stage_replaced(self, table: str, keys: list[str], touched: DataFrame,
                       rows: DataFrame) -> dict[str, str]:
        """Stage a change of a current table: ``rows`` replace all rows of the ``touched`` keys.

        ``touched`` holds distinct keys without nulls; one that has no row in
        ``rows`` goes from the table. Returns the versions to commit. Only the
        changes are written, unless they have grown to a share of the table.
        """
        name = f"{table}@{','.join(keys)}"
        current = self.current_versions()
        base = self.read_version(current[table][0])
        marks = touched.select(*keys, *[F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in base.schema.fields if f.name not in keys],
                               F.lit(True).alias(_REPLACED))
        changes = rows.select(*base.columns, F.lit(False).alias(_REPLACED)).unionByName(marks)
        if name in current:
            earlier = self.read_version(current[name][0])
            changes = earlier.join(touched.select(*keys), keys, "left_anti").unionByName(changes)
        version = self.stage(changes, name)
        total = self._rows.get(current[table][0])
        if total is None or self._rows[version] * MERGE_SHARE <= total:
            return {name: version}
        self._scratch.add(version)
        return {table: self.stage(_overlay(base, self.read_version(version), keys), table)}

    def is_share(self, table: str, changed: int) -> bool:
        """Whether so many changed rows are reason enough to write a current table anew."""
        total = self._rows.get(self.current_versions()[table][0])
        return total is not None and changed * MERGE_SHARE > total

    def commit(self, versions: dict[str, str], batch_id: int | None = None,
               retired: tuple[str, ...] = ()) -> None:
        """Make staged versions current and ``retired`` tables absent, all in one snapshot."""
        before = self._read_snapshot()
        # A table written as a whole leaves no changes to lay over it.
        current = {t: v for t, v in before.items()
                   if t not in retired and t.partition("@")[0] not in {*versions, *retired}}
        current.update({t: (v, batch_id) for t, v in versions.items()})
        rows = [(t, v, b, self._rows.get(v)) for t, (v, b) in sorted(current.items())]
        folder = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, _CATALOG_SCHEMA).coalesce(1) \
            .write.parquet(f"{self.path}/{CATALOG}/{folder}")
        self._known = current
        kept = {v for v, _ in current.values()}
        for version in {v for v, _ in before.values()} | kept:
            if f"{self.path}/{version}" in Dataset._written:
                fs, path = self._fs(f"{self.path}/{version}")
                fs.cancelDeleteOnExit(path) if version in kept else fs.deleteOnExit(path)

    def write(self, df: DataFrame, table: str,
              max_records_per_file: int = NO_LIMIT,
              batch_id: int | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``table`` and read it back."""
        version = self.stage(df, table, max_records_per_file)
        self.commit({table: version}, batch_id)
        return self.read_version(version)

    def write_all(self, tables: dict[str, DataFrame],
                  max_records_per_file: int = NO_LIMIT) -> dict[str, DataFrame]:
        """Write several tables and switch them together.

        If any write fails, no catalog row is added and every table keeps
        its previous version.
        """
        staged = {t: self.stage(df, t, max_records_per_file) for t, df in tables.items()}
        self.commit(staged)
        return {t: self.read_version(v) for t, v in staged.items()}

    def discard_scratch(self) -> None:
        """Remove the scratch versions this object staged and never committed.

        Only folders created by this object in this run are removed.
        """
        committed = {v for v, _ in self._read_snapshot().values()}
        for version in sorted(self._scratch - committed):
            self._remove(f"{self.path}/{version}")
        self._scratch &= committed

    def _remove(self, path: str) -> None:
        fs, hadoop_path = self._fs(path)
        fs.delete(hadoop_path, True)

    # --- reading ---------------------------------------------------------

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{version}")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hadoop_path.getFileSystem(conf), hadoop_path

    def _latest_snapshot(self) -> str | None:
        """The last complete snapshot folder, by name (commit time first)."""
        fs, snapshots = self._fs(f"{self.path}/{CATALOG}")
        if not fs.exists(snapshots):
            return None
        names = sorted((st.getPath().getName() for st in fs.listStatus(snapshots)
                        if st.isDirectory()), reverse=True)
        for name in names:
            marker = self._fs(f"{self.path}/{CATALOG}/{name}/_SUCCESS")
            if marker[0].exists(marker[1]):
                return name
        return None

    def _read_snapshot(self) -> dict[str, tuple[str, int | None]]:
        latest = self._latest_snapshot()
        if latest is None:
            return {}
        rows = self.spark.read.schema(_CATALOG_SCHEMA) \
            .parquet(f"{self.path}/{CATALOG}/{latest}").collect()
        self._rows.update({r["version"]: r["rows"] for r in rows if r["rows"] is not None})
        return {r["table_name"]: (r["version"], r["batch_id"]) for r in rows}

    def refresh(self) -> None:
        """Forget the cached mapping, to see commits made by other writers."""
        self._known = None

    def current_versions(self) -> dict[str, tuple[str, int | None]]:
        """Table name to (current version, batch id); one small row per table.

        Read once per object and kept up to date by its own commits; call
        :meth:`refresh` to see other writers' commits.
        """
        if self._known is None:
            self._known = self._read_snapshot()
        return dict(self._known)

    def tables(self) -> list[str]:
        return sorted(t for t in self.current_versions() if "@" not in t)

    def table(self, name: str) -> DataFrame:
        """The current version of a table."""
        versions = self.current_versions()
        if name not in versions:
            raise KeyError(f"dataset {self.name!r} has no table {name!r}")
        rows = self.read_version(versions[name][0])
        for other, (version, _) in versions.items():
            if other.startswith(f"{name}@"):
                rows = _overlay(rows, self.read_version(version), other.partition("@")[2].split(","))
        return rows

    def row_count(self, name: str) -> int:
        """The rows of a current table, as counted when it was written.

        A table that has changes beside it is counted now.
        """
        version = self.current_versions()[name][0]
        changed = any(t.startswith(f"{name}@") for t in self.current_versions())
        known = None if changed else self._rows.get(version)
        return self.table(name).count() if known is None else known

    def last_batch(self, name: str) -> int | None:
        """The batch id recorded with a table's current version, if any."""
        return self.current_versions().get(name, (None, None))[1]

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register the current tables as temporary views under their names."""
        chosen = names or self.tables()
        for n in chosen:
            self.table(n).createOrReplaceTempView(n)
        return chosen
