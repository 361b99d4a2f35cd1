"""Training shards with equal row counts that keep linked documents together.

Balanced label propagation: every document starts in a shard given by its
id. In each round the members of a link group (documents with equal text) that
is spread over shards ask to gather in one, the likelier the more of them are
there and the more room it has. Shards accept whole groups up to their quota,
large ones first; refused groups ask again, until none is left that fits.
Rounds work on counts per group and shard, so a round moves no texts. Groups
too large for one shard are split into parts first, and give way where a whole
group would not fit otherwise. A last step moves single documents, and rows of
split groups only if those don't suffice, until counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch

SHARDS = 8
MAX_ROUNDS = 24
WAVES = 256
ROWS_PER_BUCKET = 20_000


def _case(values: dict[int, object], key: str, otherwise: object = 0) -> Column:
    """A column that maps the few shard numbers to constants."""
    out = F.lit(otherwise)
    for k, v in values.items():
        out = F.when(F.col(key) == k, F.lit(v)).otherwise(out)
    return out


def _ranked(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... within each shard, ordered by ``class``.

    Rows are numbered within many buckets of a shard, each small enough for
    one task, and every bucket starts where the one before it ends.
    """
    buckets = max(1, total // (SHARDS * ROWS_PER_BUCKET) + 1)
    rows = rows.withColumn("bucket", F.col("class") * buckets
                           + F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(buckets)))
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("n").over(earlier)
    starts = sizes.select("shard", "bucket", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "row_id"))
    return (rows.withColumn("place", place).join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("bucket", "place", "start"))


def _propagated(groups: DataFrame, scratch: Scratch, quota: int, shards: int) -> DataFrame:
    """Label propagation over ``(part, cut, home, shard, n)``: rows of a group part by start shard.

    Adds ``whole``: whether the part is in one shard. The driver sees sums for
    each shard, and for ``WAVES`` waves of movers of each order of magnitude.
    """
    give_way = False
    for turn in range(MAX_ROUNDS):
        at = [F.sum(F.when(F.col("shard") == s, F.col("n")).otherwise(0)) for s in range(shards)]
        held = scratch.keep(groups.groupBy("part", "cut").agg(F.sum("n").alias("size"), F.array(*at).alias("at")))
        whole = F.array_max("at") == F.col("size")
        here = F.when(whole, F.array_position("at", F.col("size")) - 1)
        sums = held.groupBy("cut", here.alias("shard")).agg(F.sum("size").alias("n")).collect()
        room = [quota - sum(r["n"] for r in sums if r["shard"] == s and not (give_way and r["cut"]))
                for s in range(shards)]

        def pull(s: int) -> Column:
            draw = (F.pmod(F.xxhash64("part", F.lit(turn), F.lit(s)), F.lit(1 << 20)) + 1) / float((1 << 20) + 1)
            wait = -F.log(draw) / (max(1, room[s]) * (F.col("at")[s] + 0.1))
            return F.when(F.col("size") <= room[s], F.struct(wait.alias("wait"), F.lit(s).alias("to")))

        wave = (F.pmod(F.xxhash64("part", F.lit(turn)), F.lit(WAVES))
                - F.floor(F.log2("size")) * WAVES).cast("long")
        asking = (held.where(~whole & ~(F.lit(give_way) & F.col("cut")))
                  .select("part", "size", F.array_min(F.array(*map(pull, range(shards))))["to"].alias("to"),
                          wave.alias("wave")).where("to is not null"))
        last: dict[int, int] = {}
        closed = set()
        waves = asking.groupBy("to", "wave").agg(F.sum("size").alias("n")).collect()
        for to, number, n in sorted(map(tuple, waves)):
            if n > room[to]:
                closed.add(to)
            if to not in closed:
                room[to] -= n
                last[to] = number
        if not waves:
            if give_way or not any(r["shard"] is None and not r["cut"] for r in sums):
                break
            give_way = True
            continue
        accepted = asking.where(F.col("wave") <= _case(last, "to", -(1 << 40))).select("part", "to")
        groups = scratch.keep(groups.join(accepted, "part", "left")
                              .withColumn("shard", F.coalesce("to", "shard")).drop("to"))
    one = groups.groupBy("part").agg((F.min("shard") == F.max("shard")).alias("whole"))
    return groups.join(one, "part")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts every document into one of ``shards`` shards of equal row counts.

    Documents with equal text are linked and share a shard where the counts
    allow it: a group is split only if no shard has room for all of it. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Returns ``doc_id, size`` (UTF-8 bytes plus one), ``text_crc32,
    shard`` and ``slot``, gapless from 0 within the shard. Null texts count
    as empty ones; repeated rows each get a slot; an empty table gives no
    rows.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch.keep(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.monotonically_increasing_id().alias("row_id")))
    total = rows.count()
    quota = total / shards
    # Written first, so that Spark can split a large group in the join.
    groups = scratch.keep(rows.groupBy("text_key", "size", "text_crc32").agg(F.count("*").alias("members"))
                          .where("members > 1"))
    parts = F.ceil(F.col("members") / F.lit(max(1.0, quota / 2))).cast("long")
    linked = rows.join(groups.withColumn("parts", parts), ["text_key", "size", "text_crc32"], "left")
    home = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).cast("int")
    part = F.when(F.col("parts").isNotNull(), F.xxhash64(
        "text_key", "size", "text_crc32", F.pmod(F.xxhash64("row_id"), F.col("parts"))))
    placed = scratch.keep(linked.select("doc_id", "size", "text_crc32", "row_id", home.alias("home"),
                                        part.alias("part"), "parts"))
    counts = (placed.where("part is not null").groupBy("part", (F.col("parts") > 1).alias("cut"), "home")
              .agg(F.count("*").alias("n")).withColumn("shard", F.col("home")))
    moved = _propagated(scratch.keep(counts), scratch, total // shards, shards)
    settled = (placed.join(moved.select("part", "home", "shard", "cut", "whole"), ["part", "home"], "left")
               .withColumn("shard", F.coalesce("shard", "home"))
               .withColumn("class", F.when(F.col("part").isNull(), 2).when(F.expr("cut or not whole"), 1).otherwise(0))
               .select("doc_id", "size", "text_crc32", "row_id", "shard", "class"))
    ranked = scratch.keep(_ranked(settled, total))
    return _levelled(ranked, total, shards)


def _levelled(ranked: DataFrame, total: int, shards: int) -> DataFrame:
    """Moves the rows beyond each shard's exact quota into the others' free slots."""
    held = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    exact = {s: total // shards + (s < total % shards) for s in range(shards)}
    over, free, seen = {}, [], 0
    for s in range(shards):
        over[s] = seen - exact[s]
        seen += max(0, held.get(s, 0) - exact[s])
    start = 0
    for s in range(shards):
        if (room := exact[s] - held.get(s, 0)) > 0:
            free.append((start, start + room, s, held.get(s, 0)))
            start += room
    place = F.col("slot") + _case(over, "shard")
    beyond = F.col("slot") >= _case(exact, "shard")
    shard, slot = F.col("shard"), F.col("slot")
    for low, high, s, taken in free:
        here = beyond & (place >= low) & (place < high)
        shard, slot = F.when(here, s).otherwise(shard), F.when(here, place - low + taken).otherwise(slot)
    return ranked.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                         slot.cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards over the whole ``documents`` table, row counts at most one apart."""
    found = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
