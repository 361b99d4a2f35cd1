"""Remove every byte that lies in a long string occurring more than once.

Sorting all suffixes of a corpus would write many times its size to disk.
This job sorts a sample of them and induces the rest. Each window of
``length`` bytes chooses as its anchor the position with the smallest hash
of the next ``ANCHOR`` bytes, so equal windows choose equal anchors at equal
distances, and neighbouring windows mostly share one. A block is a run of
windows with the same anchor. Then

1. blocks whose anchor text occurs once are dropped: their windows are unique;
2. blocks that occur twice as a whole repeat in all their windows;
3. the windows of the remaining blocks, at the edges of repeated passages,
   are sorted by anchor on disk and compared within it.

Anchors with very many different blocks are split by the windows' own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import U64, RangeHash, flatten, slices
from tillroll.llm.scratch import Scratch

LENGTH = 200
ANCHOR = 72
BLOCKS_PER_PART = 2000

_POSITION = U64((1 << 32) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _blocks(length: int):
    """Each text's blocks: first window, number of windows, anchor and block hash."""
    anchor = min(ANCHOR, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flat, bounds = flatten(part.column("text"))
            count = len(flat) - length + 1
            if count <= 0:
                continue
            hashes = RangeHash(flat)
            anchors = hashes.windows(anchor)
            chosen = _sliding_min((anchors & ~_POSITION) | np.arange(len(anchors), dtype=U64),
                                  length - anchor + 1)[:count]
            room = np.maximum(np.diff(bounds) - length + 1, 0)
            texts = np.repeat(np.arange(len(room)), room)
            at = np.arange(len(texts)) - np.repeat(np.cumsum(room) - room - bounds[:-1], room)
            if not len(at):
                continue
            place = (chosen[at] & _POSITION).astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (place[1:] != place[:-1]) | (texts[1:] != texts[:-1])
            first = np.flatnonzero(new)
            sizes = np.diff(np.append(first, len(at)))
            starts, text = at[first], texts[first]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(starts - bounds[text]),
                 pa.array(sizes.astype(np.int32)), pa.array(anchors[place[first]].view(np.int64)),
                 pa.array(hashes.of(starts, starts + sizes + length - 1).view(np.int64))],
                names=["doc_id", "start", "windows", "anchor", "block"])
    return run


def _edge_windows(length: int):
    """Hashes of all windows of the blocks listed for each text, one row per block and part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flat, bounds = flatten(part.column("text"))
            hashes = RangeHash(flat)
            lists = part.column("edges")
            offsets = lists.offsets.to_numpy()
            edges = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
            column = {n: edges.field(n).to_numpy(zero_copy_only=False)
                      for n in ("start", "windows", "anchor", "parts")}
            text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            rows: dict[str, list] = {n: [] for n in ("anchor", "part", "doc_id", "at", "hashes")}
            base = column["start"] + bounds[text]
            for i in range(len(text)):
                at = np.arange(base[i], base[i] + column["windows"][i])
                found = hashes.of(at, at + length)
                at = (at - bounds[text[i]]).astype(np.int64)
                split = (found % U64(column["parts"][i])).astype(np.int64)
                for p in (np.unique(split) if column["parts"][i] > 1 else (0,)):
                    own = split == p
                    rows["anchor"].append(column["anchor"][i])
                    rows["part"].append(p)
                    rows["doc_id"].append(ids[text[i]])
                    rows["at"].append(at[own].tobytes())
                    rows["hashes"].append(found[own].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["anchor"], pa.int64()), pa.array(rows["part"], pa.int64()),
                 pa.array(rows["doc_id"], pa.int64()), pa.array(rows["at"], pa.binary()),
                 pa.array(rows["hashes"], pa.binary())], names=list(rows))
    return run


def _repeats_in(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of whole anchor groups: doc_id and position of every window that occurs twice."""
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), U64)
    at = np.frombuffer(b"".join(table.column("at").to_pylist()), np.int64)
    sizes = np.array([len(x) // 8 for x in table.column("at").to_pylist()], np.int64)
    anchors = np.repeat(table.column("anchor").to_numpy(), sizes)
    order = np.lexsort((hashes, anchors))
    same = (hashes[order][1:] == hashes[order][:-1]) & (anchors[order][1:] == anchors[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return np.repeat(table.column("doc_id").to_numpy(), sizes)[repeated], at[repeated]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows from rows sorted by anchor and part, one run of positions a row."""
    held: list[pa.RecordBatch] = []

    def found() -> Iterator[pa.RecordBatch]:
        docs, at = _repeats_in(pa.Table.from_batches(held))
        order = np.lexsort((at, docs))
        docs, at = docs[order], at[order]
        if len(at):
            first = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)])
            sizes = np.diff(np.append(first, len(at)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[first]), pa.array(at[first]), pa.array(sizes.astype(np.int32))],
                names=["doc_id", "start", "windows"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy() for n in ("anchor", "part")])
        breaks = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if held:
            last = held[-1].slice(held[-1].num_rows - 1)
            if (last.column("anchor")[0].as_py(), last.column("part")[0].as_py()) != tuple(keys[:, 0].tolist()):
                yield from found()
                held.clear()
        if len(breaks):
            held.append(batch.slice(0, int(breaks[-1])))
            yield from found()
            held.clear()
            batch = batch.slice(int(breaks[-1]))
        held.append(batch)
    if held:
        yield from found()


def _without(length: int):
    """Texts without their repeated windows, as counts and a digest, or as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flat, bounds = flatten(part.column("text"))
            sizes, spans, kept = [], [], []
            for i, runs in enumerate(part.column("runs").to_pylist()):
                text = flat[bounds[i]:bounds[i + 1]].tobytes()
                rest, end, removed = [], 0, []
                for run_ in sorted(runs or [], key=lambda r: r["start"]):
                    start, stop = run_["start"], run_["start"] + run_["windows"] + length - 1
                    if removed and start <= end:
                        end = max(end, stop)
                        removed[-1][1] = end
                        continue
                    rest.append(text[end:start])
                    removed.append([start, stop])
                    end = stop
                rest.append(text[end:])
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(rest))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that occurs twice.

    A string counts as repeated if it starts anywhere else in any text, its
    own included; overlaps count and all occurrences go. Texts are UTF-8
    bytes, null counts as empty, and matches never cross texts. ``docs``
    needs a ``doc_id`` (integer, unique) and ``text``; rows without doc_id
    are left out and other columns ignored. Returns ``doc_id, n_bytes,
    spans`` (removed byte ranges, in order) and ``kept`` (the other bytes).
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    blocks = docs.mapInArrow(_blocks(length),
                             "doc_id long, start long, windows int, anchor long, block long")
    # Written first, so that Spark can split a frequent anchor in the join.
    shared = scratch.keep(blocks.groupBy("anchor").agg(F.count("*").alias("n"))
                          .where("n > 1").select("anchor"))
    hits = scratch.keep(blocks.join(shared, "anchor"))
    kinds = scratch.keep(hits.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("lead")))
    variety = scratch.keep(kinds.groupBy("anchor").agg(F.count("*").alias("blocks")))
    marked = scratch.keep(
        hits.join(kinds, ["anchor", "block"]).join(variety, "anchor")
        .select("doc_id", "start", "windows", "anchor", (F.col("n") > 1).alias("whole"),
                ((F.col("blocks") > 1) & (F.struct("doc_id", "start") == F.col("lead"))).alias("edge"),
                F.ceil(F.col("blocks") / BLOCKS_PER_PART).cast("int").alias("parts")))
    scratch.drop(hits)
    edges = (marked.where("edge").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "windows", "anchor", "parts")).alias("edges")))
    compared = (docs.join(edges, "doc_id")
                .mapInArrow(_edge_windows(length),
                            "anchor long, part long, doc_id long, at binary, hashes binary")
                .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                .mapInArrow(_compare, "doc_id long, start long, windows int"))
    runs = (marked.where("whole").select("doc_id", "start", "windows").unionByName(compared)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    return docs.join(runs, "doc_id", "left").mapInArrow(
        _without(length),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document."""
    found = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
