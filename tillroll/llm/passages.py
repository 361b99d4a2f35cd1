"""Passages that repeat across documents, by MinHash banding of paragraphs.

A repeated passage may stand in the middle of a longer line, so paragraphs
are cut where the text itself says so: at line breaks and at words whose hash
is the smallest among their neighbours. Copies of a passage are then cut at
the same words wherever they stand.

Paragraphs are sets of five-word shingles. Each has a few bands of two minwise
shingles, as many as it takes for similar paragraphs to agree in one almost
surely, and paragraphs with a band in common meet. They are first compared with one
leader of their bucket; those still apart are compared with all others there, also
in a crowded one. Exact Jaccard similarity decides, and connected components form
the passages' groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.near_dedup import SetJoin, signature
from tillroll.llm.rolling import U64, RangeHash, flatten, mix, slices
from tillroll.llm.scratch import Scratch
from tillroll.llm.shingles import WORDS, joined, shingle_sets, word_bounds

NEIGHBOURS = 6
MIN_WORDS = 15
THRESHOLD = 80
RECALL = 0.99


def _cuts(flat: np.ndarray, bounds: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The first word of every paragraph."""
    lines = np.cumsum(flat == 10)[starts]
    texts = np.searchsorted(bounds, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (lines[1:] != lines[:-1]) | (texts[1:] != texts[:-1])
    width = 2 * NEIGHBOURS + 1
    if len(words) >= width:
        windows = np.lib.stride_tricks.sliding_window_view(words, width)
        middle = np.arange(NEIGHBOURS, len(words) - NEIGHBOURS)
        inside = texts[middle - NEIGHBOURS] == texts[middle + NEIGHBOURS]
        new[middle[inside & (windows.min(axis=1) == words[middle])]] = True
    return np.flatnonzero(new)


def _cut_up(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Text bounds, word starts and ends, each paragraph's first and last word, and all shingles."""
    flat, bounds = flatten(part.column("text"))
    starts, ends = word_bounds(flat, bounds)
    if len(starts) < WORDS:
        return bounds, starts, ends, starts[:0], starts[:0], np.zeros(0, U64)
    words = RangeHash(flat, lower=True).of(starts, ends)
    first = _cuts(flat, bounds, starts, words)
    last = np.append(first[1:], len(starts))
    long = last - first >= WORDS
    return bounds, starts, ends, first[long], last[long], joined(words, WORDS)


def _names(first: np.ndarray, last: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """One hash for each paragraph; copies have the same."""
    edges = np.stack([first, last - WORDS + 1], axis=1).ravel()
    return np.add.reduceat(np.append(mix(runs), U64(0)), edges)[::2].view(np.int64)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        bounds, starts, ends, first, last, runs = _cut_up(part)
        if not len(first):
            continue
        text = np.searchsorted(bounds, starts[first], "right") - 1
        columns = {
            "doc_id": part.column("doc_id").take(pa.array(text)),
            "start": pa.array(starts[first] - bounds[text]), "end": pa.array(ends[last - 1] - bounds[text]),
            "place": pa.array((first - np.searchsorted(starts, bounds[text])).astype(np.int32)),
            "words": pa.array((last - first).astype(np.int32)),
            "paragraph": pa.array(_names(first, last, runs))}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def bands(threshold: int, recall: float = RECALL) -> int:
    """How many bands two sets of this similarity (in percent) need to agree in one with the given chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (threshold / 100) ** 2))


def _banded(count: int):
    """The bands of every paragraph."""
    seeds = np.random.default_rng(31).integers(1, 1 << 63, 2 * count, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, _, _, first, last, runs = _cut_up(part)
            if not len(first):
                continue
            edges = np.stack([first, last - WORDS + 1], axis=1).ravel()
            low = [np.minimum.reduceat(np.append(mix(runs ^ seed), U64(0)), edges)[::2] for seed in seeds]
            nodes = [mix(one + mix(two) + U64(i)) for i, (one, two) in enumerate(zip(low[::2], low[1::2]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(nodes).view(np.int64)), pa.array(np.tile(_names(first, last, runs), count))],
                names=["node", "paragraph"])
    return run


def _shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the paragraphs listed for each text."""
    for part in slices(batches):
        flat, bounds = flatten(part.column("text"))
        ids, texts = [], []
        for i, own in enumerate(part.column("own").to_pylist()):
            for p in own:
                ids.append(p["paragraph"])
                texts.append(flat[bounds[i] + p["start"]:bounds[i] + p["end"]].tobytes())
        sets = list(shingle_sets(pa.array(texts, pa.binary())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([signature(s) for s in sets], pa.list_(pa.int32()))], names=["id", "shingles", "signature"])


def repeated_passages(docs: DataFrame, threshold: int = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """Every stretch of text that other documents repeat.

    ``docs`` needs a unique ``doc_id`` (integer) and ``text``. Returns
    ``doc_id, start, end`` (UTF-8 bytes), ``words, first_doc_id`` (the
    smallest doc_id with that passage) and ``removed``: whether to cut it
    here because an earlier document keeps it. Paragraphs count as repeated
    if ``threshold`` percent of their shingles agree, and neighbouring ones
    are joined, whatever white space is between them; stretches under ``min_words`` words are left out. Repeats
    within one document alone don't count; null, empty and shorter texts have
    no passages; rows without doc_id are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    banded = docs.mapInArrow(_banded(bands(threshold)), "node long, paragraph long")
    # Tables are written before joins, so that Spark can split a frequent key.
    shared = scratch.keep(banded.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node"))
    nodes = scratch.keep(banded.join(shared, "node").distinct())
    met = scratch.keep(nodes.select("paragraph").distinct())
    hits = scratch.keep(docs.mapInArrow(_paragraphs, "doc_id long, start long, end long, place int, words int, "
                                           "paragraph long")
                        .join(met, "paragraph"))
    kinds = scratch.keep(hits.groupBy("paragraph").agg(F.min(F.struct("doc_id", "start", "end")).alias("at")))
    wanted = (nodes.join(nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node")
              .select("paragraph").distinct())
    places = (kinds.join(wanted, "paragraph").groupBy(F.col("at.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("paragraph", "at.start", "at.end")).alias("own")))
    sets = scratch.keep(docs.join(places, "doc_id").mapInArrow(_shingles_of, "id long, shingles binary, signature array<int>")
                        .dropDuplicates(["id"]))
    join = SetJoin(scratch, lambda ids: sets.select("id", "shingles").join(ids.withColumnRenamed("doc_id", "id"), "id", "left_semi"),
                   sets.select("id", "signature"), threshold)
    links = join.links(nodes.select("node", F.col("paragraph").alias("id")).join(sets.select("id"), "id", "left_semi"))
    groups = components(scratch, links, join.tasks).withColumnRenamed("node", "paragraph")
    named = (kinds.select("paragraph").join(groups, "paragraph", "left")
             .withColumn("passage", F.coalesce("component", "paragraph")).select("paragraph", "passage"))
    spans = scratch.keep(hits.groupBy("paragraph").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .join(named, "paragraph"))
    repeated = (spans.groupBy("passage").agg(F.min("low").alias("first_doc_id"), F.max("high").alias("high"))
                .where("first_doc_id < high").drop("high"))
    kept = spans.select("paragraph", "passage").join(repeated, "passage").select("paragraph", "first_doc_id")
    order = Window.partitionBy("doc_id").orderBy("start")
    gap = F.col("place") > F.coalesce(F.lag(F.col("place") + F.col("words")).over(order), F.lit(-1))
    joined_up = (hits.select("doc_id", "start", "end", "place", "words", "paragraph").join(kept, "paragraph")
                 .withColumn("removed", F.col("doc_id") > F.col("first_doc_id"))
                 .withColumn("new", (gap | (F.col("removed") != F.lag("removed", 1, False).over(order))).cast("int"))
                 .withColumn("stretch", F.sum("new").over(order)))
    return (joined_up.groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("words").cast("int").alias("words"), F.min("first_doc_id").alias("first_doc_id"),
                 F.max("removed").alias("removed"))
            .where(F.col("words") >= min_words).drop("stretch"))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages repeated across the whole ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
