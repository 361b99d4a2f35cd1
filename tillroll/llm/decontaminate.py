"""Find benchmark passages in documents, also slightly altered ones.

By the q-gram lemma, a passage of ``m`` characters with at most ``e`` edits
still shares ``m + 1 - q * (e + 1)`` of its q-grams with the original, all
near one diagonal (text position minus passage position). For every text the
shared q-grams are counted in overlapping diagonal bands; bands with enough
of them are verified by a banded alignment of the whole passage.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import U64, slices

Q = 8
EDIT_SHARE = 0.08
PART_BYTES = 8 << 20

_FILTER_BITS = 22


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the q characters from every position on."""
    count = len(codes) - Q + 1
    if count <= 0:
        return np.zeros(0, U64)
    pairs = codes[:-1].astype(U64) * U64(0x9E3779B97F4A7C15) + codes[1:]
    pairs ^= pairs >> U64(29)
    fours = pairs[:-2] * U64(0xBF58476D1CE4E5B9) + pairs[2:]
    fours ^= fours >> U64(32)
    eights = fours[:-4] * U64(0x94D049BB133111EB) + fours[4:]
    return eights ^ (eights >> U64(31))


def banded_distance(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a stretch of ``text``.

    ``text`` begins up to ``2 * budget`` characters before the expected start
    and the alignment stays within that band. Returns the edits and the
    stretch's start and end, or None if ``budget`` doesn't suffice.
    """
    width = 4 * budget + 1
    padded = np.full(len(passage) + width, -1, np.int64)
    padded[:min(len(text), len(padded))] = text[:len(padded)]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    start = steps.copy()
    for i, character in enumerate(passage.tolist()):
        swap = cost + (padded[i:i + width] != character)
        drop = np.append(cost[1:], 1 << 30) + 1
        best = np.minimum(swap, drop)
        begin = np.where(drop < swap, np.append(start[1:], 0), start)
        level = np.minimum.accumulate(best - steps)
        source = np.maximum.accumulate(np.where(best - steps == level, steps, 0))
        cost, start = level + steps, begin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), min(end + len(passage), len(text))


class Passages:
    """The benchmark's q-grams, filed for lookup, and its passages."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(item, _codes(text)) for item, text in items]
        self.budgets = [int(len(codes) * edit_share) for _, codes in self.items]
        for i, (_, codes) in enumerate(self.items):
            while self.budgets[i] and len(codes) + 1 - Q * (self.budgets[i] + 1) < Q:
                self.budgets[i] -= 1
        grams = [_grams(codes) for _, codes in self.items]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        hashes = np.concatenate(grams or [np.zeros(0, U64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[hashes >> U64(64 - _FILTER_BITS)] = True
        self.needed = np.array([max(1, len(codes) + 1 - Q * (e + 1))
                                for (_, codes), e in zip(self.items, self.budgets)])

    def shared(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every q-gram the text shares with a passage: text place, passage, passage place."""
        at = np.flatnonzero(self.known[grams >> U64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, grams[at], "left")
        count = np.searchsorted(self.hashes, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.owner[entry], self.place[entry]

    def find(self, codes: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Passages within their edit budget: item, start, end and edits."""
        at, owner, place = self.shared(grams)
        if not len(at):
            return []
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        many = np.bincount(owner, minlength=len(self.items)) >= self.needed
        for i in np.flatnonzero(many).tolist():
            item, passage = self.items[i]
            budget = self.budgets[i]
            diagonal = (at - place)[owner == i]
            band = max(1, budget)
            # Edits shift the diagonal by budget at most, so some band two wide holds them all.
            bands, hits = np.unique(diagonal // band, return_counts=True)
            following = np.where(np.append(bands[1:] == bands[:-1] + 1, False), np.append(hits[1:], 0), 0)
            if not budget:  # equal passages lie on one diagonal
                following[:] = 0
            for b in bands[hits + following >= self.needed[i]].tolist():
                centre = b * band + budget
                begin = max(0, centre - 2 * budget)
                hit = banded_distance(passage, codes[begin:begin + len(passage) + 4 * budget + 1], budget)
                if hit:
                    edits, start, end = hit
                    key = (item, (begin + start) // max(1, len(passage) // 2))
                    if key not in found or edits < found[key][3]:
                        found[key] = (item, begin + start, begin + end, edits)
        return sorted(found.values())


def _matching(shared, edit_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(shared.value, edit_share)
        for part in slices(batches):
            texts = part.column("text").fill_null("").to_pylist()
            codes = _codes("".join(texts))
            grams, start, rows = _grams(codes), 0, []
            ids = part.column("doc_id").to_pylist()
            for doc_id, text in zip(ids, texts):
                end = start + len(text)
                own = grams[start:max(start, end - Q + 1)]
                rows += [(doc_id, *hit) for hit in passages.find(codes[start:end], own)]
                start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                names=["doc_id", "item_id", "start", "end", "edits"])
    return run


def _in_parts(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deals the items into parts of at most ``part_bytes``; a longer text is a part of its own."""
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
        sizes = items.groupBy(part).agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n"))
        if sizes.where((F.col("size") > part_bytes) & (F.col("n") > 1)).isEmpty():
            return [items.where(part == p) for p in range(parts)]
        parts *= 2


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """Where documents hold a benchmark passage: ``doc_id, item_id, start, end, edits``.

    A passage counts as found if at most ``edit_share`` of its characters
    were changed, left out or added; positions are characters of the text.
    Passages shorter than twice the q-gram length must be equal, and those
    shorter than one q-gram (or null) are left out. Null and empty texts
    have no matches, rows without doc_id are ignored, and a repeated row
    repeats its matches. The benchmark is sent to the executors in parts of
    at most ``part_bytes``, and the documents are read once for each part.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & (F.length("text") >= Q)).select(
        F.col("item_id").cast("long"), "text").distinct()
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = []
    for part in _in_parts(items, part_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(sorted(tuple(r) for r in part.collect()))
        found.append(rows.mapInArrow(_matching(shared, edit_share),
                                     "doc_id long, item_id long, start long, end long, edits long"))
    return functools.reduce(DataFrame.unionAll, found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in the whole ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents that hold a benchmark passage go.

    Rows without doc_id stay.
    """
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
