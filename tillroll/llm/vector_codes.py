"""Compress vectors to short codes: one codebook entry for each part of a vector.

Every part is replaced by the nearest entry of its codebook, and codebooks are
refined by a few rounds of k-means. Looking for the nearest entry, parts are filed in
the cells of a coarse grid. For each cell, the least and the greatest distance
between its box and every entry are worked out once; an entry whose least
distance exceeds another's greatest can't be nearest anywhere in the box. Only
the entries left are compared with the parts in that cell, exactly. All
arithmetic is in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import Scratch
from tillroll.llm.vector_search import integer_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
CELL = 32

_ROWS = 4096


class Codebook:
    """The entries for one part of a vector, with the grid that narrows the search."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        """For each grid cell, which entries can be nearest to a point in it."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = least.copy()
        for axis in range(cells.shape[1]):
            # An interval's distances to all entries serve every cell that has it on this axis.
            steps, at = np.unique(cells[:, axis], return_inverse=True)
            low, entries = steps[:, None] * self.cell, self.entries[:, axis]
            high = low + self.cell - 1
            least += (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2)[at]
            most += (np.maximum(np.abs(entries - low), np.abs(entries - high)) ** 2)[at]
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower one of equals, and its squared distance."""
        if not points.shape[1]:
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        cells, at = np.unique(points // self.cell, axis=0, return_inverse=True)
        row, entry = np.nonzero(self._possible(cells)[at.ravel()])
        distance = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(points))))
        ties = np.flatnonzero(distance == best[row])
        return entry[ties[np.unique(row[ties], return_index=True)[1]]], best


def _points(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors as rows."""
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(start, _ROWS)
            yield batch, batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, width)


def _totals(books: list[Codebook], width: int):
    """For each entry the number and the sum of the parts nearest to it, over one task's vectors."""
    step = width // len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b.entries), np.int64) for b in books]
        sums = [np.zeros(b.entries.shape, np.int64) for b in books]
        for _, points in _points(batches, width):
            for i, book in enumerate(books):
                part = points[:, i * step:(i + 1) * step]
                entry, _ = book.nearest(part)
                np.add.at(sums[i], entry, part)
                counts[i] += np.bincount(entry, minlength=len(counts[i]))
        part, entry = np.nonzero(np.array(counts))
        place = np.tile(np.arange(step), len(part))
        part, entry = np.repeat(part, step), np.repeat(entry, step)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array(np.array(sums)[part, entry, place]), pa.array(np.array(counts)[part, entry])],
            names=["part", "entry", "place", "total", "n"])
    return run


def _coded(books: list[Codebook], width: int):
    """Each vector's code, two hex digits for each part, and its squared error."""
    step = width // len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _points(batches, width):
            found = [book.nearest(points[:, i * step:(i + 1) * step]) for i, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], names=["vec_id", "code", "error"])
    return run


def fit_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, rounds: int = ROUNDS) -> list[Codebook]:
    """Codebooks after ``rounds`` of k-means over all ``vectors``.

    They start from the vectors with the 256 smallest ids. Each round gives an entry the mean of its
    parts, rounded down; an entry without parts stays. The driver holds the codebooks alone.
    """
    first = vectors.orderBy("vec_id").limit(ENTRIES).select("vector").collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)
    step = width // parts
    books = [Codebook(start[:, i * step:(i + 1) * step]) for i in range(parts)]
    for _ in range(rounds):
        means = (vectors.mapInArrow(_totals(books, width), "part int, entry int, place int, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                 .selectExpr("part", "entry", "place", "(total - pmod(total, n)) div n as mean").collect())
        books = [Codebook(b.entries.copy()) for b in books]
        for r in means:
            books[r["part"]].entries[r["entry"], r["place"]] = r["mean"]
    return books


def _digest(books: list[Codebook]) -> str:
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, list[Codebook]]:
    """Codes and squared errors of integer vectors, and the codebooks that decode them.

    ``vectors`` has ``vec_id`` and an array ``vector`` of integers without nulls. Returns ``vec_id,
    code, error``. Shorter vectors are filled with zeros up to the longest, and up to a multiple of
    ``parts``. Of rows with one vec_id the least vector counts. An empty table gives no rows and no
    codebooks. Components so large that a distance could pass 64 bits fail the job.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    longest, peak = vectors.agg(F.max(F.size("vector")), F.max(F.greatest(
        F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, code string, error long"), []
    width = -(-longest // parts) * parts
    if width * (2 * (peak or 0) + CELL) ** 2 >= 1 << 63:
        raise ValueError(f"components up to {peak} are too large to compare in 64 bits")
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    kept = scratch.keep(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", filled.alias("vector")))
    books = fit_codebooks(kept, width, parts, rounds)
    return kept.mapInArrow(_coded(books, width), "vec_id long, code string, error long"), books


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, with the error summed over each label."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    codes, books = compress_vectors(integer_vectors(embeddings))
    labels = embeddings.where("vec_id is not null").groupBy(F.col("vec_id").cast("long")).agg(F.min("label").alias("label"))
    # Written before it is joined with its own sums, so that Spark can split a frequent label.
    coded = Scratch(spark, "embedding-codes").keep(codes.join(labels, "vec_id"))
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(books)).alias("codebooks_sha256"))
