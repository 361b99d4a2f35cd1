"""Exact top-k inner products over an impact-ordered index.

Vectors are turned into integers, and the components of a block of vectors
are filed by impact: segment ``b`` holds those with ``2**b <= |value| <
2**(b + 1)``. Queries go through the segments from the highest impact down
and add up scores. After each segment the components still unread are bounded,
so a query stops once only a few vectors can still be among its best; these
are scored exactly. A query without such a proof reads every segment.

Vectors and queries meet in cells of bounded size, so neither has to fit one
task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_VECTORS = 16_384
CELL_QUERIES = 512
FEW = 64

_RESULT = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled with zeros."""
    lists = table.column("vector").combine_chunks()
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), width))
    rows = np.repeat(np.arange(len(lists)), sizes)
    places = np.arange(len(rows)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    out[rows, places] = lists.values.to_numpy()[offsets[0]:offsets[-1]]
    return out


def _width(table: pa.Table) -> int:
    return int(np.diff(table.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0))


class ImpactIndex:
    """A block of integer vectors with their components filed by impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.int64)
        # What rounding can add to a sum of products, for each unit of a query's length.
        self.rounding = 2.0 ** -51 * (vectors.shape[1] + 1) * np.abs(vectors).max(initial=0)
        impact = np.frexp(np.abs(vectors))[1]
        self.segments = [(2.0 ** (b - 1) - 1, np.where(impact == b, vectors, 0).T)
                         for b in range(int(impact.max(initial=0)), 0, -1)]

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the places of its k best vectors, its own row left out."""
        scores = np.zeros((len(queries), len(self.ids)))
        scores[own[:, None] == self.ids[None, :]] = -np.inf
        length = np.abs(queries).sum(axis=1)
        found: list[np.ndarray] = [np.arange(len(self.ids))] * len(queries)
        active = np.arange(len(queries))
        for unread, segment in self.segments if len(self.ids) > k else ():
            scores[active] += queries[active] @ segment
            kth = np.partition(scores[active], -k, axis=1)[:, -k]
            possible = scores[active] >= (kth - 2 * (unread + self.rounding) * length[active])[:, None]
            done = (possible.sum(axis=1) <= max(FEW, 2 * k)) | (unread == 0)
            for i in np.flatnonzero(done):
                found[active[i]] = np.flatnonzero(possible[i])
            active = active[~done]
            if not len(active):
                break
        out = []
        for i, places in enumerate(found):
            places = places[self.ids[places] != own[i]]
            exact = self.vectors[places] @ queries[i].astype(np.int64)
            out.append(places[np.lexsort((self.ids[places], -exact))[:k]])
        return out


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[list] = [[], [], []]
        if vectors.num_rows and queries.num_rows:
            width = max(_width(vectors), _width(queries))
            index = ImpactIndex(vectors.column("vec_id").to_numpy(), _matrix(vectors, width))
            own, asked = queries.column("vec_id").to_numpy(), _matrix(queries, width)
            for i, places in enumerate(index.best(own, asked, k)):
                rows[0] += [own[i]] * len(places)
                rows[1] += index.ids[places].tolist()
                rows[2] += (index.vectors[places] @ asked[i].astype(np.int64)).tolist()
        return pa.table([pa.array(r, pa.int64()) for r in rows], names=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product.

    Both tables have ``vec_id`` and an integer array ``vector`` without
    nulls; a query never finds its own vec_id. Ties go to the smaller
    vec_id; a vector shorter than the other counts as filled with zeros.
    Returns ``query_id, rank, vec_id, score``, with fewer than ``k`` rows
    for a query only if there are fewer vectors.
    """
    row, column = (max(1, -(-table.count() // size))
                   for table, size in ((vectors, CELL_VECTORS), (queries, CELL_QUERIES)))
    rows, columns = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (row, column))
    left = (vectors.withColumn("row", F.pmod(F.xxhash64("vec_id"), F.lit(row)).cast("int"))
            .withColumn("column", columns).groupBy("row", "column"))
    right = (queries.withColumn("column", F.pmod(F.xxhash64("vec_id"), F.lit(column)).cast("int"))
             .withColumn("row", rows).groupBy("row", "column"))
    found = left.cogroup(right).applyInArrow(_search(k), _RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Every component x as ``floor(scale * x)``.

    Vectors that are null or hold a null, infinite or undefined component
    are left out, as are rows without vec_id.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for every hundredth vector."""
    vectors = integer_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
