"""Near-duplicate documents by chosen-path set similarity join.

Documents are sets of five-word shingles. Each of several independent trees
branches them by minwise tokens: a tree node chooses one coordinate of the
MinHash signatures, and documents that agree there go on to the same child.
Trees are repeated until similar pairs meet in one of them almost surely.

Only connected components are wanted, so a node whose documents are already
connected needs no comparison. That keeps large groups of copies cheap: each
member is first compared with one leader of its node. Documents still apart
are compared with every other one of their node, however large it is; large
nodes are dealt in parts over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.rolling import U64, mix, slices
from tillroll.llm.scratch import Scratch
from tillroll.llm.shingles import shingle_sets

SIGNATURE = 64
TREES = 8
START_DEPTH = 2
SMALL_NODE = 16
# Shingles in one part of a large node.
PART_SHINGLES = 1 << 18
# Tables of fewer sets than this are written by one task.
SETS_A_TASK = 1 << 12

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * U64(2) + U64(1)
_TERMS = _rng.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the hash functions."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, U64)
    for i in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[i:i + 4096, None] * _FACTORS + _TERMS).min(axis=0))
    return (low >> U64(32)).astype(np.uint32).view(np.int32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        sizes, keys, signatures = [], [], []
        for shingles in shingle_sets(part.column("text")):
            sizes.append(len(shingles))
            total = shingles.sum(dtype=U64)
            keys.append((int(total.view(np.int64)),
                         int(np.bitwise_xor.reduce(mix(shingles + U64(1))).view(np.int64))
                         if len(shingles) else 0))
            signatures.append(signature(shingles) if len(shingles) else np.zeros(0, np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()),
             pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
             pa.array(signatures, pa.list_(pa.int32()))],
            names=["doc_id", "n_shingles", "key_a", "key_b", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"),
             pa.array([s.tobytes() for s in shingle_sets(part.column("text"))], pa.binary())],
            names=["id", "shingles"])


def confirmed(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                one, two = (np.frombuffer(x.as_buffer(), U64) for x in (a, b))
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= threshold * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def connecting(threshold: int):
    """Links between the components of one group of sets.

    The sets that ``ask`` are compared with all others, unless they are connected with ``main`` by then.
    """
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        component = group.column("component").to_numpy().copy()
        main = group.column("main")[0].as_py()
        sets = [np.frombuffer(s.as_buffer(), U64) for s in group.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
        own, links = np.zeros(len(kinds), bool), []
        for i in np.flatnonzero(group.column("ask").to_numpy()):
            if component[i] == main:
                continue
            own[flat[starts[i]:ends[i]]] = True
            both = np.add.reduceat(own[flat], starts, dtype=np.int64)
            own[flat[starts[i]:ends[i]]] = False
            near = np.flatnonzero((100 * both >= threshold * (sizes[i] + sizes - both)) & (component != component[i]))
            found, first = np.unique(component[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
            joined = np.append(found, component[i])
            component[np.isin(component, joined)] = main if main in joined else component[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def _descend(node: str, steps: int) -> str:
    """Where a document stands ``steps`` below ``node``: each node chooses the token to go by."""
    token = f"signature[cast(pmod(xxhash64(n, 17), {SIGNATURE}) as int)]"
    return f"aggregate(sequence(1, {steps}), {node}, (n, i) -> xxhash64(n, {token}))"


class SetJoin:
    """Candidate pairs and confirmed links among distinct sets.

    ``leads`` has each set's ``id`` and ``signature``; ``sets_of`` gives ``id, shingles`` for a table of
    ids named ``doc_id``.
    """

    def __init__(self, scratch: Scratch, sets_of: Callable[[DataFrame], DataFrame], leads: DataFrame, threshold: int):
        self.scratch, self.sets_of, self.leads, self.threshold = scratch, sets_of, leads, threshold
        self.tasks = leads.count() // SETS_A_TASK + 1
        share = threshold / 100
        self.least_equal = int(SIGNATURE * share - 4 * (SIGNATURE * share * (1 - share)) ** 0.5)

    def keep(self, df: DataFrame) -> DataFrame:
        """Written by as many tasks as the number of sets asks for."""
        return self.scratch.keep(df, self.tasks)

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """The candidate pairs (a, b) that reach the threshold on their full sets."""
        one = self.leads.select(F.col("id").alias("a"), F.col("signature").alias("one"))
        two = self.leads.select(F.col("id").alias("b"), F.col("signature").alias("two"))
        likely = self.keep(
            pairs.distinct().join(one, "a").join(two, "b")
            .where(F.expr("aggregate(zip_with(one, two, (x, y) -> int(x = y)), 0, (s, x) -> s + x)")
                   >= self.least_equal).select("a", "b"))
        ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = self.keep(self.sets_of(ids))
        found = self.keep(
            likely.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .mapInArrow(confirmed(self.threshold), "a long, b long"))
        self.scratch.drop(likely, sets)
        return found

    def apart(self, nodes: DataFrame, groups: DataFrame) -> DataFrame:
        """Nodes that hold documents of several components, with each one's component."""
        named = self.keep(
            nodes.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("node", "id", F.coalesce("component", "id").alias("component")))
        mixed = self.keep(
            named.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("low"),
                                      F.max("component").alias("high"))
            .where("low <> high").select("node", "size"))
        return self.keep(named.join(mixed, "node"))

    def across(self, large: DataFrame) -> DataFrame:
        """Links that connect the components of large nodes.

        Members outside a node's commonest component are compared with all its members. Both
        are dealt into parts, and each two parts meet in a group of their own.
        """
        large = self.keep(large)
        sets = self.keep(self.sets_of(large.select(F.col("id").alias("doc_id")).distinct()))
        sized = large.join(sets.select("id", (F.length("shingles") / 8).alias("n")), "id")
        kinds = sized.groupBy("node", "component").agg(F.count("*").alias("members"), F.sum("n").alias("n"))
        parts = self.keep(
            kinds.groupBy("node").agg(F.max(F.struct("members", "component", "n")).alias("main"), F.sum("n").alias("n"))
            .select("node", F.col("main.component").alias("main"),
                    F.ceil(F.col("n") / PART_SHINGLES).cast("int").alias("parts"),
                    F.ceil((F.col("n") - F.col("main.n")) / PART_SHINGLES).cast("int").alias("asking")))
        rows = large.join(parts, "node")

        def dealt(count: str, others: str, ask: bool) -> DataFrame:
            own, other = F.expr(f"pmod(xxhash64(id, 5), {count})"), F.explode(F.expr(f"sequence(0L, {others} - 1L)"))
            named = ("asks", "asked") if ask else ("asked", "asks")
            return (rows.where("component <> main") if ask else rows).select(
                "node", "id", "component", "main", F.lit(ask).alias("ask"), own.alias(named[0]), other.alias(named[1]))
        return (dealt("asking", "parts", True).unionByName(dealt("parts", "asking", False)).join(sets, "id")
                .groupBy("node", "asks", "asked").applyInArrow(connecting(self.threshold), "a long, b long"))

    @staticmethod
    def met(nodes: DataFrame) -> DataFrame:
        """Every pair of different components within small nodes."""
        other = nodes.select("node", F.col("id").alias("b"), F.col("component").alias("of_b"))
        return (nodes.join(other, "node").where("id < b and component <> of_b")
                .select(F.col("id").alias("a"), "b"))

    def trees(self) -> DataFrame:
        """Where every set stands in each tree."""
        return (self.leads.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(TREES))))
                .select(F.expr(_descend("xxhash64(tree)", START_DEPTH)).alias("node"), "id"))

    def links(self, nodes: DataFrame) -> DataFrame:
        """Links that connect similar sets which share a ``node``."""
        shared = self.keep(nodes.groupBy("node").agg(
            F.count("*").alias("size"), F.min(F.struct(F.xxhash64("id").alias("h"), "id")).alias("lead"))
            .where("size > 1").select("node", F.col("lead.id").alias("lead")))
        nodes = self.keep(nodes.join(shared, "node"))
        found = self.confirm(nodes.where("id <> lead")
                             .select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")))
        apart = self.apart(nodes.select("node", "id"), components(self.scratch, found, self.tasks))
        return (found.unionByName(self.confirm(self.met(apart.where(F.col("size") <= SMALL_NODE).drop("size"))))
                .unionByName(self.across(apart.where(F.col("size") > SMALL_NODE).drop("size"))))


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """Each document's component of near-duplicates.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Two documents are linked if ``100 * |A & B| >= threshold *
    |A | B|`` for their shingle sets. Returns ``doc_id, n_shingles,
    component_id, kept``: the smallest doc_id reachable over links, and
    whether that is the document itself. Texts that are null, empty or only
    white space have no shingles and stay alone; equal texts are always
    linked; rows without doc_id are left out; an empty table gives no rows.
    A repeated doc_id gives its row as often as it occurs.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    signed = scratch.keep(docs.mapInArrow(
        _signed, "doc_id long, n_shingles long, key_a long, key_b long, signature array<int>"))
    leads = scratch.keep(signed.where("n_shingles > 0").groupBy("n_shingles", "key_a", "key_b")
                         .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
                         signed.count() // SETS_A_TASK + 1)

    def sets_of(ids: DataFrame) -> DataFrame:
        return (docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles binary")
                .dropDuplicates(["id"]))
    join = SetJoin(scratch, sets_of, leads, threshold)
    groups = components(scratch, join.links(join.trees()), join.tasks)
    named = (leads.drop("signature").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("n_shingles", "key_a", "key_b", F.coalesce("component", "id").alias("component")))
    grouped = (signed.drop("signature").join(named, ["n_shingles", "key_a", "key_b"], "left")
               .withColumn("component_id", F.coalesce("component", "doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id",
                          (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str,
                         threshold: int = 80) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group stays.

    Rows without doc_id stay.
    """
    gone = near_duplicates(docs, threshold).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
