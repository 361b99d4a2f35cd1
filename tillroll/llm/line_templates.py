"""Drop boilerplate lines by a log-template tree.

Lines are filed as a log parser files messages: by token count, then by
their two leading tokens. Within such a leaf, a token that enough documents
have at the same place is constant; any other token, and any with a digit,
is a variable field. Lines with the same constants share a template, and
templates that recur across documents are dropped from all of them.

Copies of one document don't make its lines boilerplate: of every group of
copies only the first document counts, both for templates and for constants. A
document is a copy if much of its sketch, a few minwise shingles of the whole
text, was in earlier documents. Lines go from copies as from any other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import U64, RangeHash, flatten, slices
from tillroll.llm.scratch import Scratch
from tillroll.llm.shingles import SKETCH_BITS, sketches

MIN_DOCS = 20
CONSTANT_SHARE = 0.6
COPY_PERCENT = 40
# Tables made from fewer documents than this are written by one task.
DOCS_A_TASK = 1 << 12
FIELD = "<*>"

_DIGIT = re.compile(r"[0-9]")


def masked(line: str) -> str:
    """The line with every blank-separated token that has a digit as a field."""
    line = line.strip()
    if not _DIGIT.search(line):
        return line
    return " ".join(FIELD if _DIGIT.search(token) else token for token in line.split(" "))


def _leaf(line: str, blanks: int) -> str:
    """The tree leaf of a masked line: its token count and two leading tokens, the second blank if there is none."""
    first, second = (line.split(" ", 2) + [""])[:2]
    return f"{blanks + 1} {first} {second}"


def _hashes(texts: list[str]) -> pa.Array:
    flat, bounds = flatten(pa.array(texts, pa.string()))
    keys = RangeHash(flat).of(bounds[:-1], bounds[1:]) if len(flat) else np.zeros(len(texts), U64)
    return pa.array(keys.view(np.int64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        owner, marks = sketches(part.column("text"))
        sizes = np.bincount(owner, minlength=part.num_rows)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owner)), pa.array(marks.view(np.int64)), pa.array(sizes[owner].astype(np.int32))],
            names=["doc_id", "mark", "marks"])


def copies(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """The ids of documents that consist largely of what earlier ones had."""
    # Written before the join, so that Spark can split a frequent mark.
    marks = scratch.keep(docs.mapInArrow(_sketched, "doc_id long, mark long, marks int"))
    shared = (marks.groupBy("mark").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("mark", "first"))
    tasks = marks.count() // (DOCS_A_TASK << SKETCH_BITS) + 1
    return (marks.join(scratch.keep(shared, tasks), "mark").where("first < doc_id")
            .groupBy("doc_id").agg(F.countDistinct("mark").alias("seen"), F.max("marks").alias("marks"))
            .where(F.col("seen") * 100 >= F.col("marks") * COPY_PERCENT).select("doc_id"))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different tree leaf of a text."""
    for part in slices(batches):
        found: list[str] = []
        for text in part.column("text").fill_null("").to_pylist():
            found += {_leaf(line, line.count(" ")) for line in map(masked, text.split("\n")) if line}
        yield pa.RecordBatch.from_arrays([_hashes(found)], names=["leaf"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different line of a text with its tree leaf; ``n`` is 0 in copies."""
    for part in slices(batches):
        leaves, lines, counts = [], [], []
        for text, n in zip(part.column("text").fill_null("").to_pylist(), part.column("n").to_pylist()):
            for line in set(map(masked, text.split("\n"))):
                if line:
                    leaves.append(_leaf(line, line.count(" ")))
                    lines.append(line)
                    counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [_hashes(leaves), _hashes(lines), pa.array(lines, pa.string()), pa.array(counts, pa.int32())],
            names=["leaf", "key", "line", "n"])


def line_templates(scratch: Scratch, docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Lines that may be boilerplate, with their templates: ``key, template``.

    ``docs`` has ``text`` and ``n``, 1 for documents that count and 0 for copies. ``key`` is the masked
    line's 64-bit hash. It stands for the line in all joins, so that the text isn't shuffled once for
    each of its tokens. Most tokens of a template are constant.
    """
    tasks = docs.count() // DOCS_A_TASK + 1
    # Written first, so that Spark can split a frequent leaf in the join.
    common = scratch.keep(docs.where("n = 1").select("text").mapInArrow(_leaves, "leaf long")
                          .groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("leaf"), tasks)
    known = scratch.keep(docs.select("text", "n").mapInArrow(_lines, "leaf long, key long, line string, n int")
                         .join(common, "leaf").groupBy("leaf", "key", "line").agg(F.sum("n").alias("n")), tasks)
    tokens = known.select("leaf", "key", "n", F.posexplode(F.split("line", " ")).alias("place", "token"))
    constant = (tokens.where(F.col("token") != FIELD).groupBy("leaf", "place", "token")
                .agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
                .select("leaf", "place", "token", F.lit(True).alias("constant")))
    template = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))),
                                        lambda x: x["word"]), " ")
    share = F.avg(F.col("constant").isNotNull().cast("double"))
    return scratch.keep(
        tokens.join(constant, ["leaf", "place", "token"], "left")
        .withColumn("word", F.when(F.col("constant"), F.col("token")).otherwise(F.lit(FIELD)))
        .groupBy("leaf", "key").agg(template.alias("template"), share.alias("share"))
        .where(F.col("share") >= CONSTANT_SHARE)
        .select("key", F.xxhash64("leaf", "template").alias("template")), tasks)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows, places, found = [], [], []
        for row, text in enumerate(part.column("text").fill_null("").to_pylist()):
            for place, line in enumerate(text.split("\n")):
                short = masked(line)
                if short:
                    rows.append(row)
                    places.append(place)
                    found.append(short)
        own = part.select(["doc_id", "version", "n"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(places, pa.int32()), _hashes(found)],
                                         names=["doc_id", "version", "n", "place", "key"])


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Where each text has boilerplate: ``doc_id, version, gone``.

    ``version`` is ``xxhash64(text)``, ``gone`` lists the 0-based numbers of the lines whose template
    recurs in at least ``min_docs`` documents, copies not counted. Texts without such lines are left out.
    """
    scratch = Scratch(docs.sparkSession, "line-templates")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    copied = copies(scratch, docs).select("doc_id", F.lit(0).alias("n"))
    told = scratch.keep(docs.join(copied, "doc_id", "left").select(
        "doc_id", "text", F.xxhash64("text").alias("version"), F.coalesce("n", F.lit(1)).alias("n")))
    templates = line_templates(scratch, told, min_docs)
    found = scratch.keep(told.mapInArrow(_split, "doc_id long, version long, n int, place int, key long")
                         .join(templates, "key").drop("key"))
    recurring = (found.where("n = 1").select("template", "doc_id").distinct().groupBy("template")
                 .agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).select("template"))
    return (found.join(recurring, "template").groupBy("doc_id", "version")
            .agg(F.collect_set("place").alias("gone")))


def _without(text: str, gone: str) -> Column:
    return F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(gone, i)), "\n")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every document's text without its boilerplate lines: ``doc_id, text, n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``. Each row is returned, a repeated one as often as
    it occurs; ``n_dropped`` is 0 where nothing goes. Null and empty texts, blank lines and
    rows without doc_id never change.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    gone = F.col("gone")
    return (docs.withColumn("version", F.xxhash64("text"))
            .join(recurring_lines(docs, min_docs), ["doc_id", "version"], "left")
            .select("doc_id", F.when(gone.isNull(), F.col("text")).otherwise(_without("text", "gone")).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped")))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The texts of all ``documents`` without their boilerplate lines."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: every row stays, without its boilerplate lines."""
    lines = recurring_lines(docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("gone").alias("_gone"))
    joined = docs.join(lines, (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left")
    shorter = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without("text", "_gone"))
    changed = {"text": shorter}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(
            F.length(shorter).cast(docs.schema["n_chars"].dataType))
    return joined.withColumns(changed).select(docs.columns)
