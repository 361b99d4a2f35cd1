"""Spelling variants of words, by blocked Gram matrices of letter counts.

One inserted or deleted letter changes one letter count by one, one replaced
letter changes two. So two words are one edit apart only if their letter
counts have a squared distance of one or two. Words are filed in blocks by how
many letters of each of a few classes they hold; by the same rule a word's
partners lie in its own block or in a few neighbouring ones. One matrix product
gives all squared distances between two blocks, and only pairs within reach
have their letters compared.

A block has a bounded number of words: larger ones are split, and every part
meets every part.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import slices
from tillroll.llm.scratch import Scratch

MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
DROP_EVERY = 199

_LETTERS = "A-Za-zÀ-ÿ"
_CLASSES = 5
_BLOCK_WORDS = 1024
_BLOCK_LETTERS = 1 << 20
_HELD_WORDS = 1 << 18

# Every letter is one byte in Latin-1; _COLUMN numbers them from 0.
_ALPHABET = np.array([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
_COLUMN = np.zeros(256, np.int64)
_COLUMN[_ALPHABET] = np.arange(len(_ALPHABET))


def _counted(min_length: int, drop_every: int | None):
    """How often each word occurs in a part of the texts."""
    runs = re.compile(f"[{_LETTERS}]{{{min_length},}}")

    def out(counts: Counter) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                           names=["word", "n"])
        counts.clear()
        return batch

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                seed = zlib.crc32(b"%d:" % doc_id)
                # Lowering bytes changes A-Z alone.
                for word, n in Counter(runs.findall((text or "").encode().lower().decode())).items():
                    if drop_every:
                        at = zlib.crc32(word.encode(), seed)
                        if at % drop_every == 0:
                            word = word[:at % len(word)] + word[at % len(word) + 1:]
                    counts[word] += n
                if len(counts) >= _HELD_WORDS:
                    yield out(counts)
        yield out(counts)
    return run


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                drop_every: int | None = None) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times: ``word, n``.

    Words are whole runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lowered.
    With ``drop_every``, about one in so many words of each text loses a letter first, by a
    fixed rule (CRC-32 of doc_id and word): typing errors with a known cause, to test with.
    """
    counted = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _counted(min_length, drop_every), "word string, n long")
    return (counted.groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) & (F.length("word") >= min_length)))


def _class_counts() -> Column:
    """How many letters of each class a word has."""
    letters = [chr(c) for c in _ALPHABET]
    return F.array(*(F.length("word") - F.length(F.translate("word", "".join(x for x in letters if ord(x) % _CLASSES == k), ""))
                     for k in range(_CLASSES)))


def _steps() -> list[list[int]]:
    """Class counts gained on the way to each neighbouring block; of two opposite ways, one is listed."""
    steps = [[0] * _CLASSES]
    for k in range(_CLASSES):
        steps.append([int(i == k) for i in range(_CLASSES)])
    for up, down in combinations(range(_CLASSES), 2):
        steps.append([int(i == up) - int(i == down) for i in range(_CLASSES)])
    return steps


def _block(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's words as rows of letters, and how often each occurs."""
    n = np.array(row["n"], np.int64)
    return np.frombuffer(row["letters"], np.uint8).reshape(len(n), -1), n


def _letter_counts(words: np.ndarray) -> np.ndarray:
    size = len(_ALPHABET)
    cells = np.arange(len(words))[:, None] * size + _COLUMN[words]
    # Single precision is exact for sums below 2**24.
    exact = np.float32 if words.shape[1] <= 2048 else np.float64
    return np.bincount(cells.ravel(), minlength=len(words) * size).reshape(-1, size).astype(exact)


def _one_edit(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which rows of ``one`` and ``two`` differ by one edit; rows of ``two`` have as many letters, or one more."""
    width = one.shape[1]
    if two.shape[1] == width:
        return (one != two).sum(axis=1) == 1
    same = np.ones((len(one), width + 1), bool)
    same[:, :width] = one == two[:, :width]
    ahead = np.where(same.all(axis=1), width, same.argmin(axis=1))
    same[:, 1:] = (one == two[:, 1:])[:, ::-1]
    same[:, 0] = True
    behind = np.where(same.all(axis=1), width, same.argmin(axis=1) - 1)
    return ahead + behind >= width


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart between each block and those that visit it, in both directions.

    Rows come sorted: a block stands before its visitors.
    """
    home = words = n = counts = squares = None
    for batch in batches:
        found: list[list] = [[], [], [], []]
        for row in batch.to_pylist():
            if not row["visitor"]:
                home = (row["key"], row["part"])
                words, n = _block(row)
                counts = _letter_counts(words)
                squares = (counts ** 2).sum(axis=1)
                other, m, theirs, lengths = words, n, counts, squares
            elif home != (row["key"], row["part"]):
                continue
            else:
                other, m = _block(row)
                theirs = _letter_counts(other)
                lengths = (theirs ** 2).sum(axis=1)
            apart = lengths[:, None] + squares - 2 * (theirs @ counts.T)
            # As many letters: one replaced. Otherwise one inserted or deleted.
            a, b = np.nonzero(apart == (2 if other.shape[1] == words.shape[1] else 1))
            if not row["visitor"]:
                a, b = a[a < b], b[a < b]
            one, two = (other[a], words[b]) if other.shape[1] <= words.shape[1] else (words[b], other[a])
            near = _one_edit(one, two)
            a, b = a[near], b[near]
            left, right = ([bytes(w).decode("latin-1") for w in rows] for rows in (other[a], words[b]))
            for column, values in zip(found, (left + right, right + left, m[a].tolist() + n[b].tolist(),
                                              n[b].tolist() + m[a].tolist())):
                column += values
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64()),
             pa.array(found[3], pa.int64())], names=["word", "other", "n", "other_n"])


def near_words(scratch: Scratch, words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has one row for each ``word`` with its count ``n``. Returns
    ``word, other, n, other_n``, each pair in both directions.
    """
    keyed = words.withColumn("key", _class_counts())
    sizes = scratch.keep(keyed.groupBy("key").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK_WORDS, F.sum(F.length("word")) / _BLOCK_LETTERS)).cast("int").alias("parts")))
    blocks = scratch.keep(
        keyed.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
        .groupBy("key", "part").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("own"))
        .select("key", "part", F.encode(F.array_join("own.word", ""), "ISO-8859-1").alias("letters"), F.col("own.n").alias("n")))
    steps = F.array(*(F.array(*map(F.lit, step)) for step in _steps()))
    going = (blocks.select("letters", "n", F.col("part").alias("own_part"), F.col("key").alias("own_key"), F.explode(steps).alias("step"))
             .withColumn("key", F.zip_with("own_key", "step", lambda a, b: a + b))
             .join(sizes, "key").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where((F.col("own_key") != F.col("key")) | (F.col("own_part") < F.col("part")))
             .select("key", "part", "letters", "n", F.lit(True).alias("visitor")))
    meeting = blocks.withColumn("visitor", F.lit(False)).unionByName(going)
    return (meeting.repartition("key", "part").sortWithinPartitions("key", "part", "visitor")
            .mapInArrow(_near, "word string, other string, n long, other_n long"))


def spelling_forms(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   ratio: int = FORM_RATIO, drop_every: int | None = None) -> DataFrame:
    """Each frequent word with the usual form it is a variant of.

    A word's form is its most frequent neighbour one edit away (ties: the
    smallest in code-point order), if that occurs at least ``ratio`` times as
    often; ``root`` is where forms lead in the end, the word itself if it has
    none. Returns ``word, form, root, n, n_near, form_n``. ``docs`` needs
    ``doc_id`` (integer) and ``text``. Null and empty texts have no words;
    rows without doc_id are ignored; a repeated row counts again; an empty
    table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "spellings")
    words = scratch.keep(word_counts(docs, min_length, min_count, drop_every))
    near = (near_words(scratch, words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.max("n").alias("n"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top"))
            .withColumn("fits", -F.col("top.n") >= ratio * F.col("n"))
            .select("word", "n_near", F.when(F.col("fits"), F.col("top.other")).alias("form"),
                    F.when(F.col("fits"), -F.col("top.n")).alias("form_n")))
    near = scratch.keep(near)
    # Counts grow by the ratio at each step, so chains are short; each join doubles how far they are followed.
    steps, most = 1, words.agg(F.max("n")).first()[0] or 1
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while ratio ** steps <= most:
        roots = scratch.keep(roots)
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``, some with a letter dropped on the way."""
    return spelling_forms(spark.read.parquet(f"{sf_dir}/documents.parquet"), drop_every=DROP_EVERY)
