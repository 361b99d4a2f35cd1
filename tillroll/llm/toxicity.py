"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds the words, and the word beginnings, that labelled toxic
documents have and clean ones lack. It is kept as a trie. A Levenshtein
automaton walks the trie along each word of a text and accepts terms at most
one edit away. Each hit weighs as much as its term's share of toxic documents
in the labelled sample, and less where the words around it show a quotation.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import bucket, labelled_sample
from tillroll.llm.rolling import slices
from tillroll.llm.scratch import Scratch
from tillroll.llm.shingles import smallest_shingles

SAMPLE_ROWS = 20_000
MAX_TERMS = 5_000
MIN_TOXIC_DOCS = 8
MIN_PRECISION = 0.9
FUZZY_LENGTH = 5
STEM_LENGTHS = (4, 5, 6, 7)
QUOTED_WEIGHT = 0.25
WINDOW = 40
STEM = "*"
STEM_WORDS = 3

_WORD = re.compile(r"[^\W\d_]+")
# Pairs of quotation marks on one line; marks inside or beside a word are apostrophes or inches.
_QUOTATION = re.compile(r"""(?<!\w)"[^"\n]+"(?!\w)|“[^“”\n]+”|„[^„“”\n]+[“”]|«[^«»\n]+»|»[^«»\n]+«|"""
                        r"""(?<!\w)‘[^‘\n]+?’(?!\w)""")
_WORDS_KEPT = 150_000


class LexiconTrie:
    """Terms and their weights; a term ending in ``*`` stands for any word beginning so."""

    def __init__(self, terms: dict[str, tuple[float, float]]):
        self.root: dict = {}
        self.stems = {t[:-1]: w[0] for t, w in terms.items() if t.endswith(STEM)}
        self.stem_lengths = sorted({len(s) for s in self.stems})
        self.halves: set[tuple[bool, str]] = set()
        self.half_lengths: set[tuple[bool, int]] = set()
        self.exact: dict[str, float] = {}
        for term, (weight, near) in terms.items():
            if term.endswith(STEM):
                continue
            self.exact[term] = weight
            if len(term) < FUZZY_LENGTH or not near:
                continue
            node = self.root
            for character in term:
                node = node.setdefault(character, {})
            node[""] = (term, near)
            # One edit leaves the first or the last half of a term as it is.
            for first, part in ((True, term[:len(term) // 2]), (False, term[len(term) // 2 + len(term) % 2:])):
                self.halves.add((first, part))
                self.half_lengths.add((first, len(part)))
        self._seen: dict[str, float] = {}

    def near(self, word: str) -> tuple[str, float] | None:
        """The term within one edit of ``word`` that weighs most."""
        if not any((first, word[:n] if first else word[-n:]) in self.halves for first, n in self.half_lengths):
            return None
        best: tuple[str, float] | None = None
        # A state of the automaton: the edits spent for each length of the word read.
        stack = [(self.root, [i if i < 2 else 2 for i in range(len(word) + 1)])]
        while stack:
            node, state = stack.pop()
            for character, child in node.items():
                if not character:
                    if state[-1] <= 1 and (best is None or child[1] > best[1]):
                        best = child
                    continue
                following = [min(2, state[0] + 1)]
                for i, own in enumerate(word):
                    following.append(min(2, state[i] + (own != character), state[i + 1] + 1, following[i] + 1))
                if min(following) <= 1:
                    stack.append((child, following))
        return best

    def weight(self, word: str) -> float:
        """How much one word speaks for toxicity, 0 to 1."""
        known = self._seen.get(word)
        if known is None:
            known = self.exact.get(word, 0.0)
            for n in self.stem_lengths if not known else ():
                known = max(known, self.stems.get(word[:n], 0.0))
            if not known and len(word) >= FUZZY_LENGTH - 1:
                near = self.near(word)
                known = near[1] if near else 0.0
            if len(self._seen) > _WORDS_KEPT:
                self._seen.clear()
            self._seen[word] = known
        return known

    def score(self, text: str, base: float = 0.02) -> float:
        """The chance that a text is toxic, from all its hits."""
        text = text.lower()
        hits = {w: weight for w in set(_WORD.findall(text)) if (weight := self.weight(w))}
        clean = 1 - base
        if hits:
            quotations = _QUOTATION.finditer(text)
            quotation = next(quotations, None)
            for found in _WORD.finditer(text):
                if weight := hits.get(found[0]):
                    while quotation and quotation.end() <= found.start():
                        quotation = next(quotations, None)
                    quoted = (quotation and 0 < found.start() - quotation.start() <= WINDOW
                              and 0 < quotation.end() - found.end() <= WINDOW)
                    clean *= 1 - weight * (QUOTED_WEIGHT if quoted else 1)
        return 1 - clean


@functools.lru_cache(maxsize=2)
def _trie(terms: tuple) -> LexiconTrie:
    return LexiconTrie({t: (w, near) for t, w, near in terms})


def _different_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, labels, kin = [], [], []
        columns = (part.column("text").to_pylist(), part.column("label").to_pylist(),
                   smallest_shingles(part.column("text")).view(np.int64).tolist())
        for text, label, copies in zip(*columns):
            own = set(_WORD.findall((text or "").lower()))
            words += own
            labels += [label] * len(own)
            kin += [copies] * len(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(labels, pa.int32()), pa.array(kin, pa.int64())],
            names=["word", "label", "kin"])


def _near_terms(terms: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(terms)
        for batch in batches:
            found = [trie.near(w) if w not in trie.exact else None for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] if f else None for f in found], pa.string()),
                 batch.column("toxic"), batch.column("clean")], names=["term", "toxic", "clean"])
    return run


def _shortest(weights: dict[str, float]) -> tuple[tuple[str, float, float], ...]:
    """The terms that no shorter word beginning among them already covers."""
    kept: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (len(t.removesuffix(STEM)), not t.endswith(STEM), t)):
        if not any(term[:n] + STEM in kept for n in STEM_LENGTHS):
            kept[term] = weights[term]
    return tuple((t, w, w) for t, w in kept.items())


def learn_lexicon(sample: DataFrame, max_terms: int = MAX_TERMS) -> tuple[tuple[str, float, float], ...]:
    """Terms of a bounded labelled sample (``text, label``) with their weights.

    Each term has a weight for itself and one for words an edit away. At most
    ``max_terms`` terms, those with the most toxic documents, are kept: they
    pass through the driver and every worker holds them as a trie.
    """
    scratch = Scratch(sample.sparkSession, "toxic-words")
    # Near copies share their smallest shingle; together they count once.
    words = scratch.keep(sample.mapInArrow(_different_words, "word string, label int, kin long")
                         .distinct().groupBy("word")
                         .agg(F.sum(F.expr("int(label = 1)")).alias("toxic"),
                              F.sum(F.expr("int(label <> 1)")).alias("clean")))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit(STEM))) for n in STEM_LENGTHS]
    precision = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    terms = (words.where(F.length("word") > 2)
             .select(F.explode(F.array_compact(F.array("word", *stems))).alias("term"), "toxic", "clean")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                  F.count("*").alias("words"))
             .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (precision >= MIN_PRECISION))
             .where(~F.endswith("term", F.lit(STEM)) | (F.col("words") >= STEM_WORDS))
             .orderBy(F.desc("toxic"), "term").limit(max_terms).select("term", precision.alias("weight")).collect())
    exact = _shortest({r["term"]: r["weight"] for r in terms})
    near = {r["term"]: r["weight"] for r in
            words.mapInArrow(_near_terms(exact), "term string, toxic long, clean long").where("term is not null")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .select("term", precision.alias("weight")).collect()}
    # Words near a term count only if they are as good a sign as a term has to be.
    return tuple((t, w, n if (n := near.get(t, w)) >= MIN_PRECISION else 0.0) for t, w, _ in exact)


def _scoring(terms):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(terms.value)
        for part in slices(batches):
            scores = [trie.score(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, terms: tuple[tuple[str, float, float], ...]) -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts get the base score.

    Only the text counts. Rows without doc_id are scored too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scoring(shared), "doc_id long, score double")


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    fitted = bucket(F.col("doc_id"), 5) != 0
    return toxicity_scores(docs, learn_lexicon(labelled_sample(docs, labels, "toxic", fitted, SAMPLE_ROWS)))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    scored = _scored(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels")))
    return scored.select("doc_id", (bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents with a score of 0.5 or more go.

    Rows without doc_id stay.
    """
    scored = _scored(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    gone = scored.where("score >= 0.5 and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
