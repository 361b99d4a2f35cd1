"""Toxicity and quality scores against brute force, and on odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.llm.test_exact_results import prose
from tillroll.llm import byte_bpe, near_dedup, quality, repeated_bytes, sharding, toxicity


def test_line_marginals_match_all_labelings():
    rng = np.random.default_rng(6)
    counts = np.array([1, 5, 3, 1, 7])
    features = rng.normal(size=(counts.sum(), 4))
    field = quality.LineField(np.full(4, 0.1), np.full(4, 2.0), rng.normal(size=4) * 3, alike=1.3)
    good, alike = field.marginals(features, counts)
    scores = ((features - 0.1) / 2.0) @ field.weights
    start = 0
    for n in counts:
        labelings = np.array(list(itertools.product([0, 1], repeat=int(n))))
        same = labelings[:, 1:] == labelings[:, :-1]
        chance = np.exp(labelings @ scores[start:start + n] + field.alike * same.sum(axis=1))
        chance /= chance.sum()
        np.testing.assert_allclose(good[start:start + n], chance @ labelings)
        np.testing.assert_allclose(alike[start + 1:start + n], chance @ same)
        start += n


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def test_text_scores_match_every_word_against_every_term():
    # Made-up terms, long and short, and texts that hold some of them with a letter changed.
    terms = {t: (0.5 + i / 100, 0.4 + i / 100) for i, t in enumerate(dict.fromkeys(prose(41, 40)))}
    trie = toxicity.LexiconTrie(terms)
    for seed in range(40):
        words = prose(42 + seed, 12) + [t[:2] + "x" + t[3:] for t in list(terms)[seed % 20::7]] + list(terms)[seed % 30::11]
        clean = 0.98
        for word in words:
            near = [n for t, (_, n) in terms.items() if len(t) >= toxicity.FUZZY_LENGTH and one_edit_apart(t, word)]
            clean *= 1 - (terms[word][0] if word in terms else max(near, default=0.0))
        assert trie.score(" ".join(words)) == pytest.approx(1 - clean)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and very long texts, repeated rows, and columns that operators name themselves."""
    texts = [(1, None), (2, ""), (3, " \n\n\t"), (4, "\n".join(" ".join(prose(i, 9)) for i in range(3000))), (5, "one line"),
             (5, "one line"), (6, "one line"), (7, "x" * 300_000)]
    return spark.createDataFrame([(*r, 0.5, "x", None) for r in texts],
                                 "doc_id long, text string, score double, label string, n int")


def test_odd_rows_have_scores(spark, odd_docs):
    field = quality.fit_sample(spark.createDataFrame(
        [(" ".join(prose(i, 50)), 1) for i in range(20)] + [("$$ ## 12 " * i, 0) for i in range(20)], "text string, label int"))
    unfitted = quality.fit_sample(spark.createDataFrame([], "text string, label int"))
    terms = (("grumblefoot", 0.9, 0.9),)  # a made-up insult
    for score in (lambda docs: quality.quality_scores(docs, field), lambda docs: quality.quality_scores(docs, unfitted),
                  lambda docs: toxicity.toxicity_scores(docs, terms), lambda docs: toxicity.toxicity_scores(docs, ())):
        found = sorted(map(tuple, score(odd_docs).collect()))
        assert [i for i, _ in found] == [1, 2, 3, 4, 5, 5, 6, 7]
        assert all(0 <= s <= 1 for _, s in found)
        assert found[0][1] == found[1][1] and found[4][1] == found[5][1] == found[6][1]
        assert score(odd_docs.limit(0)).count() == 0
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, label int")) == ()


@pytest.mark.parametrize("operator", [near_dedup.near_duplicates, repeated_bytes.remove_repeated_strings, sharding.shard_documents,
                                      lambda docs: byte_bpe.encode(docs, byte_bpe.read_ranks())])
def test_repeated_rows_each_have_a_result(odd_docs, operator):
    assert sorted(r["doc_id"] for r in operator(odd_docs).select("doc_id").collect()) == [1, 2, 3, 4, 5, 5, 6, 7]
