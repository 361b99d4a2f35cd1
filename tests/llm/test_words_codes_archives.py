"""Spelling variants, vector codes and web archives against brute force on small made-up rows."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import spellings, vector_codes, web_archive
from tillroll.llm.vector_search import integer_vectors


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.fixture(scope="module")
def word_texts() -> list[tuple[int, str | None]]:
    """Made-up words with misspellings, some far more frequent than others."""
    rng = random.Random(5)
    letters = "abcéß×"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(150)]
    words += [w for v in words[:60] for w in rng.sample(sorted(edits(v, letters)), 3)] + ["x" * 3000, "x" * 2999]
    texts = [(i, " ".join(rng.choices(words, weights=[1 + 900 // (k + 1) for k in range(len(words))], k=300)).title())
             for i in range(120)]
    return [*texts, texts[0], (500, None), (501, ""), (502, "12 34 !"), (503, ("x" * 3000 + "1" + "x" * 2999 + " ") * 6)]


@pytest.mark.parametrize("block_words", [1024, 7])
def test_spelling_forms_match_all_single_edits(spark, word_texts, monkeypatch, block_words):
    monkeypatch.setattr(spellings, "_BLOCK_WORDS", block_words)
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in word_texts], "doc_id long, text string, word string, n int")
    counts: Counter = Counter()
    for i, text in word_texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = "".join(sorted(set("".join(words))))
    near = {w: sorted(edits(w, letters) & words.keys(), key=lambda o: (-words[o], o)) for w in words}
    forms = {w: o[0] if o and words[o[0]] >= 5 * words[w] else None for w, o in near.items()}

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w
    expected = {w: (forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}
    found = spellings.spelling_forms(docs, drop_every=199).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert sum(f is not None for f in forms.values()) > 20


def test_vector_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(600, 12)), np.repeat(rng.normal(size=(1, 12)), 300, axis=0)]).astype(np.float32)
    rows = [(i * 3, v, i % 4 or None) for i, v in enumerate(vectors.tolist())]
    rows += [rows[5], (1, None, 1), (2, [None] * 12, 1), (4, [float("inf")] * 12, 2), (None, [1.0] * 12, 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(integer_vectors(table))
    found = {r["vec_id"]: r for r in codes.collect()}
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    expected = []
    for i in range(4):
        part = whole[:, i * 3:i * 3 + 3]
        entries = part[:256].copy()
        for _ in range(5):
            apart = ((part[:, None] - entries) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            expected_entries = entries.copy()
            for e in np.unique(nearest):
                entries[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        assert (books[i].entries == expected_entries).all()
        expected.append((nearest, apart.min(axis=1)))
    assert len(found) == 900
    for k in range(900):
        assert found[k * 3]["code"] == "".join(f"{nearest[k]:02x}" for nearest, _ in expected)
        assert found[k * 3]["error"] == sum(apart[k] for _, apart in expected)


def test_vector_codes_of_few_short_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [5, 6, 7]), (2, []), (3, [1, 2, 3, 4, 5])], "vec_id long, vector array<long>")
    codes, books = vector_codes.compress_vectors(table)
    assert {r["vec_id"]: r["error"] for r in codes.collect()} == {1: 0, 2: 0, 3: 0} and books[0].entries.shape == (3, 2)
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


@pytest.fixture(scope="module")
def page_rows() -> list[tuple[int, str | None, str | None]]:
    """Made-up pages: copies, odd URLs, null and empty payloads."""
    urls = ["http://www.Shop.example.com:80/a?b=1#top", "https://user@blog.example.com", "no host at all", None,
            "http://[broken/é \r\nX: y", "//example.org/x"]
    rows = [(i, urls[i % 6] if i % 7 else f"http://site{i % 50}.example.com/{i}", f"<p>page {i % 90}</p>\r\n\r\n é") for i in range(400)]
    return [*rows, rows[3], (1000, None, None), (1001, urls[0], ""), (1002, urls[0], "x" * 3_000_000)]


def test_archived_pages_come_back_whole(spark, page_rows, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    pages = spark.createDataFrame([(*r, "x") for r in page_rows], "page_id long, url string, html string, digest string")
    archive = web_archive.WebArchive.write(pages)
    asked = pages.select(web_archive.page_url(F.col("page_id"), F.col("url")).alias("url"))
    found = archive.read(archive.find(asked)).collect()
    assert Counter(r["page_id"] for r in found) == Counter(r[0] for r in page_rows)
    payloads = {i: (html or "").encode() for i, _, html in page_rows}
    stored = {payload: max(i for i in payloads if payloads[i] == payload) for payload in payloads.values()}
    for r in found:
        payload = payloads[r["page_id"]]
        first = stored[payload]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"], r["payload"]) == (
            ("response", None, payload) if first == r["page_id"] else ("revisit", first, None))


def test_one_site_is_found_by_url(spark, page_rows):
    archive = web_archive.WebArchive.write(spark.createDataFrame(page_rows, "page_id long, url string, html string"))
    asked = spark.createDataFrame([("http://www.shop.example.com:80/a?b=1",), ("http://nowhere.example/",), (None,)], "url string")
    expected = [i for i, url, _ in page_rows if url == page_rows[6][1]]
    assert sorted(r["page_id"] for r in archive.find(asked).collect()) == sorted(expected)
    files = glob.glob(archive.folder.removeprefix("file:") + "/*.warc.gz")
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(page_rows)


def test_url_keys_reverse_the_host():
    assert web_archive.url_key("http://user@www.Shop.com:80/a?b#c") == "com,shop,www)/a?b"
    assert web_archive.url_key("https://shop.com") == "com,shop)/"
    assert web_archive.url_key("no host") == ")no host"


def test_empty_tables_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archive = web_archive.WebArchive.write(pages)
    assert archive.read(archive.find(pages.select("url"))).count() == 0
    assert spellings.spelling_forms(spark.createDataFrame([], "doc_id long, text string")).count() == 0
