"""Corpus operations against brute force and exact round trips on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import (byte_bpe, decontaminate, line_templates, near_dedup, passages, quality,
                          repeated_bytes, sharding, toxicity, vector_search)
from tillroll.llm.rolling import slices
from tillroll.llm.scratch import Scratch
from tillroll.llm.shingles import smallest_shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size int"


def prose(seed: int, words: int) -> list[str]:
    """Invented words; no two seeds share a run of five."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeilmnorstuvé", k=rng.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    shared = " ".join(prose(2, 70))
    own = {1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper().lower(), 4: None, 5: "", 6: " \n\t ",
           7: "two words", 8: "two  words", 9: "a" * 900, 10: " ".join(prose(3, 5000)),
           11: f"{' '.join(prose(4, 30))} {shared} {' '.join(prose(5, 30))}",
           12: f"{' '.join(prose(6, 50))} {shared} {' '.join(prose(7, 9))}", 13: "naïve 😀 text\x00 🇫🇷 <|endoftext|>"}
    return own | {20 + i: " ".join(prose(20 + i, 40)) for i in range(20)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names operators use themselves, and nulls in them."""
    return spark.createDataFrame([(i, t, None, None, None, "x", None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    for i in texts:
        linked = [j for j in texts if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
        assert found[i]["component_id"] == min([i, *linked])
        assert found[i]["kept"] == (found[i]["component_id"] == i)


def test_repeated_strings_match_every_window(docs, texts):
    own = {i: (t or "").encode() for i, t in texts.items()}
    windows = Counter(t[k:k + 200] for t in own.values() for k in range(len(t) - 199))
    for row in repeated_bytes.remove_repeated_strings(docs).collect():
        text = own[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if windows[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert row["kept"] == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in row["spans"]) == gone.sum()


def test_repeated_strings_split_frequent_anchors(docs, monkeypatch):
    before = {r["doc_id"]: r["kept"] for r in repeated_bytes.remove_repeated_strings(docs).collect()}
    monkeypatch.setattr(repeated_bytes, "BLOCKS_PER_PART", 1)
    assert {r["doc_id"]: r["kept"] for r in repeated_bytes.remove_repeated_strings(docs).collect()} == before


def smallest_linked(sets: dict[int, set], percent: int) -> dict[int, int]:
    """The smallest id that each set reaches over links, by comparing all pairs."""
    low = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and low[i] != low[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                one, other = sorted((low[i], low[j]))
                low = {k: one if v == other else v for k, v in low.items()}
    return low


@pytest.mark.parametrize("part", [near_dedup.PART_SHINGLES, 20_000])
def test_near_copies_in_a_large_group_are_linked(spark, monkeypatch, part):
    # Made-up texts that share most words, in pairs that are just above the threshold.
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", part)
    rng, base, own = random.Random(8), prose(77, 200), {}
    for i in range(150):
        common = {at: f"w{i}x{at}" for at in rng.sample(range(200), 4)}
        for k in range(2):
            edits = common | {at: f"v{i}x{k}" for at in rng.sample(range(200), 1)}
            own[i + 150 * k] = " ".join(edits.get(at, w) for at, w in enumerate(base))
    docs = spark.createDataFrame(list(own.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert found == smallest_linked({i: shingles(t) for i, t in own.items()}, 85)


def test_similar_sets_in_a_crowded_bucket_are_linked(spark):
    # Made-up sets in pairs; all share a core, and all are in one bucket.
    rng = np.random.default_rng(3)
    core, sets = rng.integers(0, 1 << 63, 60, np.uint64), {}
    for i in range(150):
        common = rng.integers(0, 1 << 63, 31, np.uint64)
        for k in range(2):
            sets[i + 150 * k] = np.unique(np.concatenate([core, common, rng.integers(0, 1 << 63, 9, np.uint64)]))
    rows = [(i, s.tobytes(), near_dedup.signature(s).tolist()) for i, s in sets.items()]
    table = spark.createDataFrame(rows, "id long, shingles binary, signature array<int>")
    join = near_dedup.SetJoin(
        Scratch(spark, "bucket"), lambda ids: table.select("id", "shingles").join(ids.withColumnRenamed("doc_id", "id"), "id", "left_semi"),
        table.select("id", "signature"), 80)
    links = join.links(table.select(F.lit(1).cast("long").alias("node"), "id")).collect()
    assert {tuple(sorted((r["a"], r["b"]))) for r in links} == {(i, i + 150) for i in range(150)}


def test_small_tables_are_written_by_few_tasks(spark):
    # Made-up texts: pairs that differ in their last word.
    rows = [(2 * i + k, " ".join([*prose(900 + i, 40), f"end{k}"])) for i in range(30) for k in range(2)]
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, earlier = {k: spark.conf.get(k) for k in settings}, set(os.listdir(root))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = near_dedup.near_duplicates(table).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r["doc_id"] for r in found if r["kept"]} == {2 * i for i in range(30)}
    folder, = (f for f in set(os.listdir(root)) - earlier if f.startswith("near-dedup-"))
    files = [sum(f.startswith("part-") for f in names) for _, _, names in os.walk(f"{root}/{folder}")]
    assert max(files) == 1


def test_passages_in_the_middle_of_lines_are_found(docs):
    found = repeated_passages = passages.repeated_passages(docs).collect()
    inline = {r["doc_id"]: r for r in found if r["doc_id"] in (11, 12)}
    assert set(inline) == {11, 12} and inline[12]["removed"] and not inline[11]["removed"]
    assert {r["doc_id"] for r in repeated_passages} == {1, 2, 3, 11, 12}


def test_most_altered_passages_meet_under_a_frequent_phrase(spark):
    # Made-up lines that all begin with the same phrase; each comes once more with another last word.
    phrase = prose(60, 5)
    own = {i + 300 * k: " ".join([*phrase, *prose(8000 + i, 6), f"end{k}"]) for i in range(300) for k in range(2)}
    found = passages.repeated_passages(spark.createDataFrame(list(own.items()), "doc_id long, text string"), threshold=75, min_words=10)
    first = {r["doc_id"]: r["first_doc_id"] for r in found.collect()}
    sets = {i: shingles(t) for i, t in own.items()}
    pairs = [(i, j) for i in own for j in own if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    assert len(pairs) == 300 and all(first[i] == i % 300 for i in first)
    assert sum(first.get(i) == i and first.get(j) == i for i, j in pairs) >= 0.98 * len(pairs)


def test_passages_go_on_over_blank_lines(spark):
    lines = "\r\n\r\n".join(" ".join(prose(8500 + i, 6)) for i in range(2))
    docs = spark.createDataFrame([(1, lines), (2, lines)], "doc_id long, text string")
    found = {r["doc_id"]: (r["start"], r["end"], r["words"])
             for r in passages.repeated_passages(docs, min_words=12).collect()}
    assert found == dict.fromkeys((1, 2), (0, len(lines.encode()), 12))


def test_shards_are_even_and_keep_equal_texts_together(docs, texts, spark):
    many = docs.select("doc_id", "text").unionByName(
        spark.range(100, 160).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text")))
    rows = sharding.shard_documents(many).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        text = (texts.get(r["doc_id"], "the same") or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert len(rows) == many.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_benchmark_passages_with_edits_are_found(spark):
    passage = " ".join(prose(50, 40))
    altered = passage[:50] + "#" + passage[51:100] + passage[102:160] + "zz" + passage[160:]
    docs = spark.createDataFrame(
        [(1, f"{' '.join(prose(51, 60))} {passage} end"), (2, f"start {altered} {' '.join(prose(52, 60))}"),
         (3, passage[:60] + " ".join(prose(53, 50))), (4, None), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, passage), (10, None), (11, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1]["edits"] == 0 and 0 < found[2]["edits"] <= 5
    text = f"{' '.join(prose(51, 60))} {passage} end"
    assert text[found[1]["start"]:found[1]["end"]] == passage


def test_groups_that_fit_a_shard_are_not_split(spark):
    # One text holds a third of the rows, all others come five times.
    rows = [(i, "the same") for i in range(1000)] + [(1000 + i, f"text {i % 400}") for i in range(2000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    shards: dict[str, set[int]] = {}
    own = dict(rows)
    for r in placed:
        shards.setdefault(own[r["doc_id"]], set()).add(r["shard"])
    assert Counter(r["shard"] for r in placed) == dict.fromkeys(range(8), 375)
    assert all(len(s) == 1 for text, s in shards.items() if text != "the same")


def fewest_edits(passage: str, text: str) -> int:
    """Edits between ``passage`` and the stretch of ``text`` nearest to it, by full alignment."""
    cost = [0] * (len(text) + 1)
    for i, own in enumerate(passage, 1):
        following = [i]
        for j, other in enumerate(text):
            following.append(min(cost[j] + (own != other), cost[j + 1] + 1, following[j] + 1))
        cost = following
    return min(cost)


def test_benchmark_passages_match_full_alignment(spark):
    rng = random.Random(4)
    items = {i: " ".join(prose(400 + i, n))[:n * 6] for i, n in enumerate([2, 3, 4, 9, 15, 25])}
    own: dict[int, str] = {}
    for i, passage in items.items():
        for edits in range(0, 2 + int(len(passage) * 0.11)):
            altered = list(passage)
            for _ in range(edits):  # made-up typing errors
                at = rng.randrange(len(altered))
                altered[at:at + 1] = rng.choice([["#"], [], ["#", altered[at]]])
            own[100 * i + edits] = f"{' '.join(prose(450 + i, edits))} {''.join(altered)} {' '.join(prose(470 + i, 3))}"
    docs = spark.createDataFrame([*own.items(), (0, own[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    near = {(d, i) for d, text in own.items() for i, passage in items.items()
            if fewest_edits(passage, text) <= (int(len(passage) * 0.08) if len(passage) >= 23 else 0)}
    for part_bytes in (decontaminate.PART_BYTES, 100):
        found = [(r["doc_id"], r["item_id"]) for r in
                 decontaminate.benchmark_matches(docs, benchmark, part_bytes=part_bytes).collect()]
        assert set(found) == near and found.count((0, 0)) == 2


def test_short_benchmark_items_are_found_where_equal(spark):
    items = {n: "".join(prose(90 + n, 12))[:n] for n in (8, 10, 15, 20, 22, 23, 30)}
    docs = spark.createDataFrame([(n, f"{'x ' * n}{t} end") for n, t in items.items()], "doc_id long, text string")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in found.collect()} == {
        (n, n, 2 * n, 3 * n) for n in items}


def test_vector_search_matches_full_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 12)).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12)]
    table = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.top_k(table, table.where("vec_id % 100 = 0"), 10).collect()
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int)
    for query in range(0, 400, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(i, scores[i]) for i in best]


def test_large_scores_are_exact(spark):
    rng = np.random.default_rng(8)
    whole = rng.integers(-(1 << 30), 1 << 30, (300, 8))
    whole[1::2] = whole[::2] + rng.integers(0, 2, (150, 8))  # pairs whose scores differ in the last digits
    table = spark.createDataFrame([(i, v) for i, v in enumerate(whole.tolist())], "vec_id long, vector array<long>")
    for r in vector_search.top_k(table, table.where("vec_id < 3"), 1).collect():
        scores = [(-sum(a * b for a, b in zip(v, whole[r["query_id"]].tolist())), i)
                  for i, v in enumerate(whole.tolist()) if i != r["query_id"]]
        assert (-r["score"], r["vec_id"]) == min(scores)


def test_encoding_equals_tiktoken_and_decodes(docs, texts):
    import base64

    import tiktoken

    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks, offsets=True)
    for r in encoded.collect():
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert len(r["starts"]) == r["n_tokens"] and (not text or r["ends"][-1] == len(text))
    for r in byte_bpe.decode(encoded, ranks).collect():
        assert hashlib.sha256(r["decoded"]).digest() == hashlib.sha256((texts[r["doc_id"]] or "").encode()).digest()


def test_recurring_templates_go_and_copies_stay(spark):
    lines = [(i, f"{' '.join(prose(100 + i, 20))}\nPosted by user{i} on page {i} of this site\nanother {i}x")
             for i in range(30)]
    copies = [(100 + i, "\n".join(" ".join(prose(7000 + k, 12)) for k in range(3))) for i in range(30)]
    docs = spark.createDataFrame([*lines, *copies, (500, None), (501, "")], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert set(found) == {*range(30), *dict(copies), 500, 501}
    assert all("Posted by" not in found[i][0] and f"another {i}x" in found[i][0] and found[i][1] for i in range(30))
    assert {i: t for i, t in found.items() if i >= 30} == {i: (t, 0) for i, t in [*copies, (500, None), (501, "")]}


def test_similar_lines_of_few_documents_stay(spark):
    docs = spark.createDataFrame(
        [(i, "\n".join([*prose(600 + i, 30), *(f"Chapter {n} of book {n}{i} about {w}" for n, w in enumerate(prose(650 + i, 12)))]))
         for i in range(2)], "doc_id long, text string")
    assert {(r["doc_id"], r["text"], r["n_dropped"]) for r in line_templates.drop_recurring_lines(docs).collect()} \
        == {(r["doc_id"], r["text"], 0) for r in docs.collect()}


def test_copies_of_one_text_count_once(spark):
    footer = "Read more about our shop in the news"
    copied = "\n".join([*(" ".join(prose(700 + k, 12)) for k in range(6)), footer])
    rows = [(i, f"{' '.join(prose(750 + i, 60))}\n{footer}") for i in range(60)]
    rows += [(100 + i, copied if i % 3 else copied.replace(prose(702, 12)[4], f"changed{i}")) for i in range(70)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: t.removesuffix("\n" + footer) for i, t in rows}


def test_repeated_rows_stay_repeated(spark):
    rows = [(i, f"{' '.join(prose(900 + i, 30))}\nAll rights reserved by us", None, 7) for i in range(30)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "x", "gone", 1), (40, None, "gone", 0)],
                                 "doc_id long, text string, gone string, n_chars int")
    kept = line_templates.drop_boilerplate(spark, docs, "").collect()
    assert len(kept) == 33 and sum(r["doc_id"] == 0 for r in kept) == 2
    assert all("reserved" not in (r["text"] or "") for r in kept)


def test_short_recurring_lines_go(spark):
    docs = spark.createDataFrame([(i, f"Read more\n\n{' '.join(prose(9000 + i, 20))}\nMenu") for i in range(30)],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {i: f"\n{' '.join(prose(9000 + i, 20))}" for i in range(30)}


def test_misspelled_terms_count_and_quotations_count_less():
    # Made-up insults, for this test only.
    trie = toxicity.LexiconTrie({"grumblefoot": (0.95, 0.9), "snorv*": (0.95, 0.9)})
    assert trie.score("you grumblefoot") > 0.9 and trie.score("you grumblfoot") > 0.8
    assert trie.score("snorvish people") > 0.9
    assert trie.score('he said "grumblefoot" and left') < 0.5
    assert trie.score("a calm sentence") < 0.1 and trie.score("") < 0.1
    assert trie.score("he said you are a grumblefoot and that’s it") > 0.9
    assert trie.score('"hello" you grumblefoot "bye"') > 0.9 and trie.score("a 5\" grumblefoot, 6\" tall") > 0.9
    assert trie.score("they wrote « grumblefoot »") < 0.5 and trie.score("the word ‘grumblefoot’ isn’t nice") < 0.5


def test_terms_match_every_edit_distance():
    # Made-up words; the trie must accept what a full alignment puts within one edit.
    terms = [w for w in prose(31, 60) if len(w) >= toxicity.FUZZY_LENGTH]
    trie = toxicity.LexiconTrie({t: (0.95, 0.9) for t in terms})
    rng = random.Random(5)
    for word in [w for t in terms for w in (t, t[1:], t[:-1], t + "z", t[0] + "q" + t[2:], "".join(rng.sample(t, len(t))))]:
        near = any(abs(len(t) - len(word)) < 2 and whole_distance(t, word) < 2 for t in terms)
        assert (trie.near(word) is not None) == near


def whole_distance(a: str, b: str) -> int:
    cost = list(range(len(b) + 1))
    for i, own in enumerate(a, 1):
        following = [i]
        for j, other in enumerate(b):
            following.append(min(cost[j] + (own != other), cost[j + 1] + 1, following[j] + 1))
        cost = following
    return cost[-1]


@pytest.mark.parametrize("label,scores", [("toxic", toxicity.toxic_documents), ("quality", quality.document_quality)])
def test_held_out_labels_are_predicted(spark, data_root, label, scores):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = (scores(spark, folder).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
             .agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0])
    assert right > 0.95


def test_empty_tables_give_no_rows(no_docs, spark):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (near_dedup.near_duplicates(no_docs), repeated_bytes.remove_repeated_strings(no_docs),
                  passages.repeated_passages(no_docs), sharding.shard_documents(no_docs),
                  decontaminate.benchmark_matches(no_docs, benchmark), line_templates.drop_recurring_lines(no_docs),
                  byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks)):
        assert found.count() == 0


def test_a_large_batch_is_hashed_in_small_parts():
    """Python workers live on between tasks and keep the memory that their largest part took."""
    batch = pa.RecordBatch.from_pydict({"text": ["some made-up words " * 50] * 4000})
    tracemalloc.start()
    for part in slices(iter([batch])):
        smallest_shingles(part.column("text"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20e6
