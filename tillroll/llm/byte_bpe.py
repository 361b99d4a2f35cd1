"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one line per token with its bytes in base64
and its rank, which is both its id and its merge priority. Executors build a
``tokenizers`` model from it. Bytes are written as printable characters for
the model and read back through the reversed table, so any text survives the
round trip, also where a token ends inside a character.
"""

from __future__ import annotations

import array
import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tillroll.llm.rolling import flatten, slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_PIECES_KEPT = 150_000
_SLICE_BYTES = 1 << 18


def _byte_characters() -> list[str]:
    """A printable character for every byte: itself where it has one, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


_CHARACTERS = _byte_characters()
_TO_CHARACTERS = dict(enumerate(_CHARACTERS))
_TO_BYTES = {c: b for b, c in enumerate(_CHARACTERS)}


def _written(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_CHARACTERS)


class Codec:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._ranks = ranks
        self._split = regex.compile(PATTERN)
        self._ids: dict[str, bytes] = {}
        written = {rank: _written(token) for token, rank in ranks.items()}
        self._tokens = {rank: bytes(_TO_BYTES[c] for c in text) for rank, text in written.items()}

    @functools.cached_property
    def _model(self) -> Tokenizer:
        # Spark runs a task for every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ranks = self._ranks
        merges = sorted((rank, i, _written(token[:i]), _written(token[i:]))
                        for token, rank in ranks.items() for i in range(1, len(token))
                        if token[:i] in ranks and token[i:] in ranks)
        vocabulary = {_written(token): rank for token, rank in ranks.items()}
        return Tokenizer(models.BPE(vocab=vocabulary, merges=[m[2:] for m in merges],
                                    ignore_merges=True, cache_capacity=0))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        pieces = [self._split.findall(text) for text in texts]
        if len(self._ids) > _PIECES_KEPT:
            self._ids.clear()
        new = list({p for own in pieces for p in own if p not in self._ids})
        found = self._model.encode_batch_fast([_written(p.encode()) for p in new],
                                              add_special_tokens=False)
        self._ids.update((p, array.array("I", e.ids).tobytes()) for p, e in zip(new, found))
        return [b"".join(map(self._ids.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one character of each token.

        A token that holds only part of a character covers that character.
        """
        sizes = [len(self._tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()]
        ends = np.cumsum(sizes, dtype=np.int64)
        leading = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(leading) - 1
        return (character[ends - sizes], character[ends - 1] + 1) if len(ends) else (ends, ends)


@functools.lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _encoding(rank_file, offsets: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file.value)
        for part in slices(batches, size=_SLICE_BYTES):
            texts = part.column("text").fill_null("").to_pylist()
            ids = codec.encode(texts)
            columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array(ids, pa.binary())]
            names = ["doc_id", "n_tokens", "ids"]
            if offsets:
                spans = [codec.offsets(t, x) for t, x in zip(texts, ids)]
                columns += [pa.array([s[k] for s in spans], pa.list_(pa.int64())) for k in (0, 1)]
                names += ["starts", "ends"]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def _decoding(rank_file):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file.value)
        for part in slices(batches, "ids", 4 * _SLICE_BYTES):
            flat, bounds = flatten(part.column("ids"))
            decoded = [codec.decode(flat[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_tokens"), part.column("ids"),
                 pa.array(decoded, pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"])
    return run


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file of under a few megabytes; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, offsets: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for a
    training file. With ``offsets``, ``starts`` and ``ends`` give each
    token's characters. Texts that are null or empty have no tokens; special
    token strings are ordinary text. Rows are neither dropped nor merged, a
    null doc_id included, and other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids binary"
    schema += ", starts array<long>, ends array<long>" if offsets else ""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_encoding(shared, offsets), schema))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        _decoding(shared), "doc_id long, n_tokens long, ids binary, decoded binary")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = read_ranks()
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decode(encoded, ranks).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                         F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: every document's token ids, and the text read back from them."""
    ranks = read_ranks()
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", "n_tokens", "ids", F.decode("decoded", "UTF-8").alias("text"))
