"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo ``buckets``: a fixed way to hold rows out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fitted: Column, rows: int) -> DataFrame:
    """About ``rows`` texts with their label: ``text, label``.

    ``fitted`` says which doc_ids may be used. Rows are chosen by a hash of
    the id, so the same ones are chosen whatever the partitioning. Of equal
    texts one is used.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & fitted).select(
        "doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").dropDuplicates(["text"])
