"""Turns the raw ``documents`` table into tokenized training text.

Each stage takes what the one before it kept, written as a Parquet table in
the cluster's shared folder, and returns a table with the columns of
``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_bpe import tokenize
from tillroll.llm.decontaminate import drop_contaminated
from tillroll.llm.line_templates import drop_boilerplate
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.scratch import Scratch
from tillroll.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
