"""The corpus pipeline on the small tables, its stages in order."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_exact_results import prose


def test_stages_keep_the_columns_and_drop_only_what_they_name(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, kept, folder)
        if name != "tokenization":
            assert rows.columns == docs.columns
        assert 0.8 * kept.count() <= rows.count() <= kept.count()
        kept = rows


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    # Made-up texts: one invented insult, one footer, one copy and one benchmark passage.
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    footer = "Read more about our shop today"
    passage = " ".join(prose(3000, 40))
    clean = {i: " ".join(prose(3100 + i, 60)) for i in range(1, 41)}
    toxic = {i: " ".join([*prose(3200 + i, 30), "grumblefoot", *prose(3300 + i, 30)]) for i in range(100, 130)}
    texts = {i: f"{t}\n{footer}" for i, t in clean.items()} | toxic
    texts[200] = f"{clean[7]} again\n{footer}"
    texts[201] = f"{' '.join(prose(3400, 60))} {passage} {' '.join(prose(3401, 60))}"
    rows = [(i, t, "xx", "made up", len(t)) for i, t in texts.items()] + [(300, None, None, None, None), (301, "", None, None, 0)]
    tables = {"documents": spark.createDataFrame(rows, schema),
              "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        if name != "tokenization":
            assert docs.schema.names == tables["documents"].columns
        found = docs.collect()
        kept[name] = {r["doc_id"]: r["text"] for r in found}
        assert len(found) == len(kept[name])
        docs = spark.createDataFrame(found, docs.schema)
    assert set(kept["toxicity"]) == {*texts, 300, 301} - set(toxic)
    assert set(kept["line dedup"]) == set(kept["toxicity"])
    assert {i: kept["line dedup"][i] for i in clean} == clean
    assert set(kept["near dedup"]) == set(kept["toxicity"]) - {200}
    assert kept["decontamination"] == clean | {300: None, 301: ""}
    assert kept["tokenization"] == clean | {300: "", 301: ""}


def test_stages_take_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
