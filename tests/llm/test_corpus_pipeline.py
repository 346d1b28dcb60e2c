"""The whole pipeline on small odd rows, stage by stage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm.common import saved


def corpus(spark):
    rng = random.Random(8)
    sounds = {"en": ["the", "ing", "wh", "er"], "de": ["sch", "ung", "ein", "der"]}
    prose = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(80))
    rows = [(i, "\n".join(prose(lang) for _ in range(4)), lang, f"src{i % 3}") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[0][1], "en", "src0"), (101, rows[1][1] + " more", "de", None), (102, None, None, None), (103, "", "en", "src1"), (104, "12 34", "en", "src1")]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string").withColumn("doc_key", F.lit(7)).withColumn("language", F.lit("x"))


def test_stages(spark):
    docs, kept = corpus(spark), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
    assert kept["language ID"] == {*range(80), 100, 101}
    assert kept["line dedup"] == {*range(80), 101}
    assert set(range(80)) >= kept["SimHash near-dedup"] - {101} and len(kept["SimHash near-dedup"]) >= 79
    assert kept["mixing sources"] <= kept["SimHash near-dedup"] and kept["packing"] == kept["mixing sources"]


def test_empty_table(spark):
    docs = corpus(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, ""), "stage")
        assert docs.count() == 0


def test_near_duplicates_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(None, text), (None, text), (None, text + " more"), (None, "other words here"), (7, "x y z"), (3, "x y z"), (3, "x y z"), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.text[:5], r.doc_id) for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert got == [("other", None), ("w0 w1", None), ("x y z", 3)]
