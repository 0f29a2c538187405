"""The corpus pipeline on a few documents. The texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tidemark.llm.shared import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, topic string, content string, marks int"


def documents(spark):
    r = random.Random(4)
    words = {"en": ["the", "thing", "other", "with"], "fr": ["eaux", "oui", "éteint", "que"]}
    prose = lambda lang, k: " ".join(r.choice(words[lang]) + r.choice("abcdefgh") * r.randint(0, 3) for _ in range(k))
    passage = prose("en", 40)
    rows = [(i, prose(lang := r.choice(["en", "fr"]), 80), lang, f"s{i % 4}") for i in range(40)]
    rows += [(100, rows[7][1], "en", "s0"), (101, rows[7][1] + " end", "en", "s0"), (102, passage, "en", "s1"), (103, prose("en", 50) + passage, "en", "s1")]
    rows += [(200, None, "en", "s0"), (201, "", None, None), (202, "123 %%", None, "s2"), (203, "short", None, None), (203, "short", None, None), (None, prose("fr", 30), "fr", "s3")]
    return spark.createDataFrame([(*row, len(row[1] or ""), "x", "y", 1) for row in rows], SCHEMA)


def test_stages_decide_and_keep_the_columns(spark):
    docs = documents(spark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns and after.schema.simpleString() == docs.schema.simpleString(), name
        path = new_folder(spark, "test-pipeline")
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {200, 201, 202} & kept["language ID"].keys() and {100, 203, None} < kept["language ID"].keys()
    assert not {100, 101} & kept["n-gram Jaccard join"].keys() and 7 in kept["n-gram Jaccard join"]
    assert len(kept["suffix-array dedup"][103]) < len(kept["n-gram Jaccard join"][103]) - 100
    assert kept["source mixing"].items() <= kept["suffix-array dedup"].items()
    assert {r.doc_id for r in corpus_pipeline.encode(spark, docs, "").collect()} == kept["source mixing"].keys()


def test_no_documents(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
