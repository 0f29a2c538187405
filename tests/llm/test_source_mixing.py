"""Raking against a plain calculation, and the shares of a sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.llm.source_mixing import TARGETS, _target_shares, mixing_probabilities, mixture_shares, rake, sample_mixture


def test_rake_reaches_all_targets(spark):
    cells = [("a", "x", "p", 700), ("a", "y", "p", 50), ("b", "x", "q", 100), ("b", "y", "p", 100), ("c", "x", "p", 30), ("c", "y", "q", 20)]
    targets = {"source": {"a": 2, "b": 1, "c": 1}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.7, "q": 0.3}}
    df = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    got = rake(df, targets, tolerance=3e-3).collect()
    for dimension in targets:
        whole = sum(targets[dimension].values())
        for value, weight in targets[dimension].items():
            assert sum(r.tokens * r.factor for r in got if r[dimension] == value) / 1000 == pytest.approx(weight / whole, rel=0.01)


def test_rare_source_reaches_a_high_weight(spark):
    cells = [("rare", "x", "p", 60), ("rare", "y", "p", 40), ("big", "x", "p", 7000), ("big", "y", "p", 2900)]
    df = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    got = rake(df, {"source": {"rare": 1, "big": 1}, "lang": {"x": 0.6, "y": 0.4}, "topic": 1.0}).collect()
    whole = sum(r.tokens * r.factor for r in got)
    assert sum(r.tokens * r.factor for r in got if r.source == "rare") / whole == pytest.approx(0.5, rel=0.01)
    assert sum(r.tokens * r.factor for r in got if r.lang == "y") / whole == pytest.approx(0.4, rel=0.01)


def test_sample_has_the_target_shares(spark):
    n = F.col("id")
    docs = spark.range(12_000).select(
        n.alias("doc_id"), F.lit("one two three four").alias("text"), F.when(n % 3 == 0, "big").otherwise(F.concat(F.lit("s"), n % 10)).alias("source"),
        F.when(F.floor(n / 30) % 5 == 0, "fr").otherwise("en").alias("lang"), F.lit(1).alias("topic"), F.lit(2).alias("probability"),
    )
    kept = sample_mixture(docs, {"source": 0.1, "lang": {"fr": 0.5, "en": 0.5}, "topic": 1.0})
    assert kept.columns == docs.columns
    rows = kept.groupBy("lang").count().collect()
    total = sum(r["count"] for r in rows)
    assert total > 2000 and all(abs(r["count"] / total - 0.5) < 0.04 for r in rows)
    big = kept.where("source = 'big'").count() / total
    assert abs(big - 0.1) < 0.03


def test_no_share_above_its_limit(spark):
    def wanted(limit, *tokens):
        cells = spark.createDataFrame([(f"v{i}", n) for i, n in enumerate(tokens)], "lang string, tokens long")
        return [r.wanted for r in _target_shares(cells, "lang", limit).orderBy("lang").collect()]

    assert wanted(0.5, 90, 6, 4) == pytest.approx([0.5, 0.3, 0.2])
    assert wanted(0.4, 50, 39, 11, 0) == pytest.approx([0.4, 0.4, 0.2, 0])
    assert wanted(0.2, 70, 30) == pytest.approx([0.5, 0.5])
    assert wanted(0.8, 70, 30) == pytest.approx([0.7, 0.3])


def test_conflicting_targets_keep_most_documents(spark):
    n = F.col("id")
    big = n < 4000
    docs = spark.range(12_000).select(
        n.alias("doc_id"), F.lit("one two three four").alias("text"), F.when(big, "big").otherwise(F.concat(F.lit("s"), n % 10)).alias("source"),
        F.when(big | (n < 4004), "fr").otherwise("en").alias("lang"),
    )
    assert sample_mixture(docs).count() > 6000
    shares = {(r.dimension, r.value): r for r in mixture_shares(docs).collect()}
    assert abs(shares["source", "big"].present - 1 / 3) < 1e-6 and shares["source", "s5"].kept > 0.4
    assert abs(sum(r.reached for (d, _), r in shares.items() if d == "source") - 1) < 1e-6


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", "s"), (3, "a b " * 200_000, "en", "s"), (3, "a b " * 200_000, "en", "s"), (None, "x", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing_probabilities(docs).collect()
    assert sorted(r.tokens for r in got) == [0, 0, 1, 400_000, 400_000]
    assert all(0 <= r.probability <= 1 for r in got) and max(r.probability for r in got) == 1
    assert mixing_probabilities(docs.limit(0)).count() == 0
    assert set(TARGETS) == {"source", "lang", "topic"}
