"""Language identification: held-out accuracy, codes and odd texts. The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_id import PIECE, LanguageModel, all_shares, codewords, fit_language_model, held_out, identify_languages, present_shares, trigram_shares

SYLLABLES = {"xx": ["tho", "ing", "wer", "ath"], "yy": ["éau", "oix", "que", "lle"], "zz": ["sch", "ung", "zei", "ich"]}


def text(language: str, r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[language], k=r.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_held_out_accuracy(spark):
    r = random.Random(1)
    rows = [(i, text(lang := r.choice(list(SYLLABLES)), r, r.randint(2, 60)), lang) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))), 100)
    truth = {i: lang for i, _, lang in rows}
    got = identify_languages(docs.where(held_out(F.col("doc_id"))).drop("lang"), model).collect()
    assert 150 < len(got) < 300
    assert np.mean([truth[x.doc_id] == x.lang_pred for x in got]) > 0.97
    assert all(0 <= x.score <= 1 for x in got)


def test_odd_texts(spark):
    r = random.Random(2)
    rows = [(i, text(lang, r, 30), lang, "clash") for i in range(30) for lang in SYLLABLES]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    odd = [(1, None), (2, ""), (3, "12 %% ½"), (4, "汉字"), (5, text("yy", r, 200_000)), (5, "éau"), (None, "sch")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = [tuple(x)[:2] for x in identify_languages(docs, model).collect()]
    assert {(1, "und"), (2, "und"), (3, "und"), (5, "yy")} < set(got) and len(got) == len(odd)
    assert next(lang for i, lang in got if i == 4) in SYLLABLES
    assert fit_language_model(spark.createDataFrame([(1, None, "xx"), (2, "a", None)], "doc_id long, text string, lang string")) is None
    assert {x.lang_pred for x in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("languages", [["xx", "yy"], ["xx", "yy", "zz"]])
def test_texts_between_two_languages_are_ambiguous(spark, languages):
    r = random.Random(4)
    model = fit_language_model(spark.createDataFrame([(text(lang, r, 30), lang) for _ in range(60) for lang in languages], "text string, lang string"))
    clear = [(i, text(languages[i % len(languages)], r, 4)) for i in range(100)]
    halves = [(i, " ".join(text(lang, r, 60) for lang in r.sample(languages, 2))) for i in range(100, 200)]
    got = identify_languages(spark.createDataFrame(clear + halves, "doc_id long, text string"), model).collect()
    assert np.mean([x.ambiguous for x in got if x.doc_id >= 100]) > 0.9
    assert np.mean([x.ambiguous for x in got if x.doc_id < 100]) < 0.05


def test_copies_count_once_in_training(spark, monkeypatch):
    r = random.Random(5)
    rows = [(text("xx", r, 20), "xx") for _ in range(300)] + [(text("zz", r, 20), "zz")] * 2000
    seen = []
    monkeypatch.setattr(LanguageModel, "fit", lambda shares, languages: seen.extend(languages))
    fit_language_model(spark.createDataFrame(rows, "text string, lang string"), 50)
    assert sorted(seen) == ["xx"] * 50 + ["zz"]


def test_long_texts_are_read_whole():
    r = random.Random(3)
    shares = trigram_shares(text(lang, r, 50) for lang in SYLLABLES)
    model = LanguageModel.fit(shares, list(SYLLABLES))
    texts = ["a", text("xx", r, 10), text("zz", r, PIECE // 4), "", text("yy", r, 5)]
    expected = trigram_shares(texts) @ model.weights[:-1] + model.bias
    assert np.allclose(model.bits(texts), expected, atol=1e-3)


def test_codewords_stay_apart():
    for n in (1, 2, 4, 5, 9, 60):
        code = codewords(n)
        assert len({tuple(c) for c in code.tolist()}) == n
    assert (codewords(60) != codewords(60)[:1]).sum(1)[1:].min() > 10


def test_only_trigrams_that_occur_are_sent_for_fitting():
    r = random.Random(5)
    shares = trigram_shares(["", *[text(lang, r, words) for lang in SYLLABLES for words in (1, 2, 40, 40)]])
    sent = [present_shares(s) for s in shares]
    assert max(map(len, sent)) < shares[0].nbytes / 10
    assert (all_shares(sent) == shares).all()
    assert [s.tobytes() for s in all_shares(sorted(sent))] == sorted(s.tobytes() for s in shares)
