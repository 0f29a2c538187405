"""Removal of repeated passages against a direct search. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import repeated_text
from tidemark.llm.repeated_text import LENGTH, RunIndex, repeated_spans, stretches, without_repeats


def expected(rows: list) -> tuple[list, dict]:
    first: dict[bytes, int] = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1):
            first.setdefault(data[i : i + LENGTH], doc_id)
    out, kept_texts = [], {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if first[data[i : i + LENGTH]] < doc_id:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        kept_texts[doc_id] = kept.decode(errors="ignore")
        out.append((doc_id, len(data), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest()))
    return sorted(out), kept_texts


def corpus(n: int, seed: int) -> list:
    r = random.Random(seed)
    text = lambda k: "".join(r.choices("abé cd🙂 ", k=k))
    passages = [text(r.choice([20, 48, 50, 51, 90, 400])) for _ in range(12)] + ["ab" * 150, "a" * 300]
    rows = [(i * 2, "".join(r.choice(passages) if r.random() < 0.5 else text(r.randint(0, 120)) for _ in range(r.randint(0, 8)))) for i in range(n)]
    return rows + [(i * 2 + 1, r.choice(rows)[1]) for i in range(n // 4)]


@pytest.mark.parametrize(("index_bytes", "index_stretches"), [(1 << 21, 20_000), (2000, 20_000), (2000, 5)])
def test_equals_direct_search(spark, monkeypatch, index_bytes, index_stretches):
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(repeated_text, "INDEX_STRETCHES", index_stretches)
    rows = corpus(150, 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    spans, kept = expected(rows)
    assert sorted(map(tuple, repeated_spans(docs).collect())) == spans
    changed = {d for d, _, removed, _, _ in spans if removed}
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {d: t for d, t in kept.items() if t or d not in changed}


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh ", k=300_000))
    rows = [(1, long, 7, "x"), (2, None, None, "x"), (3, "", 0, "x"), (4, "new " + long[500:900], 404, "x"), (5, "short", 5, "x"), (5, "short", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, content string")
    spans, _ = expected([r[:2] for r in rows])
    assert sorted(map(tuple, repeated_spans(docs).collect())) == spans
    kept = without_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.n_chars) for r in kept.where("n_chars is not null").collect()) == [(1, 7), (3, 0), (4, 4), (5, 5), (5, 5)]
    assert repeated_spans(docs.limit(0)).count() == 0


def test_index_marks_strings_of_smaller_documents():
    a, b = b"x" * 10 + bytes(range(60)), b"y" * 5 + bytes(range(55)) + b"z"
    marks = RunIndex([b, a], np.array([2, 1])).repeated()
    assert [i for i in range(64) if int(marks[0]) >> i & 1] == list(range(5, 11)) and marks[1] == 0


def test_equal_strings_are_filed_together():
    r = random.Random(3)
    passage = bytes(r.choices(range(97, 123), k=80))
    homes = []
    for _ in range(2):
        text = bytes(r.choices(range(97, 123), k=70)) + passage + b"!" * 70
        starts, counts, filed, _ = stretches(text)
        homes.append((np.repeat(filed, counts)[70 : 70 + 31] >> 32).tolist())
    assert homes[0] == homes[1]


def test_different_stretches_have_different_content():
    text = np.random.default_rng(1).integers(97, 123, 6_000_000, dtype=np.uint8).tobytes()
    content = stretches(text)[3]
    assert len(content) > 200_000 and len(np.unique(content)) == len(content)


def test_no_index_holds_a_passage_of_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "INDEX_STRETCHES", 50)
    r = random.Random(6)
    own = lambda: "".join(r.choices("abcdefgh ", k=90))
    passage = own() + own()
    rows = [(i, own() + passage + own()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = []
    grouped = repeated_text._grouped
    monkeypatch.setattr(repeated_text, "_grouped", lambda cut_out: sizes.append(cut_out.count()) or grouped(cut_out))
    assert sorted(map(tuple, repeated_spans(docs).collect())) == expected(rows)[0]
    assert sizes and sizes[0] >= 300


def test_index_sorts_its_suffixes_four_times(monkeypatch):
    # Made-up texts of the longest stretch, of which each two share their first half.
    texts = [bytes([65 + i // 2]) * 42 + bytes([97 + i]) * 42 for i in range(20)]
    sorted_sizes, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **options: sorted_sizes.append(len(values)) or argsort(values, **options))
    index = RunIndex(texts, np.arange(20))
    assert sorted_sizes.count(20 * 85) <= 4
    assert not index.repeated().any()
