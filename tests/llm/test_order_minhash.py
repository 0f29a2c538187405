"""Order min-hash fingerprints: edits, moves and odd texts. The texts are made up for the test."""

from __future__ import annotations

import random

from tidemark.llm.order_minhash import fingerprint, fingerprinted, likeness


def text(seed: int, words: int = 600) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghié", k=r.randint(2, 9))) for _ in range(words)]


def test_likeness_falls_with_edits():
    likes = {0: [], 6: [], 60: [], 300: []}
    for seed in range(12):
        words, r = text(seed), random.Random(seed)
        for edits, found in likes.items():
            changed = list(words)
            for i in r.sample(range(len(words)), edits):
                changed[i] = "new"
            found.append(likeness(fingerprint(" ".join(words)), fingerprint(" ".join(changed))))
    means = [sum(v) / len(v) for v in likes.values()]
    assert means[0] == 1 > means[1] > 0.8 > means[2] > means[3] and means[3] < 0.3
    assert likeness(fingerprint(" ".join(text(50))), fingerprint(" ".join(text(51)))) < 0.05


def test_order_counts():
    words = text(3)
    moved = words[300:] + words[:300]
    halves = likeness(fingerprint(" ".join(words)), fingerprint(" ".join(moved)))
    assert 0.3 < halves < 0.75


def test_repeats_count():
    assert likeness(fingerprint("la " * 40), fingerprint("la " * 4000)) < 0.5


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a", "x"), (4, "a", "x"), (5, "🙂" * 200_000, "x"), (5, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = fingerprinted(docs)
    assert got.columns == docs.columns
    found = [r.fingerprint for r in got.collect()]
    assert found[0] == found[1] == "0" * 256 and found[2] == found[3] != found[0] and len(set(found)) == 4
    assert likeness(found[0], found[1]) == 1 and likeness(found[0], found[2]) == 0
    assert fingerprinted(docs.limit(0)).count() == 0
