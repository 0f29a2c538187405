"""Divergence of sources, against sums over all terms in plain Python. The small texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tidemark.llm.source_divergence import source_divergence


def plain(rows: list[tuple]) -> set[tuple]:
    """Every value from whole numbers, term by term."""
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    found = defaultdict(Counter)
    for lang, _, words in docs:
        found[lang].update(set(words))
    out = set()
    for lang, frequency in found.items():
        kept = sorted(t for t, n in frequency.items() if n >= 3)
        counts = defaultdict(Counter)
        for doc_lang, source, words in docs:
            if doc_lang == lang:
                counts[source].update(w for w in words if frequency[w] >= 3)
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in p:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in p if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if counts[s][t] and p[s][t] > q[t]}
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda i: (-values[i], i.encode()))
                out |= {(lang, s, part, i, values[i], r) for r, i in enumerate(ranked, 1) if part == "pair" or r <= 200}
    return out


def test_small_texts(spark):
    rows = [
        ("en", "a", "One two, TWO three"), ("en", "a", "one two É é"), ("en", "b", "one É four"), ("en", "b", "two [one] É"), ("en", "c", None),
        ("en", None, "two two two"), (None, "a", "x"), (None, "a", "x"), (None, "b", "x y"), ("fr", "a", ""), ("fr", "b", "seul"), ("en", "a", "one two É é"),
    ]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, item string")
    got = [tuple(r) for r in source_divergence(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)
    assert source_divergence(documents.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = [tuple(r) for r in source_divergence(documents).collect()]
    assert len(got) == len(set(got)) and set(got) == plain([tuple(r) for r in documents.select("lang", "source", "text").collect()])
