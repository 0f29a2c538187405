"""Near-duplicate groups against all pairs. The texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidemark.llm import jaccard_join
from tidemark.llm.components import connected_components
from tidemark.llm.jaccard_join import CountTree, group_counts, least_overlap, near_duplicates, without_near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list, percent: int = 75) -> list:
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((d, len(s), min(e for (e, _), h in zip(rows, group, strict=True) if h == g)) for (d, _), s, g in zip(rows, sets, group, strict=True))


def corpus(n: int, seed: int) -> list:
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [r.choices(words, k=r.choice([1, 4, 5, 6, 30, 120, 400])) for _ in range(n // 8)]
    passage = r.choices(words, k=40)
    rows = []
    for i in range(n):
        text = list(r.choice(texts))
        for _ in range(r.choice([0, 0, 1, 2, len(text) // 30, len(text) // 12])):
            text[r.randrange(len(text))] = r.choice(words)
        rows.append((i * 3, " ".join(text + (passage if r.random() < 0.3 else []))))
    return rows


@pytest.mark.parametrize("block", [1024, 8])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = corpus(400, block)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_low_threshold_links_sets_of_very_different_size(spark):
    words = [f"v{i}" for i in range(600)]
    rows = [(1, " ".join(words[:124])), (2, " ".join(words[:284])), (3, " ".join(words[284:600]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=40)
    assert sorted(map(tuple, got.collect())) == expected(rows, 40) == [(1, 120, 1), (2, 280, 1), (3, 312, 3)]


def test_large_group_of_differing_copies(spark, monkeypatch):
    """One template with other words in each copy, and a few copies that link to some of the others only."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 32)
    r = random.Random(5)
    template = [f"t{i}" for i in range(200)]
    rows = []
    for i in range(700):
        text = list(template)
        for _ in range(r.choice([1, 2, 3, 4, 5, 6, 9])):
            text[r.randrange(200)] = f"n{i}"
        rows.append((i, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\rTWO"), (6, "É a b c d"), (7, "é a b c d"), (8, long), (9, long + " end"), (9, long + " end"), (10, "a b")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows)
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == [1, 2, 3, 4, 6, 7, 8, 10]
    assert without_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_tree_misses_no_pair():
    r = np.random.default_rng(1)
    base = r.integers(0, 1 << 64, 300, dtype=np.uint64)
    sets = sorted((np.unique(r.choice(base, r.integers(100, 300))) for _ in range(150)), key=len)
    sizes = np.array([len(s) for s in sets])
    tree = CountTree(np.array([group_counts(s, 6) for s in sets]), sizes, 75)
    for x in range(len(sets)):
        linked = {y for y in range(x + 1, len(sets)) if len(np.intersect1d(sets[x], sets[y])) >= least_overlap(sizes[x], sizes[y], 75)}
        assert linked <= set(tree.candidates(x).tolist())


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
