"""Numbering and matching in blocks give the same answers whatever the size of a block."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidemark.operators import diff
from tidemark.operators.ranking import number_rows


@pytest.mark.parametrize("block_bits", [2, 8, 20])
def test_number_rows_matches_python(spark, block_bits):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), o) for o in rnd.sample(range(-50_000, 100_000), 1_000)]
    df = spark.createDataFrame(rows, "g string, o long")
    for group in (["g"], []):
        got = {r.o: r.n for r in number_rows(df, group, "o", "n", block_bits).collect()}
        for g in "ab" if group else [None]:
            ordered = sorted(o for gg, o in rows if g in (gg, None))
            assert [got[o] for o in ordered] == list(range(1, len(ordered) + 1))


def plain_changes(incoming: list[tuple], current: list[tuple]) -> list[tuple]:
    """The change set from lists of (position, content, key) and (entity, version, content, key)."""
    changes, left = [], defaultdict(lambda: ([], []))
    for content in {r[1] for r in incoming} | {r[2] for r in current}:
        new = sorted(r for r in incoming if r[1] == content)
        old = sorted(r for r in current if r[2] == content)
        changes += [(o[0], o[1], n[0], "UNCHANGED") for n, o in zip(new, old)]
        for side, rows in enumerate((new[len(old):], old[len(new):])):
            for r in rows:
                left[r[-1]][side].append(r)
    for new, old in left.values():
        if len(new) == len(old) == 1:
            changes.append((old[0][0], old[0][1], new[0][0], "CORRECTED"))
            continue
        changes += [(None, None, n[0], "NEW_AMBIGUOUS" if old else "NEW") for n in new]
        changes += [(o[0], o[1], None, "DELETED_AMBIGUOUS" if new else "DELETED") for o in old]
    return sorted(changes, key=repr)


@pytest.mark.parametrize("block_bits", [3, 20])
def test_change_set_with_many_copies(spark, block_bits):
    rnd = random.Random(11)
    # One content value holds a third of all rows, and one key half of the rest. Each content has one key.
    contents = ["hot"] * 60 + [f"c{i}" for i in range(120)]
    key = lambda c: "k" if c == "hot" or int(c[1:]) % 2 else f"k{int(c[1:]) // 4}"
    incoming = [(i * 3, c, key(c)) for i, c in enumerate(rnd.choices(contents, k=300))]
    current = [(i + 1, i % 4 + 1, c, key(c)) for i, c in enumerate(rnd.choices(contents, k=280))]
    got = diff.classify(
        spark.createDataFrame(incoming, "row_pos long, content_hash string, key_hash string"),
        spark.createDataFrame(current, "entity_id long, version int, content_hash string, key_hash string"),
        block_bits,
    )
    assert sorted(map(tuple, got.collect()), key=repr) == plain_changes(incoming, current)


def test_copies_are_kept_as_pairs(spark):
    stored = []

    def keep(df):
        stored.append(df.count())
        return df

    # A hundred values with three copies on each side.
    both = spark.range(300).selectExpr("id as row_pos", "id + 1 as entity_id", "1 as version", "cast(id % 100 as string) as content_hash", "'k' as key_hash")
    changes = diff.classify(both.drop("entity_id", "version"), both.drop("row_pos"), keep=keep)
    assert [tuple(r) for r in changes.orderBy("row_pos").collect()] == [(i + 1, 1, i, "UNCHANGED") for i in range(300)]
    assert max(stored) == 300


def test_counting_changes_equals_counting_the_change_set(spark):
    rnd = random.Random(23)
    # The candidate key is part of the content, so each content value has one key.
    key_of = {"a": "x", "b": "x", "c": "y", "d": "y", "e": "x", "f": "y"}

    def rows(n, contents):
        return [(i, c, key_of[c]) for i, c in ((i, rnd.choice(contents)) for i in range(n))]

    schema = "row_pos long, content_hash string, key_hash string"
    old = spark.createDataFrame(rows(300, "abcde"), schema)
    new = spark.createDataFrame(rows(280, "abcdf"), schema)
    full = {r.outcome: r["count"] for r in diff.compare_staged(old, new).groupBy("outcome").count().collect()}
    counted = {r.outcome: r.n for r in diff.count_changes(old, new).collect()}
    assert counted == {o: full.get(o, 0) for o in counted} and len(counted) == 6
    same = {r.outcome: r.n for r in diff.count_changes(old, old).collect()}
    assert same["UNCHANGED"] == 300 and sum(same.values()) == 300
