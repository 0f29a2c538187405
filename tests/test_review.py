"""Values that cleaning doesn't know, and proposals for movements that were left ambiguous."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landing_builder import day, row, snapshots
from tidemark import spec
from tidemark.operators import review
from tidemark.operators.stage import stage_snapshot
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse

HISTORY = "entity_id long, key_hash string, amount decimal(18,2), description string, valid_from int, open_reason string, valid_to int, close_reason string"


def closest_pairs(rows) -> set[tuple[int, int]]:
    """Every movement against every other of its snapshot and key."""
    gone = [(r[6], r[1], r[2], r[0]) for r in rows if r[7] == spec.DELETED_AMBIGUOUS and r[2] is not None]
    come = [(r[4], r[1], r[2], r[0]) for r in rows if r[5] == spec.NEW_AMBIGUOUS and r[2] is not None]

    def choice(one, others):
        distances = [(abs(one[2] - o[2]), o[3]) for o in others if o[:2] == one[:2]]
        nearest = [entity for d, entity in distances if d == min(distances)[0]]
        return nearest[0] if len(nearest) == 1 else None

    return {(g[3], c[3]) for g in gone for c in come if choice(g, come) == c[3] and choice(c, gone) == g[3]}


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_ambiguous_pairs_against_all_pairs(spark, block_bits):
    rng = random.Random(block_bits)
    rows = []
    for entity in range(1, 900):
        # Few amounts for some keys, so that ties are common; entities may be opened and closed ambiguously.
        key = rng.randrange(30)
        amount = None if rng.random() < 0.05 else Decimal(rng.randint(-2 - key * 9, 2 + key * 9)) / 100
        start = rng.randint(0, 2)
        end = start + 1 if rng.random() < 0.6 else None
        close = rng.choice([spec.DELETED_AMBIGUOUS] * 3 + [spec.DELETED]) if end else None
        rows.append((entity, f"k{key}", amount, f"text {entity}", start, rng.choice([spec.NEW_AMBIGUOUS] * 3 + [spec.NEW]), end, close))
    found = review.ambiguous_pairs(spark.createDataFrame(rows, HISTORY), block_bits).collect()
    expected = closest_pairs(rows)
    assert len(expected) > 20 and len(found) == len(expected) and {(r.old_entity, r.new_entity) for r in found} == expected
    of = {r[0]: r for r in rows}
    for r in found:
        assert (r.amount_before, r.description_before, r.amount_after, r.description_after) == (*of[r.old_entity][2:4], *of[r.new_entity][2:4])


def test_ambiguous_pairs_after_an_ingest(spark, scratch):
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, day("ana:10 ana:500 bea:1"), day("ana:11:late ana:480 ana:90 bea:1")), wh)
    pairs = review.ambiguous_pairs(ingest.history_of(wh)).collect()
    assert sorted((r.snapshot_id, r.amount_before, r.amount_after, r.description_after) for r in pairs) == [(1, 10, 11, "late"), (1, 500, 480, None)]


def test_no_history_gives_no_pairs(spark):
    assert review.ambiguous_pairs(spark.createDataFrame([], HISTORY)).count() == 0


def test_unmapped_values_keep_their_spelling(spark, scratch):
    first = [row(date="sin fecha "), row(date=None, fund="Renta  Rara"), row()]
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, first, [row(date=" sin fecha", type=""), row(date=None)]), wh)
    found = {tuple(r) for r in review.unmapped_values(wh.read("raw")).collect()}
    assert found == {("date", "sin fecha", 2, 0, 1), ("date", None, 2, 0, 1), ("fund", "Renta  Rara", 1, 0, 0), ("type", "", 1, 1, 1)}


def test_accuracy_counts_rows_linked_to_themselves(spark):
    def staged(rows):
        raw = spark.createDataFrame([(0, i, *[r[c] for c in spec.RAW_COLUMNS]) for i, r in rows], spec.RAW_SCHEMA)
        return stage_snapshot(raw)

    old = staged(enumerate(day("ana:1 bea:2 cid:3 dan:4 dan:4")))
    # ana's amount changed, cid's row is gone, and so is the first of two equal rows, which leaves its place to the second.
    new = staged([(0, day("ana:9")[0]), (1, day("bea:2")[0]), (4, day("dan:4")[0])])
    names = ["changed", "same", "gone", "gone", "same"]

    def edit_of(position):
        return F.element_at(F.array(*map(F.lit, names)), position.cast("int") + 1)

    found = {tuple(r) for r in review.matching_accuracy(old, new, edit_of).collect()}
    assert found == {("changed", "CORRECTED", 1, 1), ("same", "UNCHANGED", 1, 1), ("gone", "DELETED", 1, 0), ("gone", "UNCHANGED", 1, 0), ("same", "DELETED", 1, 0)}
