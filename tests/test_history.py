"""End-to-end cases: snapshots in, summary and history out."""

from __future__ import annotations

import pytest

from landing_builder import day, file_name, landing, row, snapshots
from tidemark.operators import checks
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse


def run(spark, scratch, land):
    wh = Warehouse(spark, scratch)
    summary = {r.snapshot_id: r.asDict() for r in ingest.incremental_ingest(spark, land, wh).collect()}
    return wh, summary


def counts(s):
    return tuple(s[k] for k in ["unchanged", "corrected", "new", "deleted", "new_ambiguous", "deleted_ambiguous"])


def hist_rows(wh):
    return sorted(
        (r.entity_id, r.version, r.customer_id, r.amount, r.valid_from, r.source_pos, r.open_reason, r.valid_to, r.close_reason)
        for r in ingest.history_of(wh).collect()
    )


# The first day, the second day, and how many rows of the second day's comparison are unchanged,
# corrected, new, deleted, ambiguously new and ambiguously deleted.
TRANSITIONS = {
    "nothing happens": ("ana:10 bea:20", "bea:20 ana:10", (2, 0, 0, 0, 0, 0)),
    "a copy stays a copy": ("ana:10 ana:10 ana:10", "ana:10 ana:10 ana:10", (3, 0, 0, 0, 0, 0)),
    "a copy more": ("ana:10", "ana:10 ana:10", (1, 0, 1, 0, 0, 0)),
    "amount and text change": ("ana:10:a bea:20:b", "ana:11:a bea:20:c", (0, 2, 0, 0, 0, 0)),
    "one of two changes": ("ana:10 ana:20", "ana:20 ana:30", (1, 1, 0, 0, 0, 0)),
    "two candidates for one": ("ana:10 ana:20", "ana:30", (0, 0, 0, 0, 1, 2)),
    "one candidate for three": ("ana:10", "ana:30 ana:40 ana:50", (0, 0, 0, 0, 3, 1)),
    "everything at once": ("ana:1 bea:2 cid:3 dan:4 dan:5", "ana:1 bea:9 eva:3 dan:6 dan:7", (1, 1, 1, 1, 2, 2)),
    "the first rows": ("", "ana:10 bea:10", (0, 0, 2, 0, 0, 0)),
}


@pytest.mark.parametrize("case", TRANSITIONS)
def test_outcomes_between_two_days(spark, scratch, case):
    before, after, expected = TRANSITIONS[case]
    wh, s = run(spark, scratch, snapshots(spark, day(before), day(after)))
    assert counts(s[1]) == expected
    assert ingest.history_of(wh).where("is_current").count() == len(after.split())


def test_history_tells_how_each_version_began_and_ended(spark, scratch):
    wh, _ = run(spark, scratch, snapshots(spark, day("cid:7 cid:7 ana:1"), day("ana:2 cid:7"), day("bea:5 cid:7")))
    assert [(r[0], r[1], r[2], int(r[3]), *r[4:]) for r in hist_rows(wh)] == [
        (1, 1, "cid", 7, 0, 0, "NEW", None, None),
        (2, 1, "cid", 7, 0, 1, "NEW", 1, "DELETED"),
        (3, 1, "ana", 1, 0, 2, "NEW", 1, "CORRECTED"),
        (3, 2, "ana", 2, 1, 0, "CORRECTED", 2, "DELETED"),
        (4, 1, "bea", 5, 2, 0, "NEW", None, None),
    ]


def test_null_key_fields_match_and_key_edits_are_delete_plus_insert(spark, scratch):
    land = snapshots(
        spark,
        [row(commercial_name=None, amount=1.0), row(id_cliente="B", product="CDT")],
        [row(commercial_name=None, amount=2.0), row(id_cliente="B", product="ETF")],
    )
    _, s = run(spark, scratch, land)
    assert counts(s[1]) == (0, 1, 1, 1, 0, 0)


def test_spelling_changes_are_unchanged(spark, scratch):
    land = snapshots(spark, [row(type="entrada", fund="xx")], [row(type="IN", fund="yy")])
    _, s = run(spark, scratch, land)
    assert counts(s[1]) == (1, 0, 0, 0, 0, 0)


def test_empty_snapshot_deletes_all_and_a_return_is_a_new_entity(spark, scratch):
    land = snapshots(spark, [row()], [], [row()])
    wh, s = run(spark, scratch, land)
    assert counts(s[1]) == (0, 0, 0, 1, 0, 0) and s[1]["n_rows"] == 0
    assert counts(s[2]) == (0, 0, 1, 0, 0, 0)
    current = ingest.history_of(wh).where("is_current").collect()
    assert [r.entity_id for r in current] == [2]


def test_correction_back_and_forth_makes_three_versions(spark, scratch):
    land = snapshots(spark, [row(amount=100.0)], [row(amount=150.0)], [row(amount=100.0)])
    wh, _ = run(spark, scratch, land)
    h = ingest.history_of(wh).orderBy("version").collect()
    assert [(r.entity_id, r.version, r.valid_from, r.valid_to) for r in h] == [(1, 1, 0, 1), (1, 2, 1, 2), (1, 3, 2, None)]


def test_a_folder_is_taken_up_where_it_was_left(spark, scratch):
    files = {file_name(4): day("ana:1"), file_name(6): day("ana:1 bea:2")}
    wh, _ = run(spark, scratch, landing(spark, files))
    ledger = sorted(map(tuple, wh.ledger().collect()))
    run(spark, scratch, landing(spark, files))
    assert sorted(map(tuple, wh.ledger().collect())) == ledger
    run(spark, scratch, landing(spark, files | {file_name(7): day("bea:2")}))
    assert wh.committed_ids() == [4, 6, 7]


def test_an_id_below_a_loaded_one_stops_the_run(spark, scratch):
    wh, _ = run(spark, scratch, landing(spark, {file_name(5): day("ana:1")}))
    with pytest.raises(ingest.IngestError, match="id order"):
        run(spark, scratch, landing(spark, {file_name(5): day("ana:1"), file_name(3): day("bea:1"), file_name(8): []}))
    assert wh.committed_ids() == [5]


def test_an_id_delivered_twice_with_other_bytes_stops_the_run(spark, scratch):
    files = {file_name(1): day("ana:1"), file_name("01"): day("ana:2"), "notes.parquet": day("bea:1"), file_name(2): []}
    with pytest.raises(ingest.IngestError, match="other bytes"):
        run(spark, scratch, landing(spark, files))
    assert len(Warehouse(spark, scratch).committed_ids()) == 1


def test_ids_ten_after_two_and_gaps_allowed(spark, scratch):
    land = landing(spark, {file_name(10): [row(amount=2.0)], file_name(2): [row()]})
    _, s = run(spark, scratch, land)
    assert sorted(s) == [2, 10]


def test_failed_snapshot_leaves_nothing_and_retry_succeeds(spark, scratch):
    good = snapshots(spark, [row()], [row(amount=5.0)])
    wh = Warehouse(spark, scratch)
    with pytest.raises(ingest.StopRequested):
        ingest.incremental_ingest(spark, good, wh, stop_at=(1, "current"))
    assert wh.committed_ids() == [0]
    assert wh.read("opened").where("snapshot_id = 1").count() == 0
    ingest.incremental_ingest(spark, good, wh)
    assert wh.committed_ids() == [0, 1]
    other = Warehouse(spark, scratch + "-clean")
    ingest.incremental_ingest(spark, good, other)
    assert hist_rows(wh) == hist_rows(other)


def test_overflowing_amount_fails_its_snapshot(spark, scratch):
    land = snapshots(spark, [row()], [row(amount=1e17)])
    wh = Warehouse(spark, scratch)
    with pytest.raises(Exception, match="too large"):
        ingest.incremental_ingest(spark, land, wh)
    assert wh.committed_ids() == [0]


def test_checks_pass_after_a_run(spark, scratch):
    land = snapshots(spark, [row(), row(), row(amount=3.0)], [row(), row(amount=4.0), row(id_cliente="X")])
    wh, _ = run(spark, scratch, land)
    h = ingest.history_of(wh)
    ids = wh.committed_ids()
    assert all(r.ok for r in checks.multiset_equal(wh.read("staged"), h, ids).collect())
    assert all(r.ok for r in checks.open_version_counts(h, wh.read("summary")).collect())
    assert all(r.violations == 0 for r in checks.history_ranges(h).collect())
    assert all(r.incoming_ok and r.previous_ok for r in checks.balance(wh.read("summary")).collect())


def test_corrections_by_field(spark, scratch):
    from tidemark.operators import reports

    land = snapshots(
        spark,
        [row(id_cliente="A", amount=1.0), row(id_cliente="B", description="x"), row(id_cliente="C", amount=3.0, description="y")],
        [row(id_cliente="A", amount=2.0), row(id_cliente="B", description="z"), row(id_cliente="C", amount=4.0, description=None)],
    )
    wh, _ = run(spark, scratch, land)
    r = reports.corrections_by_field(ingest.history_of(wh)).collect()
    assert [(x.snapshot_id, x.corrections, x.amount_only, x.description_only, x.both) for x in r] == [(1, 3, 1, 1, 1)]


def test_state_as_of_across_gaps(spark, scratch):
    from tidemark.operators import history

    land = landing(spark, {file_name(2): [row(amount=1.0), row(amount=2.0)], file_name(10): [row(amount=1.0)]})
    wh, _ = run(spark, scratch, land)
    h = ingest.history_of(wh)

    def amounts(k):
        return sorted(float(r.amount) for r in history.state_as_of(h, k).collect())

    assert amounts(1) == []
    assert amounts(2) == amounts(5) == amounts(9) == [1.0, 2.0]
    assert amounts(10) == amounts(99) == [1.0]


def test_current_layer_equals_current_state_from_history(spark, scratch):
    from tidemark.operators import history

    land = snapshots(spark, [row(), row(), row(amount=3.0)], [row(), row(amount=4.0), row(id_cliente="X")], [row(amount=4.0)])
    wh, _ = run(spark, scratch, land)
    from_layer = sorted((tuple(r) for r in wh.current_state().collect()), key=repr)
    from_history = sorted((tuple(r) for r in history.current_state(ingest.history_of(wh)).collect()), key=repr)
    assert from_layer == from_history
