"""Layers whose columns change between snapshots, and files that cover only recent dates."""

from __future__ import annotations

import pytest

from landing_builder import day, file_name, landing, row, snapshots
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse


def _rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_a_column_is_added_between_snapshots(spark, scratch):
    days = [[row(id_cliente="ana", fund=" balanceado"), row(id_cliente="bea")], [row(id_cliente="ana", fund="BALANCEADO"), row(id_cliente="cid", fund="Otro ")]]
    wh, plain = Warehouse(spark, f"{scratch}/added"), Warehouse(spark, f"{scratch}/plain")
    ingest.incremental_ingest(spark, snapshots(spark, days[0]), wh)
    before = wh.pinned()
    wh.add_column("fund_as_sent", "fund")
    assert [r.fund_as_sent for r in wh.current_state().collect()] == [None, None]
    ingest.incremental_ingest(spark, snapshots(spark, *days), wh)
    ingest.incremental_ingest(spark, snapshots(spark, *days), plain)
    assert wh.snapshots[0] == before.snapshots[0]
    # ana's movement is unchanged, so its version keeps what it was opened with.
    assert {(r.customer_id, r.fund_as_sent) for r in ingest.history_of(wh).collect()} == {("ana", None), ("bea", None), ("cid", "Otro ")}
    assert {(r.snapshot_id, r.fund_as_sent) for r in wh.read("staged").collect()} == {(0, None), (1, "BALANCEADO"), (1, "Otro ")}
    assert _rows(ingest.history_of(wh).drop("fund_as_sent")) == _rows(ingest.history_of(plain))
    assert "fund_as_sent" not in before.current_state().columns
    assert "fund_as_sent" in wh.fork("copy").current_state().columns
    for name, raw in (("fund_as_sent", "fund"), ("fund", "fund"), ("other", "no such column")):
        with pytest.raises(ValueError):
            wh.add_column(name, raw)


def test_files_of_recent_dates_leave_older_movements_open(spark, scratch):
    def dated(*movements):
        return [row(id_cliente=c, date=d) for c, d in movements]

    full = dated(("old", "2025-01-01"), ("undated", "n/a"), ("ana", "2025-03-09"), ("bea", "2025-03-10"))
    second = dated(("bea", "2025-03-10"), ("cid", "2025-03-11"))
    third = dated(("cid", "2025-03-11"), ("dan", "2025-03-12"))
    files = snapshots(spark, full, second, third, [])
    wh = Warehouse(spark, f"{scratch}/recent")
    assert [o.outcome for o in ingest.try_files(wh, files, ingest.manifest_files(files), covered_days=2)] == ["LOADED"] * 4
    # ana's date is not covered by the second file, and bea's not by the third; an empty file covers nothing.
    assert sorted(r.customer_id for r in wh.current_state().collect()) == ["ana", "bea", "cid", "dan", "old", "undated"]
    rebuilt = ingest.rebuild_from_raw(spark, wh, Warehouse(spark, f"{scratch}/rebuilt"))
    assert _rows(rebuilt) == _rows(ingest.history_of(wh))
    gone = landing(spark, {file_name(4): dated(("dan", "2025-03-12"))})
    ingest.try_files(wh, gone, ingest.manifest_files(gone), covered_days=2)
    assert sorted(r.customer_id for r in wh.current_state().collect()) == ["ana", "bea", "dan", "old", "undated"]


def test_a_file_with_dates_that_it_does_not_cover_is_rejected(spark, scratch):
    files = snapshots(spark, day("ana:1"), [row(date="2025-03-10"), row(date="2025-01-10")])
    wh = Warehouse(spark, scratch)
    outcomes = ingest.try_files(wh, files, ingest.manifest_files(files), covered_days=2)
    assert [o.outcome for o in outcomes] == ["LOADED", "INVALID"] and "2025-01-10" in str(outcomes[1].error)
    assert wh.committed_ids() == [0]
