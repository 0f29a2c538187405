"""Reports and checks over one small history with an empty snapshot and an id that never came."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from landing_builder import day, file_name, landing, row
from tidemark.operators import checks, profile, reports
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse

DAYS = {1: "ana:1 ana:2 bea:5", 2: "", 4: "ana:1 bea:6 cid:7", 5: "ana:1 bea:9"}


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-reports-"))
    files = {file_name(i): day(words) for i, words in DAYS.items()}
    ingest.incremental_ingest(spark, landing(spark, files), wh)
    return SimpleNamespace(ids=wh.committed_ids(), raw=wh.read("raw"), staged=wh.read("staged"), hist=ingest.history_of(wh), wh=wh)


def test_empty_snapshots_have_rows(loaded):
    quality = reports.quality(loaded.staged, loaded.ids).collect()
    assert [(r.snapshot_id, r.n_rows) for r in quality] == [(1, 3), (2, 0), (4, 3), (5, 2)]
    assert [tuple(r) for r in loaded.wh.read("quality").orderBy("snapshot_id").collect()] == [tuple(r) for r in quality]
    counts = {r.snapshot_id: (r.raw_rows, r.staged_rows, r.ok) for r in checks.stage_count(loaded.raw, loaded.staged, loaded.ids).collect()}
    assert counts == {1: (3, 3, True), 2: (0, 0, True), 4: (3, 3, True), 5: (2, 2, True)}
    trend = {r.snapshot_id: (r.n, r.rate, r.prev_rate) for r in reports.quality_trend(loaded.staged, loaded.ids).where("flag = 'null_description'").collect()}
    assert trend == {1: (3, 1.0, None), 2: (0, None, 1.0), 4: (3, 1.0, None), 5: (2, 1.0, 1.0)}


def test_stage_count_notices_missing_rows(loaded):
    lost = loaded.staged.where("snapshot_id <> 5")
    assert {r.snapshot_id for r in checks.stage_count(loaded.raw, lost, loaded.ids).where("not ok").collect()} == {5}


def test_open_versions_notice_a_lost_closure(loaded):
    reopened = loaded.hist.withColumn("valid_to", F.when(F.col("valid_to") != 2, F.col("valid_to")))
    wrong = checks.open_version_counts(reopened, loaded.wh.read("summary")).where("not ok").collect()
    assert {r.snapshot_id: r.open_versions - r.n_rows for r in wrong} == {2: 3, 4: 3, 5: 3}


def test_only_snapshots_that_differ_are_compared_row_by_row(loaded, monkeypatch):
    compared = []

    def difference(left, right, group, fields, plain=checks.multiset_difference):
        compared.append([sorted(r.snapshot_id for r in side.collect()) for side in (left, right)])
        return plain(left, right, group, fields)

    monkeypatch.setattr(checks, "multiset_difference", difference)
    found = checks.multiset_equal(loaded.staged, loaded.hist, loaded.ids)
    assert sorted(map(tuple, found.collect())) == [(i, 0, 0, True) for i in loaded.ids]
    assert compared == []
    # Snapshot 4 has three rows; one of them gets another product, and one comes twice.
    fourth = loaded.staged.where("snapshot_id = 4")
    changed = loaded.staged.withColumn("product", F.when(F.expr("snapshot_id = 4 and row_pos = 0"), "other").otherwise(F.col("product"))).unionByName(fourth.where("row_pos = 1"))
    found = checks.multiset_equal(changed, loaded.hist, loaded.ids)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, True), (2, 0, 0, True), (4, 2, 1, False), (5, 0, 0, True)]
    assert compared == [[[4] * 4, [4] * 3]]


def test_outcomes_by_product(loaded):
    got = {r.snapshot_id: tuple(r)[2:] for r in reports.outcome_by_product(loaded.staged, loaded.hist).collect()}
    assert got == {1: (0, 0, 3, 0, 0, 0), 2: (0, 0, 0, 3, 0, 0), 4: (0, 0, 3, 0, 0, 0), 5: (1, 1, 0, 1, 0, 0)}


def test_product_outcome_trend(loaded):
    got = {r.snapshot_id: tuple(r)[2:] for r in reports.product_outcome_trend(loaded.staged, loaded.hist, loaded.ids).collect()}
    assert got[1] == (0, 0, 0, None, None, None, None)
    assert got[2] == (3, 0, 3, 0.0, 1.0, None, None)
    assert got[4] == (0, 0, 0, None, None, None, None)
    assert got[5] == (3, 1, 1, pytest.approx(1 / 3), pytest.approx(1 / 3), None, None)


def test_entity_lifespans(loaded):
    (r,) = reports.entity_lifespans(loaded.hist, loaded.ids).collect()
    assert tuple(r) == (row()["product"], row()["fund"], 6, 4, 1, 1.0, 1.0, 1)


def test_date_revisions(loaded):
    (r,) = reports.date_revisions(loaded.hist).collect()
    assert [r.first_snapshot, r.last_change, r.n_first, r.in_first, r.n_now, r.in_now] == [1, 5, 3, None, 2, None]
    assert (float(r.out_first), float(r.out_now)) == (8.0, 10.0)


def test_a_movement_under_another_customer_is_suspected(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-reports-"))
    ingest.incremental_ingest(spark, landing(spark, {file_name(0): day("ana:1 bea:2 cid:3 cid:3"), file_name(1): day("eva:1 bea:4 dan:3")}), wh)
    got = [tuple(r) for r in reports.suspected_key_edits(ingest.history_of(wh)).collect()]
    assert got == [(1, "customer_id", 1, 5, "ana", "eva")]


def test_layers_are_views(spark, loaded):
    assert len(ingest.register_views(loaded.wh)) == 6
    assert spark.sql("SELECT count(*) FROM current_state JOIN history USING (entity_id) WHERE is_current").first()[0] == 2
    assert spark.sql("SELECT sum(n_rows) FROM ledger").first() == spark.sql("SELECT count(*) FROM staged").first()


def test_a_repeated_row_position_fails_its_snapshot(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-reports-"))
    files = landing(spark, {file_name(3): day("ana:1 bea:2")})
    files._rows = files._rows.withColumn("row_pos", F.lit(9).cast("long"))
    with pytest.raises(checks.ReconciliationError, match="position 9"):
        ingest.incremental_ingest(spark, files, wh)
    assert wh.committed_ids() == []


def test_amounts_that_need_more_decimals(spark):
    amounts = [0.1 + 0.2, 1.1 + 2.2, 1.0000000000000002, 0.3, 12.25, -7.0, 1e-20, 1e22, float("nan"), None]
    rows = spark.createDataFrame([("f", a) for a in amounts], "file_name string, amount double")
    assert tuple(profile.precision(rows).first()) == ("f", 8, 4)


def test_a_load_that_fails_reconciliation_shows_nothing(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tidemark-reports-"))
    monkeypatch.setattr(ingest, "stage_snapshot", lambda raw, stage=ingest.stage_snapshot: stage(raw).where("row_pos > 0"))
    with pytest.raises(checks.ReconciliationError, match="raw has 3 rows but staged has 2"):
        ingest.incremental_ingest(spark, landing(spark, {file_name(0): day(DAYS[1])}), wh)
    assert wh.committed_ids() == [] and wh.read("staged").count() == 0
