"""Warnings of unusual volume, gaps in daily movements, and checks on layers that are broken on purpose."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from landing_builder import day, file_name, landing, row, snapshots
from tidemark.operators import checks, history
from tidemark.operators.gaps import flow_gaps
from tidemark.plans import ingest
from tidemark.plans.bundle import publish_reports
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming.volume import volume_alerts, warn_of_volume


def test_unusual_volumes_are_written_before_the_load(spark, scratch):
    random.seed(3)
    banks = [None, "Norte", "norte", "Sur"]
    # Made-up volumes: the last day has hardly any rows, and one institution comes late.
    counts = [dict(zip(banks, c)) for c in ((5, 10, 2, 0), (5, 11, 1, 0), (6, 10, 0, 7), (1, 0, 1, 1))]
    days = [[row(commercial_name=b, amount=float(i)) for b, n in c.items() for i in range(n)] for c in counts]
    land = snapshots(spark, *days)
    wh = Warehouse(spark, scratch)
    files = ingest.manifest_files(land)
    # The first snapshot is loaded without warnings, and counted when the next one comes.
    ingest.try_files(wh, land, files[:1])
    seen = []

    def warn(load, snapshot_id, staged):
        assert snapshot_id not in wh.snapshots
        warn_of_volume(load, snapshot_id, staged)
        seen.append(snapshot_id)

    ingest.try_files(wh, land, files, before_apply=warn)
    assert seen == [1, 2, 3]
    expected = set()
    for i in (1, 2, 3):
        scopes = [("SNAPSHOT", None, lambda c: sum(c.values()))] + [("INSTITUTION", b, lambda c, b=b: c[b]) for b in banks if any(c[b] for c in counts[: i + 1])]
        for scope, bank, count in scopes:
            n, low, high = count(counts[i]), min(map(count, counts[:i])), max(map(count, counts[:i]))
            expected.add((i, scope, bank, n, low, high, n < 0.9 * low or n > 1.1 * high))
    assert set(map(tuple, volume_alerts(wh).collect())) == expected


def test_gaps_of_usual_customers(spark):
    random.seed(8)
    start = date(2025, 1, 1)
    rows = []
    for customer in ["", "a", "b", "c", "d", "e"]:
        off = set(range(cut := random.randint(25, 70), cut + random.randint(1, 9))) | set(range(random.randint(75, 95), 95))
        share = 0.6 if customer == "e" else 0.95
        rows += [(customer, start + timedelta(d)) for d in range(90) if d not in off and random.random() < share for _ in range(random.randint(1, 3))]
    rows += [(None, start + timedelta(300)), ("a", None), ("once", start + timedelta(91))]
    active = defaultdict(Counter)
    for customer, d in rows:
        if customer is not None and d:
            active[customer][d] += 1
    last = max(max(days) for days in active.values())
    expected = set()
    for customer, days in active.items():
        for a, b in zip(sorted(days), sorted(days)[1:] + [None]):
            n = ((b or last + timedelta(1)) - a).days - 1
            before = [days[a - timedelta(k)] for k in range(28) if a - timedelta(k) in days]
            if n >= 3 and len(before) >= 20:
                expected.add((customer, a + timedelta(1), a + timedelta(n), n, b is None, len(before), sum(before)))
    got = flow_gaps(spark.createDataFrame(rows, "customer_id string, txn_date date")).collect()
    assert len(expected) > 5 and len(got) == len(expected) and set(map(tuple, got)) == expected
    assert flow_gaps(spark.createDataFrame([], "customer_id string, txn_date date")).count() == 0


def test_checks_count_what_is_broken(spark, scratch):
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, day("ana:1 bea:2 bea:2 cid:3"), day("ana:5 bea:2 bea:2 dan:4")), wh)
    hist, staged, summary, ids = ingest.history_of(wh), wh.read("staged"), wh.read("summary"), wh.committed_ids()
    # One movement of the second day has another amount in history, and one of the first is missing there.
    changed = hist.withColumn("amount", F.when(F.col("customer_id") == "dan", 9).otherwise(F.col("amount")).cast("decimal(18,2)")).where("customer_id <> 'cid'")
    assert [tuple(r) for r in checks.multiset_equal(staged, changed, ids).orderBy("snapshot_id").collect()] == [(0, 1, 0, False), (1, 1, 1, False)]
    layers = {"raw": wh.read("raw"), "staged": staged, "history": hist, "summary": summary, "ledger": wh.ledger()}
    broken = layers | {
        "raw": layers["raw"].unionByName(layers["raw"].where("row_pos = 2")),
        "history": hist.withColumn("open_reason", F.when(F.col("entity_id") == 1, F.col("open_reason"))),
    }
    found = {(r.layer, r.rule): r.violations for r in checks.constraints(broken).collect()}
    assert {k: v for k, v in found.items() if v} == {("raw", "key_unique"): 2, ("history", "not_null"): hist.where("entity_id > 1").count()}
    off = summary.withColumn("deleted", F.col("deleted") + F.when(F.col("snapshot_id") == 1, 1).otherwise(0))
    assert [tuple(r)[-2:] for r in checks.balance(off).orderBy("snapshot_id").collect()] == [(True, True), (True, False)]
    assert [tuple(r)[-2:] for r in checks.balance(off.withColumn("new", F.lit(0))).orderBy("snapshot_id").collect()] == [(False, True), (False, False)]


def test_bundle_and_rebuild(spark, scratch):
    wh = Warehouse(spark, scratch + "/a")
    ingest.incremental_ingest(spark, landing(spark, {file_name(2): day("ana:1 bea:2"), file_name(5): day("ana:3"), file_name(6): []}), wh)
    sections = {r.section: r.n_rows for r in publish_reports(spark, wh).collect()}
    assert (sections["snapshots"], sections["changes"], sections["by_product"]) == (3, 3, 0)
    rebuilt = ingest.rebuild_from_raw(spark, wh, Warehouse(spark, scratch + "/b"))
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, ingest.history_of(wh).collect())) and rebuilt.count() == 3


def test_an_old_state_reads_only_what_it_needs(spark, scratch):
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, day("ana:1 bea:1"), day("ana:2 bea:2"), day("ana:2 bea:3"), day("ana:4")), wh)
    for k in (-1, 0, 1, 2, 3, 9):
        state = wh.state_as_of(k)
        assert sorted(map(repr, state.collect())) == sorted(map(repr, history.state_as_of(ingest.history_of(wh), k).collect()))
    read = {f.split("snapshot_id=")[1].split("/")[0] for f in wh.state_as_of(2).inputFiles()}
    assert read == {"1", "2"}
