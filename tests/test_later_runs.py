"""Runs over a folder that was ingested before, that another run is ingesting, or that holds odd files."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landing_builder import day, file_name, landing, row, snapshots
from tidemark import spec
from tidemark.plans import ingest
from tidemark.plans.warehouse import LAYER_SCHEMAS, Warehouse
from tidemark.sources.landing import FolderLanding, TableLanding, file_fingerprints


def assert_same_layers(a: Warehouse, b: Warehouse) -> None:
    layers = {layer: [w.read(layer).drop("processed_at") for w in (a, b)] for layer in LAYER_SCHEMAS if layer != "current"}
    layers["current state"] = [w.current_state() for w in (a, b)]
    for layer, sides in layers.items():
        left, right = [sorted(map(repr, side.collect())) for side in sides]
        assert left == right, layer


RACE = """
import sys
sys.path[:0] = sys.argv[1:3]
from pyspark.sql import SparkSession
from landing_builder import day, snapshots
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate()
ingest.incremental_ingest(spark, snapshots(spark, *map(day, sys.argv[4:])), Warehouse(spark, sys.argv[3]))
"""


def test_two_processes_leave_the_layers_of_one(spark, scratch):
    days = ["ana:1 bea:2 bea:2 cid:3", "ana:9 bea:2 dan:4", "ana:9 bea:2 bea:2", "eva:1"]
    here = os.path.dirname(os.path.abspath(__file__))
    command = [sys.executable, "-c", RACE, os.path.dirname(here), here, scratch + "/race", *days]
    runs = [subprocess.Popen(command) for _ in range(2)]
    assert [r.wait(timeout=600) for r in runs] == [0, 0]
    alone = Warehouse(spark, scratch + "/alone")
    ingest.incremental_ingest(spark, snapshots(spark, *map(day, days)), alone)
    assert_same_layers(Warehouse(spark, scratch + "/race"), alone)


def test_only_one_run_can_take_a_commit(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.publish(1, {}) and not wh.publish(1, {}) and wh.publish(2, {})
    assert wh.last_commit() == (2, {})


def test_a_rewrite_that_fails_changes_nothing(spark, scratch, monkeypatch):
    files = {file_name(i): day(d) for i, d in enumerate(["ana:1", "ana:2", "ana:3"])}
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, landing(spark, files), wh)
    before = wh.last_commit()

    def fails_late(load, sid, *rest, version=ingest.version):
        if sid == 2:
            raise ingest.StopRequested
        version(load, sid, *rest)

    monkeypatch.setattr(ingest, "version", fails_late)
    with pytest.raises(ingest.StopRequested):
        ingest.accept_rewrites(wh, landing(spark, files | {file_name(1): day("bea:1")}))
    assert wh.last_commit() == before and wh.current_state().count() == 1


def test_few_changes_write_few_rows(spark, scratch):
    first = [row(id_cliente=f"C{i}") for i in range(1000)]
    second = [r | {"amount": 99.0} if i < 10 else r for i, r in enumerate(first)]
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, first, second), wh)
    assert [wh.read(layer, [1]).count() for layer in ("opened", "closed", "current")] == [10, 10, 0]
    assert wh.current_state().where("amount = 99").count() == 10 and wh.current_state().count() == 1000


def test_open_versions_are_written_in_full_now_and_then(spark, scratch):
    wh = Warehouse(spark, scratch)
    ingest.incremental_ingest(spark, snapshots(spark, day("ana:1 bea:1"), day("ana:2 bea:2"), day("ana:2 bea:3")), wh)
    assert [s.base for _, s in sorted(wh.snapshots.items())] == [-1, 1, 1]
    assert sorted(r.amount for r in wh.current_state().collect()) == [2, 3]


def test_bytes_that_failed_are_not_tried_again(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    bad = landing(spark, {file_name(0): day("ana:1"), file_name(1): day("ana:1 bea:2")})
    # Made-up fault: all rows share a position.
    rows = TableLanding(spark, bad.listing(), bad._rows.withColumn("row_pos", F.when(F.col("file_name") == file_name(1), 7).otherwise(F.col("row_pos"))))
    files = ingest.manifest_files(rows)
    assert [o.outcome for o in ingest.try_files(wh, rows, files)] == ["LOADED", "INVALID"]
    monkeypatch.setattr(ingest, "stage", None)
    again = ingest.try_files(wh, rows, files)
    assert [o.outcome for o in again] == ["SKIPPED", "INVALID"] and "position 7" in str(again[1].error)
    monkeypatch.undo()
    good = landing(spark, {file_name(1): day("ana:1 bea:3")})
    assert [o.outcome for o in ingest.try_files(wh, good, ingest.manifest_files(good))] == ["LOADED"]
    assert wh.journal().groupBy("outcome").count().where("outcome = 'INVALID'").first()["count"] == 2


def test_stray_names_in_a_folder(spark, scratch):
    folder = os.path.join(scratch, "a landing 100%")
    os.makedirs(folder)
    table = pa.table({c: pa.array([row()[c]]) for c in spec.RAW_COLUMNS})
    for name in ("movimientos_dia_T1.parquet", "movimientos_dia_T12345678901234.parquet", "a stray file.parquet"):
        pq.write_table(table, f"{folder}/{name}")
    assert file_fingerprints(spark, folder).count() == 3
    wh = Warehouse(spark, scratch + "/wh")
    ingest.incremental_ingest(spark, FolderLanding(spark, folder), wh)
    assert wh.committed_ids() == [1]
