"""Packed sets tell members and places as plain sets do, and spare the rows that carry the numbers a shuffle."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from landing_builder import row, snapshots
from tidemark.operators import checks, history, number_sets
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse


def test_members_and_places_match_python(spark):
    rnd = random.Random(3)
    numbers = rnd.sample(range(-300, 3_000_000), 2_000) + [-1, 0, 63, 64, 127]
    members = sorted(set(rnd.sample(numbers, 700)) | {63, 64})
    rows = spark.createDataFrame([(n, n in set(members)) for n in set(numbers)], "n long, member boolean")
    sets = number_sets.with_earlier(number_sets.pack(rows, "n", {"bits": F.col("member")}), "bits")
    marked = rows.withColumn("_word", number_sets.word("n")).join(sets, "_word")
    found = marked.where(number_sets.holds("bits", "n")).select("n", (F.col("_earlier") + number_sets.place("bits", "n")).alias("place"))
    assert sorted(map(tuple, found.collect())) == [(n, i) for i, n in enumerate(members, 1)]


def test_versions_are_not_shuffled_to_open_or_close_some(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/sets")
    ingest.incremental_ingest(spark, snapshots(spark, *[[row(amount=float(i + k * (i < 5)), id_cliente=f"C{i}") for i in range(40)] for k in range(2)]), wh)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with layers too large to send to every task.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        opened = history.versions_to_open(wh.read("changes", [0]), wh.read("staged", [0]), 0, 0)
        joins = [[line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "SortMergeJoin" in line] for df in (wh.open_versions(), opened)]
        assert joins[0] == []
        # Corrections meet their entities by position, and counts of blocks their blocks.
        assert all("row_pos" in line or "_block" in line for line in joins[1])
        assert opened.count() == 40 and wh.open_versions().where("version = 2").count() == 5 and wh.open_versions().count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_wrong_positions_are_found_in_packed_sets(spark):
    good = [(0, n) for n in range(-70, 700, 3)]
    bad = [(1, 5), (1, None), (2, 900), (2, 66), (2, 900), (2, 66), (2, None), (3, 1), (3, 65), (3, 1 << 40), (3, 1 << 40)]
    staged = spark.createDataFrame(good + bad, "snapshot_id int, row_pos long")
    assert checks.wrong_positions(staged) == {1: None, 2: 66, 3: 1 << 40}
    assert checks.wrong_positions(staged.where("snapshot_id = 0")) == {}
    dense = spark.range(6400).selectExpr("0 AS snapshot_id", "id AS row_pos")
    assert number_sets.pack(dense, "row_pos", {"_given": F.lit(True)}, ("snapshot_id",), "_n").where("_n = 64").count() == 100
