"""Plan shape of the diff, and results that do not depend on partitioning."""

from __future__ import annotations

from landing_builder import row, snapshots
from tidemark.operators import diff
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_diff_plan_has_no_single_partition_exchange_or_python(spark):
    inc = spark.range(1000).selectExpr("id as row_pos", "cast(id % 97 as string) as content_hash", "cast(id % 13 as string) as key_hash")
    cur = spark.range(900).selectExpr(
        "id + 1 as entity_id", "1 as version", "cast(id % 89 as string) as content_hash", "cast(id % 13 as string) as key_hash"
    )
    plan = _plan(diff.classify(inc, cur))
    assert "SinglePartition" not in plan
    for python_node in ["PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert python_node not in plan
    # Copies and leftovers are spread by block; only counts of blocks gather by content or key.
    assert "hashpartitioning(content_hash" in plan and "_block" in plan and "hashpartitioning(key_hash" in plan


def test_history_does_not_depend_on_partition_count(spark, scratch):
    snaps = [
        [row(amount=float(i % 5), id_cliente=f"C{i % 7}") for i in range(60)],
        [row(amount=float(i % 6), id_cliente=f"C{i % 7}") for i in range(55)],
        [row(amount=float(i % 4), id_cliente=f"C{i % 8}") for i in range(58)],
    ]
    land = snapshots(spark, *snaps)
    cols = ["entity_id", "version", "valid_from", "valid_to", "source_pos", "open_reason", "close_reason"]
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            wh = Warehouse(spark, f"{scratch}/p{n}")
            ingest.incremental_ingest(spark, land, wh)
            results.append(sorted((tuple(r) for r in ingest.history_of(wh).select(*cols).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
