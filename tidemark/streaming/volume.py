"""Warn of a snapshot of unusual size before it is applied.

The rows of a staged snapshot are counted, as a whole and for each institution, and compared
with the lowest and highest counts so far. Each snapshot's counts carry that range along, so
the next one needs only the last table, however long the history is.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.warehouse import Load, Snapshot, Warehouse

log = logging.getLogger("tidemark.volume")

ALERTS = "snapshot_id int, scope string, institution string, n_rows long, lowest long, highest long, unusual boolean"


def volumes(staged: DataFrame) -> DataFrame:
    """Rows of one snapshot as a whole and by institution: ``scope``, ``institution`` and ``n_rows``."""
    by_institution = staged.groupBy("institution").agg(F.count("*").alias("n_rows")).select(F.lit("INSTITUTION").alias("scope"), "institution", "n_rows")
    whole = staged.agg(F.count("*").alias("n_rows")).select(F.lit("SNAPSHOT").alias("scope"), F.lit(None).cast("string").alias("institution"), "n_rows")
    return by_institution.unionByName(whole)


def judge_volumes(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """Counts with the range of earlier ones, and whether they are more than a tenth outside it.

    ``before`` has the judged counts of the last snapshot. An institution without rows counts 0;
    without an earlier snapshot nothing is unusual.
    """
    if before is None:
        return now.select("*", *[F.lit(None).cast("long").alias(c) for c in ("lowest", "highest")], F.lit(False).alias("unusual"))
    so_far = before.select(
        F.col("scope").alias("_scope"), F.col("institution").alias("_institution"),
        F.least("lowest", "n_rows").alias("_lowest"), F.greatest("highest", "n_rows").alias("_highest"),
    )
    same = (F.col("scope") == F.col("_scope")) & F.col("institution").eqNullSafe(F.col("_institution"))
    n, lowest, highest = (F.coalesce(c, F.lit(0)) for c in ("n_rows", "_lowest", "_highest"))
    return now.join(so_far, same, "full").select(
        F.coalesce("scope", "_scope").alias("scope"), F.coalesce("institution", "_institution").alias("institution"),
        n.alias("n_rows"), lowest.alias("lowest"), highest.alias("highest"), ((n * 10 < lowest * 9) | (n * 10 > highest * 11)).alias("unusual"),
    )


def _folder(wh: Warehouse, load: str, snapshot_id: int) -> str:
    return wh.path("volumes", load, snapshot_id)


def _judged(wh: Warehouse, snapshots: dict[int, Snapshot]) -> DataFrame | None:
    """The judged counts of loaded snapshots; those loaded without a warning have none."""
    paths = [p for i, s in snapshots.items() if wh.exists(p := _folder(wh, s.load, i))]
    return wh.spark.read.schema(ALERTS).option("basePath", f"{wh.root}/volumes").parquet(*paths) if paths else None


def warn_of_volume(load: Load, snapshot_id: int, staged: Snapshot) -> None:
    """Write the judged counts of a staged snapshot, and log what is unusual. To be called before it is applied.

    If earlier snapshots were loaded without this, theirs are counted first.
    """
    before = None
    for i, earlier in sorted(load.snapshots.items())[-1:]:
        before = _judged(load, {i: earlier})
        if before is None:
            for k, s in sorted(load.snapshots.items()):
                before = judge_volumes(volumes(load.staged_rows(k, s)), before)
    path = _folder(load, load.run, snapshot_id)
    judge_volumes(volumes(load.staged_rows(snapshot_id, staged)), before).coalesce(1).write.mode("overwrite").parquet(path)
    # One row for each institution that is off, of which a log needs no more than the first few.
    for r in load.spark.read.parquet(path).where("unusual").orderBy(F.desc("scope"), F.desc("n_rows")).limit(20).collect():
        log.warning("snapshot %s: %s %s has %s rows, so far %s to %s", snapshot_id, r.scope.lower(), r.institution or "", r.n_rows, r.lowest, r.highest)


def volume_alerts(wh: Warehouse) -> DataFrame:
    """The judged counts of every loaded snapshot."""
    found = _judged(wh, wh.snapshots)
    columns = [c.split()[0] for c in ALERTS.split(", ")]
    return wh.spark.createDataFrame([], ALERTS) if found is None else found.select(columns)
