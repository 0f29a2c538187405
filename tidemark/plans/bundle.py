"""Report bundles: titled sections computed over one state and published together.

A bundle is an ordered list of ``(name, title, builder)`` sections; adding a
section is adding an entry. The report bundle pins the committed snapshot ids
once, so every section reads the same state even if a load commits meanwhile,
and writes each section as its own Parquet table under one folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import profile, reports
from tidemark.plans.warehouse import Warehouse

ReportBuilder = Callable[[Warehouse, list[int]], DataFrame]


def _current(wh: Warehouse, ids: list[int]) -> DataFrame:
    return wh.current_state()


REPORT_SECTIONS: list[tuple[str, str, ReportBuilder]] = [
    ("snapshots", "Loaded snapshots", lambda wh, ids: reports.snapshots(wh.read("ledger", ids))),
    ("changes", "Changes per snapshot", lambda wh, ids: reports.changes(wh.read("summary", ids))),
    ("quality", "Data quality per snapshot", lambda wh, ids: reports.quality(wh.read("staged", ids), ids)),
    ("sign_by_direction", "Amount sign by direction", lambda wh, ids: reports.sign_by_direction(_current(wh, ids))),
    ("by_product", "Volume by product", lambda wh, ids: reports.by_product(_current(wh, ids))),
    ("by_fund", "Volume by fund", lambda wh, ids: reports.by_fund(_current(wh, ids))),
    ("concentration", "Concentration by institution", lambda wh, ids: reports.concentration(_current(wh, ids))),
    ("recent_dates", "Most recent business dates", lambda wh, ids: reports.recent_dates(_current(wh, ids))),
]

PROFILE_SECTIONS: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("schema", "Columns and types", profile.schema),
    ("sample", "Sample rows", profile.sample),
    ("volume", "Rows and customers", profile.volume),
    ("nulls", "NULLs per column", profile.nulls),
    ("value_counts", "Spellings of type, fund and product", profile.value_counts),
    ("formats", "Date shapes", profile.formats),
    ("numeric", "Amount statistics", profile.numeric),
    ("sign_by_group", "Amount sign by raw type", profile.sign_by_group),
    ("duplicates", "Repeated rows", profile.duplicates),
    ("key_uniqueness", "Customer code as a key", profile.key_uniqueness),
    ("group_sizes", "Rows per customer", profile.group_sizes),
    ("drilldown", "Rows of the first customer", profile.drilldown),
]


def _index(spark: SparkSession, rows: list[tuple[str, str, int, str]]) -> DataFrame:
    return spark.createDataFrame([r[:3] for r in rows], "section string, title string, n_rows long")


def publish_reports(
    spark: SparkSession, wh: Warehouse, sections: list[tuple[str, str, ReportBuilder]] | None = None
) -> DataFrame:
    """Write every report section for the current committed state; return the index."""
    wh = wh.pinned()
    ids = wh.committed_ids()
    as_of = ids[-1] if ids else -1
    out = []
    for name, title, build in sections or REPORT_SECTIONS:
        path = f"{wh.root}/reports/as_of={as_of}/{name}"
        build(wh, ids).write.mode("overwrite").parquet(path)
        out.append((name, title, spark.read.parquet(path).count(), path))
    return _index(spark, out)


def publish_profile(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write every raw profile section under ``root``; return the index."""
    out = []
    for name, title, build in PROFILE_SECTIONS:
        path = f"{root}/profile/{name}"
        build(rows).write.mode("overwrite").parquet(path)
        out.append((name, title, spark.read.parquet(path).count(), path))
    return _index(spark, out)
