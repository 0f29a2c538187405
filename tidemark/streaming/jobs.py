"""Streaming runs over a landing folder given as tables.

The listing becomes a folder of landing notices, one small file for each landed
file in landing order, which the stream then reads as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.ingest import BeforeApply, summary_layer
from tidemark.plans.jobs import fresh_warehouse, landing_tables
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming import ingest, volume


def drop_notices(listing: DataFrame, notices_dir: str) -> None:
    """Write a notice for each landed file, one after the other, ties in load order."""
    rows = [r.asDict() for r in listing.select("file_name", "landed_at", "checksum").collect()]
    for row in sorted(rows, key=ingest.landing_order):
        listing.sparkSession.createDataFrame([row], ingest.NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(notices_dir)


def run_stream(spark: SparkSession, landing_dir: str, before_apply: BeforeApply | None = None) -> Warehouse:
    """Ingest every file of a landing folder through a stream, into a new warehouse."""
    wh = fresh_warehouse(spark, "stream")
    landing = landing_tables(spark, landing_dir)
    drop_notices(landing.listing(), f"{wh.root}/_notices")
    notices = ingest.notice_stream(spark, f"{wh.root}/_notices")
    ingest.start_snapshot_stream(spark, notices, landing, wh, f"{wh.root}/_stream", before_apply=before_apply).awaitTermination()
    return wh


def streaming_snapshot_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change summary of a continuous ingest."""
    return summary_layer(run_stream(spark, landing_dir))


def streaming_quality_monitor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality counts that a continuous ingest keeps for each loaded snapshot."""
    return ingest.monitored_quality(run_stream(spark, landing_dir))


def volume_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row counts that a continuous ingest judges before it applies each snapshot."""
    return volume.volume_alerts(run_stream(spark, landing_dir, volume.warn_of_volume))
