"""Continuous ingest: apply snapshot files as their landing notices arrive.

The stream carries one notice per landed file (``file_name``, ``landed_at``,
``checksum``), for example from a folder where the landing process drops a
small record per file. Each micro-batch is handled in ``foreachBatch``:
notices are taken in landing order (ties by snapshot id, then name), names
are filtered as in the batch manifest, and each snapshot file is guarded by
the replay check and the order check against the ledger so far before it is
applied with the same all-or-nothing load as the batch ingest. Any error
stops the stream.

Restarts are safe twice over: the stream's checkpoint records which notices
were handled, and the ledger makes a replayed notice a skip. Each load writes
its quality counts to the ``quality`` layer before its ledger row, so the
counts of a loaded file are always complete.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import spec
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import landing as L

log = logging.getLogger("tidemark.streaming")

NOTICE_SCHEMA = "file_name string, landed_at timestamp, checksum string"


def _snapshot_id(name: str, prefix: str) -> int | None:
    m = re.fullmatch(re.escape(prefix) + r"([0-9]*)\.parquet", name or "")
    if m is None:
        return None
    return int(m.group(1)) if m.group(1) else 0


def landing_order(notice: dict, prefix: str = L.DEFAULT_PREFIX) -> tuple:
    """Sort key of notices: when the file landed, then its snapshot id and name."""
    sid = _snapshot_id(notice["file_name"], prefix)
    return notice["landed_at"], -1 if sid is None else sid, notice["file_name"] or ""


def handle_notices(
    notices: list[dict], landing: L.Landing, wh: Warehouse, prefix: str = L.DEFAULT_PREFIX, before_apply: ingest.BeforeApply | None = None
) -> None:
    """Apply the snapshot files named by a batch of notices, in landing order."""

    for notice in sorted(notices, key=lambda n: landing_order(n, prefix)):
        name = notice["file_name"]
        sid = _snapshot_id(name, prefix)
        if sid is None:
            log.warning("skipping landed file whose name is not a snapshot name: %s", name)
            continue
        for outcome in ingest.try_files(wh, landing, [ingest.SnapshotFile(sid, name, notice["checksum"])], before_apply=before_apply):
            if outcome.error:
                raise outcome.error


def start_snapshot_stream(
    spark: SparkSession,
    notices: DataFrame,
    landing: L.Landing,
    wh: Warehouse,
    checkpoint: str,
    prefix: str = L.DEFAULT_PREFIX,
    available_now: bool = True,
    before_apply: ingest.BeforeApply | None = None,
) -> StreamingQuery:
    """Start the continuous ingest over a streaming DataFrame of landing notices.

    ``before_apply`` is called for each staged snapshot before it is applied, for example to warn of its volume.
    """

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        # Notices are file metadata, one small row per landed file.
        rows = [r.asDict() for r in batch.select("file_name", "landed_at", "checksum").collect()]
        handle_notices(rows, landing, wh, prefix, before_apply)

    writer = notices.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def notice_stream(spark: SparkSession, notices_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landing notices dropped as Parquet records into a folder, read as a stream."""
    return (
        spark.readStream.schema(NOTICE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(notices_dir)
    )


def monitored_quality(wh: Warehouse) -> DataFrame:
    """The quality monitor's counts for committed snapshots."""
    return wh.read("quality").select("snapshot_id", "n_rows", *spec.QUALITY_COUNTS).orderBy(F.col("snapshot_id"))
