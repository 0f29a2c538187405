"""Small landing folders as tables, from movements that the tests describe.

The movement that others vary is invented; its wording follows the landing folder's own columns.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from tidemark import spec
from tidemark.sources.landing import TableLanding

#: In the order of ``spec.RAW_COLUMNS``.
USUAL = ("CLI700000042", "2025-03-14", "Plan Faro", "salida", "Balanceado", 12.5, "cuota de marzo", "Caja Andina")

RAW_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in spec.RAW_FIELDS)


def row(**given) -> dict:
    """The usual movement with some columns given."""
    return dict(zip(spec.RAW_COLUMNS, USUAL, strict=True)) | given


def day(movements: str) -> list[dict]:
    """Rows from words like ``ana:10`` or ``ana:10:text``: customer, amount and description."""
    rows = []
    for word in movements.split():
        customer, amount, *text = word.split(":")
        rows.append(row(id_cliente=customer, amount=float(amount), description=text[0] if text else None))
    return rows


def file_name(snapshot_id: int | str) -> str:
    return f"movimientos_dia_T{snapshot_id}.parquet"


def checksum(rows: list[dict]) -> str:
    """A stand-in for the bytes' digest: equal rows at equal positions give equal checksums."""
    return hashlib.sha256(json.dumps(rows, sort_keys=True, default=str).encode()).hexdigest()


def landing(spark: SparkSession, files: dict[str, list[dict]], checksums: dict[str, str] | None = None) -> TableLanding:
    """A landing folder with one file per entry; keys are file names."""
    listing, rows = [], []
    for i, (name, content) in enumerate(files.items()):
        digest = (checksums or {}).get(name, checksum(content))
        listing.append((name, f"2025-06-{i + 1:02d} 00:00:00", digest))
        for pos, r in enumerate(content):
            rows.append((name, pos, *[r.get(c) for c in spec.RAW_COLUMNS]))
    files_df = spark.createDataFrame(listing, "file_name string, landed_at string, checksum string").selectExpr(
        "file_name", "cast(landed_at as timestamp) as landed_at", "checksum"
    )
    rows_df = spark.createDataFrame(rows, f"file_name string, row_pos long, {RAW_DDL}")
    return TableLanding(spark, files_df, rows_df)


def snapshots(spark: SparkSession, *contents: list[dict]) -> TableLanding:
    """Snapshots 0, 1, 2, ... with the given rows."""
    return landing(spark, {file_name(i): c for i, c in enumerate(contents)})
