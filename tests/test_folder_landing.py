"""A real landing folder of Parquet files: listing, digests, manifest and ingest."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq

from landing_builder import row
from tidemark import spec
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.landing import FolderLanding, file_fingerprints, snapshot_manifest


def write_file(path, rows):
    cols = {c: [r[c] for r in rows] for c in spec.RAW_COLUMNS}
    types = {c: (pa.float64() if c == "amount" else pa.string()) for c in spec.RAW_COLUMNS}
    pq.write_table(pa.table({c: pa.array(v, types[c]) for c, v in cols.items()}), path)


def test_folder_landing_end_to_end(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    write_file(f"{folder}/movimientos_dia_T.parquet", [row(), row(amount=200.0)])
    write_file(f"{folder}/movimientos_dia_T1.parquet", [row(), row(amount=250.0), row(id_cliente="X")])
    write_file(f"{folder}/other.parquet", [row()])

    digests = {r.file_name: r.sha256 for r in file_fingerprints(spark, folder).collect()}
    for name, digest in digests.items():
        with open(f"{folder}/{name}", "rb") as fh:
            assert digest == hashlib.sha256(fh.read()).hexdigest()

    landing = FolderLanding(spark, folder)
    manifest = snapshot_manifest(landing.listing()).orderBy("load_order").collect()
    assert [(m.snapshot_id, m.file_name) for m in manifest] == [
        (0, "movimientos_dia_T.parquet"),
        (1, "movimientos_dia_T1.parquet"),
    ]
    raw = landing.file_rows("movimientos_dia_T1.parquet").orderBy("row_pos").collect()
    assert [r.row_pos for r in raw] == [0, 1, 2] and raw[2].id_cliente == "X"

    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    summary = {r.snapshot_id: r for r in ingest.incremental_ingest(spark, landing, wh).collect()}
    assert (summary[1].unchanged, summary[1].corrected, summary[1].new) == (1, 1, 1)
    assert wh.ledger().where("snapshot_id = 1").first().file_hash == digests["movimientos_dia_T1.parquet"]


def test_missing_column_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    pq.write_table(pa.table({"id_cliente": ["a"]}), f"{folder}/movimientos_dia_T.parquet")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    try:
        ingest.incremental_ingest(spark, FolderLanding(spark, folder), wh)
        raised = False
    except ValueError:
        raised = True
    assert raised and wh.committed_ids() == []


def test_large_files_are_hashed_in_blocks(spark, scratch):
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "5000")
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up descriptions of random hex, so the file stays large after compression.
    write_file(f"{folder}/movimientos_dia_T.parquet", [row(description=os.urandom(400).hex()) for _ in range(20)])
    write_file(f"{folder}/movimientos_dia_T1.parquet", [row()])
    assert os.path.getsize(f"{folder}/movimientos_dia_T.parquet") > 5_000 > os.path.getsize(f"{folder}/movimientos_dia_T1.parquet")
    # Spark itself would refuse to read the first file whole.
    got = {r.file_name: r.sha256 for r in file_fingerprints(spark, folder).collect()}
    spark.conf.unset(limit)
    for name in ["movimientos_dia_T.parquet", "movimientos_dia_T1.parquet"]:
        with open(f"{folder}/{name}", "rb") as fh:
            assert got[name] == hashlib.sha256(fh.read()).hexdigest()
