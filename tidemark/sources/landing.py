"""Landing folders: where snapshot files arrive.

A landing folder is described by two things: a listing (file name, landing
time, SHA-256 checksum of the bytes) and the rows of each file with their
position in it. Two sources provide them:

* :class:`FolderLanding` reads a real directory of Parquet files; the listing
  comes from Spark's ``binaryFile`` source and the checksum is computed on the
  executors with ``sha2``. Row positions are Parquet's ``_metadata.row_index``.
* :class:`TableLanding` takes the listing and the rows as tables, as a landing
  store that already reports checksums and exposes the files' rows would.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import spec

log = logging.getLogger("tidemark.landing")

# Snapshot files are named <prefix><digits>.parquet; no digits means id 0.
DEFAULT_PREFIX = "movimientos_dia_T"


def snapshot_name_pattern(prefix: str = DEFAULT_PREFIX) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in prefix)
    return "^" + escaped + r"([0-9]*)\.parquet\z"


class MissingColumnsError(ValueError):
    """A snapshot file lacks one of the required raw columns."""


class Landing:
    """Base class: a listing of files and the rows of each file."""

    spark: SparkSession
    #: Whether no two rows of a file can have the same position.
    unique_positions = False

    def listing(self) -> DataFrame:
        """``file_name``, ``landed_at``, ``checksum`` for every landed file."""
        raise NotImplementedError

    def file_rows(self, file_name: str) -> DataFrame:
        """``row_pos`` and the raw columns of one file, as stored."""
        raise NotImplementedError

    def all_rows(self) -> DataFrame:
        """``file_name``, ``row_pos`` and the raw columns of every landed file."""
        raise NotImplementedError

    def rows_of(self, snapshot_ids: dict[str, int]) -> DataFrame:
        """``snapshot_id``, ``row_pos`` and the raw columns of the named files, each under its snapshot id."""
        parts = [self.file_rows(name).select(F.lit(i).alias("snapshot_id"), "row_pos", *spec.RAW_COLUMNS) for name, i in snapshot_ids.items()]
        return reduce(DataFrame.unionByName, parts)


class TableLanding(Landing):
    """A landing folder given as a listing table and a table of file rows."""

    def __init__(self, spark: SparkSession, files: DataFrame, rows: DataFrame):
        self.spark = spark
        self._files = files
        self._rows = rows

    @classmethod
    def from_parquet(cls, spark: SparkSession, files_path: str, rows_path: str) -> "TableLanding":
        return cls(spark, spark.read.parquet(files_path), spark.read.parquet(rows_path))

    def listing(self) -> DataFrame:
        return self._files.select("file_name", "landed_at", "checksum")

    def _check(self):
        missing = [c for c in ["file_name", "row_pos", *spec.RAW_COLUMNS] if c not in self._rows.columns]
        if missing:
            raise MissingColumnsError(f"landing rows lack required columns: {missing}")

    def file_rows(self, file_name: str) -> DataFrame:
        self._check()
        return self._rows.where(F.col("file_name") == F.lit(file_name)).select(
            F.col("row_pos").cast("long").alias("row_pos"), *[F.col(c) for c in spec.RAW_COLUMNS]
        )

    def all_rows(self) -> DataFrame:
        self._check()
        return self._rows.select("file_name", "row_pos", *spec.RAW_COLUMNS)

    def rows_of(self, snapshot_ids: dict[str, int]) -> DataFrame:
        # One pass over the table, with one row for each file on the other side.
        names = self.spark.createDataFrame(list(snapshot_ids.items()), "file_name string, snapshot_id int")
        return self.all_rows().join(F.broadcast(names), "file_name").select("snapshot_id", "row_pos", *spec.RAW_COLUMNS)


class FolderLanding(Landing):
    """A directory of snapshot files, listed and hashed by Spark."""

    unique_positions = True

    def __init__(self, spark: SparkSession, path: str, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.path = path.rstrip("/")
        self.prefix = prefix

    def listing(self) -> DataFrame:
        """Every file, with a checksum if its name is a snapshot's; other files aren't read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(self.path)
        times = files.select(_file_name("path"), F.col("modificationTime").alias("landed_at"))
        digests = file_fingerprints(self.spark, self.path, snapshot_name_pattern(self.prefix))
        return times.join(digests.select("file_name", F.col("sha256").alias("checksum")), "file_name", "left")

    def file_rows(self, file_name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.path}/{file_name}")
        missing = [c for c in spec.RAW_COLUMNS if c not in df.columns]
        if missing:
            raise MissingColumnsError(f"{file_name} lacks required columns: {missing}")
        return df.select(
            F.col("_metadata.row_index").cast("long").alias("row_pos"),
            *[F.col(c).cast(t) for c, t in spec.RAW_FIELDS],
        )

    def all_rows(self) -> DataFrame:
        df = self.spark.read.option("pathGlobFilter", "*.parquet").parquet(self.path)
        return df.select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.row_index").cast("long").alias("row_pos"),
            *[F.col(c).cast(t) for c, t in spec.RAW_FIELDS],
        )


# Bytes read at a time while hashing a file.
HASH_BLOCK = 1 << 20


def _sha256_streamed(batches):
    """SHA-256 of each listed file, read in 1 MiB blocks (never whole) on the executor."""
    import hashlib
    from urllib.parse import quote

    import pandas as pd
    from pyarrow import fs as pafs

    for pdf in batches:
        digests = []
        for path in pdf["path"]:
            # Spark lists plain paths and knows S3 as s3a.
            scheme, colon, rest = path.partition(":")
            filesystem, inner = pafs.FileSystem.from_uri(scheme.replace("s3a", "s3") + colon + quote(rest))
            h = hashlib.sha256()
            with filesystem.open_input_stream(inner) as stream:
                while True:
                    block = stream.read(HASH_BLOCK)
                    if not block:
                        break
                    h.update(block)
            digests.append(h.hexdigest())
        yield pd.DataFrame({"path": pdf["path"], "sha256": digests})


def _file_name(path: str) -> Column:
    return F.element_at(F.split(F.col(path), "/"), -1).alias("file_name")


def file_fingerprints(spark: SparkSession, path: str, pattern: str = "") -> DataFrame:
    """SHA-256 of the bytes of every file in a folder whose name fits ``pattern``, computed on the executors.

    Spark lists the files; each is then streamed in blocks by a small per-file
    helper, spread over tasks, so a file of any size needs one block of memory.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("n_bytes"), _file_name("path"))
    listing = listing.where(F.col("file_name").rlike(pattern))
    spread = listing.select("path").repartition(max(1, spark.sparkContext.defaultParallelism))
    hashed = spread.mapInPandas(_sha256_streamed, "path string, sha256 string")
    return listing.join(hashed, "path", "inner").select("file_name", "n_bytes", "sha256")


def snapshot_manifest(listing: DataFrame, prefix: str = DEFAULT_PREFIX, warn: bool = True) -> DataFrame:
    """Snapshot files with their ids, in load order; other names are skipped.

    ``snapshot_id`` is the integer after the prefix (none means 0; a number too
    large for an id is no snapshot name), and ``load_order`` numbers files by id, then by name in code-point order. The
    window is over the listing of file names, which is metadata and small.
    """
    pattern = snapshot_name_pattern(prefix)
    digits = F.regexp_extract(F.col("file_name"), pattern, 1)
    snapshot_id = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    matches = F.col("file_name").rlike(pattern) & snapshot_id.isNotNull()
    if warn:
        for row in listing.where(~F.coalesce(matches, F.lit(False))).select("file_name").collect():
            log.warning("skipping landed file whose name is not a snapshot name: %s", row.file_name)
    snaps = listing.where(matches).select(
        snapshot_id.alias("snapshot_id"),
        "file_name",
        "checksum",
    )
    order = Window.orderBy("snapshot_id", "file_name")
    return snaps.withColumn("load_order", F.row_number().over(order).cast("int"))


def replay_check(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """LOAD, SKIP or CONFLICT for every manifest file.

    A known id with an equal checksum is skipped and with another checksum is a
    conflict. Among files of an id the ledger does not know, the first in load
    order loads and later ones are compared with it, since a conflicting file
    is never loaded.
    """
    known = ledger.select("snapshot_id", F.col("file_hash").alias("_known_hash"))
    first = Window.partitionBy("snapshot_id").orderBy("load_order")
    m = manifest.join(known, "snapshot_id", "left").withColumn(
        "_first_hash", F.first("checksum").over(first)
    ).withColumn("_is_first", F.row_number().over(first) == 1)
    decision = (
        F.when(F.col("_known_hash").isNotNull() & (F.col("checksum") == F.col("_known_hash")), F.lit("SKIP"))
        .when(F.col("_known_hash").isNotNull(), F.lit("CONFLICT"))
        .when(F.col("_is_first"), F.lit("LOAD"))
        .when(F.col("checksum") == F.col("_first_hash"), F.lit("SKIP"))
        .otherwise(F.lit("CONFLICT"))
    )
    return m.select("snapshot_id", "file_name", "load_order", "checksum", decision.alias("decision"))


def order_check(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """OK or OUT_OF_ORDER for every file the replay check lets load.

    A file is out of order when its id is below the highest id loaded before
    it: in the ledger, or by an earlier LOAD file of the same run.
    """
    ledger_max = ledger.agg(F.max("snapshot_id")).first()[0]
    loads = decisions.where(F.col("decision") == "LOAD")
    earlier = Window.orderBy("load_order").rowsBetween(Window.unboundedPreceding, -1)
    highest = F.greatest(F.max("snapshot_id").over(earlier), F.lit(ledger_max).cast("int"))
    verdict = F.when(F.col("snapshot_id") < highest, F.lit("OUT_OF_ORDER")).otherwise(F.lit("OK"))
    return loads.select("snapshot_id", "file_name", "load_order", "checksum", verdict.alias("verdict"))
