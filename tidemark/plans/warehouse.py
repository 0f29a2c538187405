"""Layer storage on plain Parquet, and the commits that make snapshots visible.

Every run writes to folders of its own, ``<root>/<layer>/load=<run>/snapshot_id=<n>/``,
and nothing is ever changed in place. A commit is a small file that lists every loaded
snapshot with the folders that hold it. Commits are numbered, and a run commits by moving
its file to the number after the one it started from. Only one run can take a number, so
of two runs that load the same snapshot one commits and the other finds out, looks
again and goes on. Readers follow the last commit, so they see whole snapshots only, and
what a stopped or beaten run wrote is never seen.

The shared folder must be on a file system that moves a folder in one step, such as HDFS
or a mounted disk.

The open versions after a snapshot are not copied for each snapshot. Now and then a load
writes them in full; later ones are put together from that base and from the versions
opened and closed since.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import spec
from tidemark.operators import history

LAYER_SCHEMAS: dict[str, T.StructType] = {
    "raw": spec.RAW_SCHEMA,
    "staged": spec.STAGED_SCHEMA,
    "changes": spec.CHANGES_SCHEMA,
    "opened": spec.OPENED_SCHEMA,
    "closed": spec.CLOSED_SCHEMA,
    "current": spec.CURRENT_SCHEMA,
    # A few numbers for each snapshot, kept in the commits.
    "summary": spec.SUMMARY_SCHEMA,
    "quality": spec.QUALITY_SCHEMA,
    "ledger": spec.LEDGER_SCHEMA,
}
#: Layers that depend on a snapshot's file alone, not on the snapshots before it.
FILE_LAYERS = {"raw", "staged"}
#: Layers that carry the columns of :meth:`Warehouse.add_column`.
WIDENED_LAYERS = {"staged", "opened", "current"}
COMMITTED_LAYERS = {"summary", "quality", "ledger"}

#: Half of a layer's bytes are digests, which the default codec leaves as long as their text.
CODEC = "zstd"
#: Files that a task keeps open while it writes the rows of several snapshots; with more snapshots, it sorts the rest of its rows.
OPEN_FILES = 16

JOURNAL = "file_name string, snapshot_id int, file_hash string, outcome string, n_rows long, reason string, bad_data boolean"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised data: ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


# Bumped whenever a layer's layout changes, so layers of another layout are never mixed.
LAYOUT_VERSION = 5


def warehouse_root_for(spark: SparkSession, landing_id: str) -> str:
    """A stable warehouse location for one landing folder under the shared folder."""
    digest = hashlib.sha1(landing_id.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/tidemark-warehouse/v{LAYOUT_VERSION}-{digest}"


@dataclass(frozen=True)
class Snapshot:
    """A loaded snapshot: its file, its counts, and where its layers are."""

    file_name: str
    file_hash: str
    processed_at: str
    #: The runs that wrote the layers of the file, and all others.
    file_load: str
    load: str
    n_rows: int
    max_entity_id: int
    outcomes: dict[str, int]
    quality: dict[str, int]
    #: Sums over its rows that tell whether other rows are the same ones.
    checksums: list[str]
    #: The last snapshot, up to this one, whose open versions are written in full (-1: none), and the versions closed since.
    base: int
    closed_since: int
    #: How many business dates, up to its latest, the file covers (none given: all of them).
    covered_days: int | None = None


State = dict[int, Snapshot]


class Warehouse:
    """The layers of one history, rooted at ``root``, as the last commit shows them.

    A ``branch`` has commits of its own over the same layers. :meth:`pinned` keeps to one commit,
    so that several reads fit together whatever is committed meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str, branch: str = "main"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.branch = branch
        self._pinned: State | None = None
        self._pinned_columns: dict[str, str] = {}

    # -- commits -------------------------------------------------------------
    @property
    def _commits(self) -> str:
        return f"{self.root}/commits/{self.branch}"

    def _path(self, path: str):
        """A path and its file system."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        folder, fs = self._path(path)
        return fs.exists(folder)

    def last_commit(self) -> tuple[int, State]:
        """The number of the last commit (0: none yet) and the snapshots it lists."""
        return self._last()[:2]

    def _last(self) -> tuple[int, State, dict[str, str]]:
        """The last commit's number, snapshots and added columns."""
        folder, fs = self._path(self._commits)
        numbers = [int(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
        if not numbers:
            return 0, {}, {}
        listed = self._listed(max(numbers))
        return max(numbers), listed["snapshots"], listed.get("added_columns", {})

    def _listed(self, number: int) -> dict:
        path, fs = self._path(f"{self._commits}/{number:08d}/commit.json")
        stream = fs.open(path)
        try:
            read = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return read | {"snapshots": {int(i): Snapshot(**s) for i, s in read["snapshots"].items()}}

    def publish(self, number: int, state: State, added_columns: dict[str, str] | None = None) -> bool:
        """Make ``state`` commit ``number``; false if another run has taken the number.

        Added columns stay as they are if none are given.
        """
        token = uuid.uuid4().hex
        listed = {"token": token, "snapshots": {i: asdict(s) for i, s in sorted(state.items())}}
        listed["added_columns"] = self.added_columns if added_columns is None else added_columns
        ours, fs = self._path(f"{self.root}/_runs/{token}")
        out = fs.create(self._path(f"{self.root}/_runs/{token}/commit.json")[0])
        try:
            out.write(bytearray(json.dumps(listed).encode()))
        finally:
            out.close()
        fs.mkdirs(self._path(self._commits)[0])
        # A folder moved onto one that exists lands inside it or stays, so the token tells who was first.
        fs.rename(ours, self._path(f"{self._commits}/{number:08d}")[0])
        return self._listed(number)["token"] == token

    def fork(self, branch: str) -> Warehouse:
        """A new branch that starts from the snapshots seen here; neither sees what the other commits later."""
        forked = Warehouse(self.spark, self.root, branch)
        if not forked.publish(1, self.snapshots, self.added_columns):
            raise ValueError(f"branch {branch} exists already")
        return forked

    def pinned(self) -> Warehouse:
        """This warehouse as it is now."""
        view = Warehouse(self.spark, self.root, self.branch)
        # Columns are only ever added, so those read last fit the snapshots read before.
        view._pinned = self.snapshots
        view._pinned_columns = self.added_columns
        return view

    @property
    def snapshots(self) -> State:
        return self.last_commit()[1] if self._pinned is None else self._pinned

    def committed_ids(self) -> list[int]:
        """Ids of loaded snapshots, ascending."""
        return sorted(self.snapshots)

    # -- added columns -------------------------------------------------------
    @property
    def added_columns(self) -> dict[str, str]:
        """Columns added to the layers, each with the raw column that it repeats as delivered."""
        return self._last()[2] if self._pinned is None else self._pinned_columns

    def add_column(self, name: str, raw_column: str) -> None:
        """From the next snapshot on, carry a raw column through staged rows, history and current state.

        Nothing is rewritten: rows of earlier snapshots read as NULL there, and so does a version that an
        earlier snapshot opened, for as long as it stays open. The column takes no part in matching.
        """
        taken = {c for layer in WIDENED_LAYERS for c in LAYER_SCHEMAS[layer].fieldNames()} | set(spec.HISTORY_COLUMNS)
        if raw_column not in spec.RAW_COLUMNS:
            raise ValueError(f"{raw_column} is not a raw column")
        while True:
            number, snapshots, added = self._last()
            if name in taken or name in added:
                raise ValueError(f"the layers have a column {name} already")
            if self.publish(number + 1, snapshots, added | {name: raw_column}):
                return

    def schema(self, layer: str) -> T.StructType:
        """A layer's columns, added ones last."""
        added = self.added_columns if layer in WIDENED_LAYERS else {}
        types = dict(spec.RAW_FIELDS)
        return T.StructType(LAYER_SCHEMAS[layer].fields + [T.StructField(name, types[raw]) for name, raw in added.items()])

    # -- journal -------------------------------------------------------------
    @property
    def _journal(self) -> str:
        return f"{self.root}/journal/{self.branch}"

    def record(self, outcomes: list[tuple]) -> None:
        """Add what became of each file of a run to the journal."""
        self.spark.createDataFrame(outcomes, JOURNAL).withColumn("recorded_at", F.localtimestamp()).coalesce(1).write.parquet(f"{self._journal}/run={uuid.uuid4().hex}")

    def journal(self) -> DataFrame:
        """What became of each file in each run that had something to load."""
        folder, fs = self._path(self._journal)
        schema = JOURNAL + ", recorded_at timestamp_ntz, run string"
        return self.spark.read.schema(schema).parquet(self._journal) if fs.exists(folder) else self.spark.createDataFrame([], schema)

    def invalid_files(self) -> dict[str, str]:
        """Checksums of files whose bytes failed a check, and why."""
        folder, fs = self._path(self._journal)
        if not fs.exists(folder):
            return {}
        return {r.file_hash: r.reason for r in self.journal().where("bad_data").select("file_hash", "reason").distinct().collect()}

    # -- reading -------------------------------------------------------------
    def path(self, layer: str, load: str, snapshot_id: int) -> str:
        return f"{self.root}/{layer}/load={load}/snapshot_id={int(snapshot_id)}"

    def empty(self, layer: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(layer))

    def read(self, layer: str, ids: list[int] | None = None) -> DataFrame:
        """A layer of all loaded snapshots, or of those in ``ids``; only their folders are read."""
        snapshots = self.snapshots
        chosen = {i: snapshots[i] for i in (snapshots if ids is None else ids) if i in snapshots}
        return self._read(layer, chosen)

    def _read(self, layer: str, chosen: State) -> DataFrame:
        # A file written before a column was added gives NULL for it.
        schema = self.schema(layer)
        if layer in COMMITTED_LAYERS:
            return self.spark.createDataFrame([_committed_row(layer, i, s) for i, s in sorted(chosen.items())], schema)
        paths = [self.path(layer, s.file_load if layer in FILE_LAYERS else s.load, i) for i, s in sorted(chosen.items()) if layer != "current" or s.base == i]
        if not paths:
            return self.empty(layer)
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{layer}").parquet(*paths)
        return found.select(*schema.fieldNames())

    def staged_rows(self, snapshot_id: int, snapshot: Snapshot) -> DataFrame:
        """The staged rows of a snapshot, loaded or not."""
        return self._read("staged", {snapshot_id: snapshot})

    def ledger(self) -> DataFrame:
        """One row for each loaded snapshot: its file, row count and when it was loaded."""
        return self.read("ledger")

    def open_versions(self, snapshot_id: int | None = None) -> DataFrame:
        """The versions open after a loaded snapshot (the last one, if none is given).

        The last base written up to then, with the versions opened since and without those closed since.
        """
        snapshots = self.snapshots
        if not snapshots:
            return self.empty("current")
        last = max(snapshots) if snapshot_id is None else snapshot_id
        base = snapshots[last].base
        since = {i: s for i, s in snapshots.items() if base < i <= last}
        fresh = self._read("opened", since).withColumnRenamed("snapshot_id", "valid_from")
        versions = self._read("current", {base: snapshots[base]}).drop("snapshot_id").unionByName(fresh) if base >= 0 else fresh
        if since:
            versions = history.without_closed(versions, self._read("closed", since))
        return versions.select(F.lit(int(last)).alias("snapshot_id"), *self.schema("current").fieldNames()[1:])

    def state_as_of(self, k: int) -> DataFrame:
        """The versions open at snapshot ``k``, read from what was written up to then."""
        loaded = [i for i in self.snapshots if i <= k]
        versions = self.open_versions(max(loaded)) if loaded else self.empty("current")
        return versions.select(F.lit(k).cast("int").alias("as_of"), "entity_id", "version", *spec.PAYLOAD)

    def current_state(self) -> DataFrame:
        """Open versions after the last loaded snapshot: entity id, the eight cleaned fields and added columns."""
        return self.open_versions().select("entity_id", *spec.PAYLOAD, *self.added_columns)


def _committed_row(layer: str, snapshot_id: int, s: Snapshot) -> tuple:
    if layer == "ledger":
        return snapshot_id, s.file_name, s.file_hash, s.n_rows, datetime.fromisoformat(s.processed_at)
    if layer == "quality":
        return snapshot_id, s.n_rows, *(s.quality[c] for c in spec.QUALITY_COUNTS)
    return snapshot_id, s.n_rows, *(s.outcomes[c] for c in spec.SUMMARY_COUNTS), s.max_entity_id


class Load(Warehouse):
    """One run's own view of a warehouse: the last commit, and snapshots that it has prepared but not committed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root, warehouse.branch)
        self.run = uuid.uuid4().hex
        self._scratch: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Go back to the last commit, leaving out what this run has prepared since."""
        self._number, self._pinned, self._pinned_columns = self._last()

    def restart_from(self, snapshot_id: int) -> State:
        """Leave out ``snapshot_id`` and all later snapshots, to prepare them anew; returns them."""
        later = {i: s for i, s in self._pinned.items() if i >= snapshot_id}
        self._pinned = {i: s for i, s in self._pinned.items() if i < snapshot_id}
        return later

    def add(self, snapshot_id: int, snapshot: Snapshot) -> None:
        """Show a prepared snapshot to later reads of this run."""
        self._pinned = self._pinned | {snapshot_id: snapshot}

    def commit(self) -> bool:
        """Make all prepared snapshots visible together; false if another run has committed since the last refresh."""
        if not self.publish(self._number + 1, self._pinned):
            return False
        self._number += 1
        return True

    def write(self, df: DataFrame, layer: str, snapshot_id: int, metrics: dict[str, Column] | None = None) -> dict:
        """Write one snapshot's rows of a layer; return ``metrics`` observed while writing, at the cost of no extra job."""
        out = df.select(*[name for name in self.schema(layer).fieldNames() if name != "snapshot_id"])
        observed = Observation()
        if metrics:
            out = out.observe(observed, *[c.alias(name) for name, c in metrics.items()])
        # A run that was beaten to a commit prepares the same snapshot again.
        out.write.mode("overwrite").option("compression", CODEC).parquet(self.path(layer, self.run, snapshot_id))
        return dict(observed.get) if metrics else {}

    def write_all(self, df: DataFrame, layer: str, ids: list[int]) -> DataFrame:
        """Write the rows of several snapshots to a layer in one pass, and read them back."""
        setting = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(OPEN_FILES))
        try:
            df.write.mode("append").option("compression", CODEC).partitionBy("snapshot_id").parquet(f"{self.root}/{layer}/load={self.run}")
        finally:
            self.spark.conf.set(setting, before)
        for snapshot_id in ids:
            # A snapshot without rows has a folder too.
            folder, fs = self._path(self.path(layer, self.run, snapshot_id))
            fs.mkdirs(folder)
        return self.written(layer, *ids)

    def written(self, layer: str, *ids: int) -> DataFrame:
        """What this run wrote for some snapshots, read back, which also cuts its lineage."""
        schema = self.schema(layer)
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{layer}").parquet(*[self.path(layer, self.run, i) for i in ids])
        return found.select(*schema.fieldNames())

    def scratch_folder(self) -> str:
        """A new folder for this run alone, until :meth:`clean_up`."""
        self._scratch.append(f"{self.root}/_runs/{uuid.uuid4().hex}")
        return self._scratch[-1]

    def kept(self, df: DataFrame) -> DataFrame:
        """A result written to a scratch folder and read back, for use by several jobs of this run."""
        folder = self.scratch_folder()
        df.write.option("compression", CODEC).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def clean_up(self) -> None:
        """Delete the scratch folders that this run made."""
        while self._scratch:
            path, fs = self._path(self._scratch.pop())
            fs.delete(path, True)

