"""Ingest: apply snapshot files to the layers, in id order, all or nothing.

Snapshots are applied one after another because each is classified against
the versions the previous one left open; the work inside a snapshot runs as
ordinary distributed Spark jobs. Only the manifest (one row per landed file),
per-snapshot counts and snapshot ids ever reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import checks, diff, history
from tidemark.operators.stage import stage_snapshot
from tidemark.plans.warehouse import Load, Snapshot, Warehouse
from tidemark.sources import landing as L

log = logging.getLogger("tidemark.ingest")

# Points after which a load can be stopped on purpose (for restart drills).
STOP_POINTS = ["staged", "changes", "opened", "closed", "current", "checks"]

# Open versions are written in full once the versions closed since the last time reach this share of them,
# or after this many snapshots, so that reading them stays cheap.
REWRITE_SHARE = 0.5
MOST_DELTAS = 64


class IngestError(RuntimeError):
    """A snapshot file cannot be applied: a rewrite, an out-of-order id or bytes that failed before."""


class StopRequested(RuntimeError):
    """Raised on purpose to stop a load part-way, for restart drills."""


@dataclass(frozen=True)
class SnapshotFile:
    snapshot_id: int
    file_name: str
    checksum: str


@dataclass(frozen=True)
class Outcome:
    """What became of a file in one run."""

    file: SnapshotFile
    outcome: str
    n_rows: int | None = None
    error: Exception | None = None


SKIPPED, LOADED, CONFLICT, OUT_OF_ORDER, INVALID, NOT_TRIED = "SKIPPED", "LOADED", "CONFLICT", "OUT_OF_ORDER", "INVALID", "NOT_TRIED"


def guard(file: SnapshotFile, loaded: dict[int, Snapshot], invalid: dict[str, str] | None = None) -> Outcome | None:
    """Why a file may not be loaded after the given snapshots; nothing if it may."""
    known = loaded.get(file.snapshot_id)
    if known and known.file_hash == file.checksum:
        log.info("skipping %s: snapshot %s already loaded with the same bytes", file.file_name, file.snapshot_id)
        return Outcome(file, SKIPPED)
    if known:
        return Outcome(file, CONFLICT, error=IngestError(f"{file.file_name}: snapshot {file.snapshot_id} was already delivered with other bytes; not overwritten"))
    if loaded and file.snapshot_id < max(loaded):
        return Outcome(file, OUT_OF_ORDER, error=IngestError(f"{file.file_name}: snapshot {file.snapshot_id} arrived after snapshot {max(loaded)}; history must be built in id order"))
    if reason := (invalid or {}).get(file.checksum):
        return Outcome(file, INVALID, error=IngestError(f"{file.file_name}: the same bytes failed before: {reason}"))
    return None


def _stop(stop_after: str | None, step: str, snapshot_id: int) -> None:
    if stop_after == step:
        raise StopRequested(f"stopped after {step} of snapshot {snapshot_id}")


def stage(load: Load, landing: L.Landing, files: list[SnapshotFile]) -> dict[int, Snapshot]:
    """Write the raw and staged rows of some files, one pass each, and check them; :func:`version` adds their history.

    Staging a row needs no other row, so a backlog of files is staged together.
    """
    ids = [f.snapshot_id for f in files]
    raw = load.write_all(landing.rows_of({f.file_name: f.snapshot_id for f in files}), "raw", ids)
    staged = load.write_all(stage_snapshot(raw, load.added_columns) if load.added_columns else stage_snapshot(raw), "staged", ids)
    sums = [c.alias(name) for name, c in zip(("sum_a", "sum_b"), checks.multiset_checksums(spec.PAYLOAD), strict=True)]
    counted = staged.groupBy("snapshot_id").agg(F.count("*").alias("n"), *sums, *[F.count_if(F.col(f)).alias(f) for f in spec.QUALITY_COUNTS])
    counts = {r.snapshot_id: r.asDict() for r in counted.collect()}
    n_raw = {r.snapshot_id: r["count"] for r in raw.groupBy("snapshot_id").count().collect()}
    repeated = {} if landing.unique_positions else checks.wrong_positions(staged)
    now = datetime.now(ZoneInfo(load.spark.conf.get("spark.sql.session.timeZone"))).replace(tzinfo=None).isoformat()
    found = {}
    for file in files:
        sid = file.snapshot_id
        c = counts.get(sid, {"n": 0, "sum_a": "0", "sum_b": "0"} | dict.fromkeys(spec.QUALITY_COUNTS, 0))
        if n_raw.get(sid, 0) != c["n"]:
            raise checks.ReconciliationError(f"{file.file_name}: raw has {n_raw.get(sid, 0)} rows but staged has {c['n']}")
        if sid in repeated:
            raise checks.ReconciliationError(f"{file.file_name}: row position {repeated[sid]} is missing or given more than once")
        quality = {q: c[q] for q in spec.QUALITY_COUNTS}
        found[sid] = Snapshot(file.file_name, file.checksum, now, load.run, load.run, c["n"], 0, {}, quality, [c["sum_a"], c["sum_b"]], -1, 0)
    return found


def version(load: Load, sid: int, staged: Snapshot, stop_after: str | None = None) -> None:
    """Classify a staged snapshot against the versions open before it, version it, and check what is open then.

    A file that covers only some business dates is compared with the versions of those dates; all others stay open.
    The snapshot is added to the load, which shows it to others when it commits.
    """
    earlier = load.snapshots
    before = earlier[max(earlier)] if earlier else None
    max_id = before.max_entity_id if before else 0
    rows = load.staged_rows(sid, staged)
    # As bytes, the digests take half the room of their text.
    digests = [F.unhex(d).alias(d) for d in spec.DIGESTS]
    incoming = rows.select("row_pos", *digests)
    covered = _covered_dates(rows, staged)
    if max_id:
        current = load.open_versions().where(covered).select("entity_id", "version", *digests)
        changes = diff.classify(incoming, current, keep=load.kept)
    else:
        # Nothing was ever opened, so every incoming row is new.
        changes = incoming.select(
            F.lit(None).cast("long").alias("entity_id"), F.lit(None).cast("int").alias("prior_version"), "row_pos", F.lit(spec.NEW).alias("outcome")
        )
    outcomes = load.write(changes, "changes", sid, {name: F.count_if(F.col("outcome") == o) for o, name in zip(spec.OUTCOMES, spec.SUMMARY_COUNTS, strict=True)})
    changes = load.written("changes", sid)
    _stop(stop_after, "changes", sid)

    load.write(history.versions_to_open(changes, rows, sid, max_id, load.added_columns), "opened", sid)
    _stop(stop_after, "opened", sid)
    load.write(history.closures(changes, sid), "closed", sid)
    _stop(stop_after, "closed", sid)

    n_closed = outcomes["corrected"] + outcomes["deleted"] + outcomes["deleted_ambiguous"]
    snapshot = replace(
        staged, load=load.run, outcomes=outcomes, max_entity_id=max_id + outcomes["new"] + outcomes["new_ambiguous"],
        base=before.base if before else -1, closed_since=n_closed + (before.closed_since if before else 0),
    )
    load.add(sid, snapshot)
    deltas = sum(i > snapshot.base for i in load.snapshots)
    added, ended = (sum(s.outcomes[kind] + s.outcomes[f"{kind}_ambiguous"] for s in load.snapshots.values()) for kind in ("new", "deleted"))
    if snapshot.closed_since > REWRITE_SHARE * (added - ended) or deltas > MOST_DELTAS:
        load.write(load.open_versions(), "current", sid)
        load.add(sid, replace(snapshot, base=sid, closed_since=0))
    _stop(stop_after, "current", sid)
    _check_open_versions(load, sid, staged, covered)
    _stop(stop_after, "checks", sid)
    log.info("snapshot %s prepared from %s: %s rows, %s", sid, staged.file_name, staged.n_rows, outcomes)


def _covered_dates(rows: DataFrame, staged: Snapshot) -> Column:
    """Whether a version's business date is one that the file covers; rows of other dates are an error in the file."""
    if staged.covered_days is None:
        return F.lit(True)
    last = rows.agg(F.max("txn_date")).first()[0]
    covered = F.col("txn_date").between(last - timedelta(staged.covered_days - 1), last) if last else F.lit(False)
    if stray := rows.where(~covered | F.col("txn_date").isNull()).select("row_pos", "txn_date").first():
        raise checks.ReconciliationError(f"{staged.file_name}: row {stray.row_pos} has the date {stray.txn_date}, which the file doesn't cover")
    return covered


def _check_open_versions(load: Load, sid: int, staged: Snapshot, covered: Column) -> None:
    """On the dates that the file covers, the open versions must be as many as its rows, with the same eight fields."""
    versions = load.open_versions().where(covered)
    sums = dict(zip(("sum_a", "sum_b"), checks.multiset_checksums(spec.PAYLOAD), strict=True))
    found = versions.agg(F.count("*").alias("n"), *[c.alias(name) for name, c in sums.items()]).first()
    if found.n != staged.n_rows:
        raise checks.ReconciliationError(f"snapshot {sid}: {staged.n_rows} rows arrived but {found.n} versions are open")
    if [found.sum_a, found.sum_b] != staged.checksums:
        sides = load.staged_rows(sid, staged), versions
        off = checks.multiset_difference(*[s.select("snapshot_id", *spec.PAYLOAD) for s in sides], ["snapshot_id"], spec.PAYLOAD).first()
        raise checks.ReconciliationError(f"snapshot {sid}: open versions differ from the snapshot ({off.missing} missing, {off.extra} extra)")


def manifest_files(landing: L.Landing, prefix: str = L.DEFAULT_PREFIX) -> list[SnapshotFile]:
    """The snapshot files of a landing folder in load order (metadata, one row per file)."""
    rows = L.snapshot_manifest(landing.listing(), prefix).orderBy("load_order").collect()
    return [SnapshotFile(r.snapshot_id, r.file_name, r.checksum) for r in rows]


def _loadable(files: list[SnapshotFile], loaded: dict[int, Snapshot], invalid: dict[str, str]) -> list[SnapshotFile]:
    """The files that a run will try if all goes well: the first of each later id, up to one that stops it."""
    found: dict[int, SnapshotFile] = {}
    for file in files:
        if file.snapshot_id in found:
            if found[file.snapshot_id].checksum != file.checksum:
                break
            continue
        why_not = guard(file, loaded, invalid)
        if why_not is None:
            found[file.snapshot_id] = file
        elif why_not.error:
            break
    return list(found.values())


#: Called with the load, the snapshot id and the staged snapshot, before it is applied.
BeforeApply = Callable[[Load, int, Snapshot], None]


def try_files(
    wh: Warehouse,
    landing: L.Landing,
    files: list[SnapshotFile],
    stop_at: tuple[int, str] | None = None,
    before_apply: BeforeApply | None = None,
    covered_days: int | None = None,
) -> list[Outcome]:
    """Apply files in the given order, and tell what became of each.

    Each file is guarded by the replay check, then the order check. A file that conflicts, is out
    of order or fails its load ends the run, leaving nothing of it visible; the files after it are not tried.
    Other runs may load the same folder at the same time: whoever commits a snapshot first
    has loaded it, and the others skip it. The outcomes are kept in the journal, and bytes that failed
    a check are not tried again by later runs.

    With ``covered_days``, each file but the very first holds only that many business dates, up to its
    latest. A movement that is missing from it counts as deleted only if it has one of those dates.
    """
    load = Load(wh)
    outcomes: list[Outcome] = []
    invalid = load.invalid_files()
    pending = _loadable(files, load.snapshots, invalid)
    try:
        staged = _staged_together(load, landing, pending)
        for file in files:
            if outcomes and outcomes[-1].outcome not in (SKIPPED, LOADED):
                outcomes.append(Outcome(file, NOT_TRIED))
                continue
            stop_after = stop_at[1] if stop_at and stop_at[0] == file.snapshot_id else None
            outcomes.append(_try_file(load, landing, file, staged, invalid, stop_after, before_apply, covered_days))
    finally:
        load.clean_up()
    if any(o.outcome != SKIPPED for o in outcomes):
        load.record([
            (o.file.file_name, o.file.snapshot_id, o.file.checksum, o.outcome, o.n_rows, str(o.error) if o.error else None, isinstance(o.error, BAD_DATA)) for o in outcomes
        ])
    return outcomes


#: Errors that the bytes of a file cause, whenever they are loaded.
BAD_DATA = (checks.ReconciliationError, L.MissingColumnsError)


def _staged_together(load: Load, landing: L.Landing, files: list[SnapshotFile]) -> dict[int, Snapshot]:
    """A backlog of files staged in one pass; nothing if one of them is at fault, as each then has to answer for itself."""
    if len(files) < 2:
        return {}
    together = Load(load)
    try:
        return stage(together, landing, files)
    except Exception as error:
        log.warning("staging %s files one by one: %s", len(files), error)
        return {}


def _try_file(load, landing, file, staged, invalid, stop_after, before_apply, covered_days) -> Outcome:
    sid = file.snapshot_id
    while True:
        load.refresh()
        if why_not := guard(file, load.snapshots, invalid):
            return why_not
        try:
            if sid not in staged or staged[sid].file_hash != file.checksum:
                staged |= stage(load, landing, [file])
            _stop(stop_after, "staged", sid)
            if before_apply:
                before_apply(load, sid, staged[sid])
            version(load, sid, replace(staged[sid], covered_days=covered_days if load.snapshots else None), stop_after)
        except StopRequested:
            raise
        except Exception as error:
            error.add_note(f"while loading {file.file_name}")
            log.error("%s is not loaded: %s", file.file_name, error)
            return Outcome(file, INVALID, error=error)
        if load.commit():
            return Outcome(file, LOADED, staged[sid].n_rows)
        log.info("another run committed while snapshot %s was prepared; looking again", sid)


def incremental_ingest(
    spark: SparkSession, landing: L.Landing, wh: Warehouse, prefix: str = L.DEFAULT_PREFIX, stop_at: tuple[int, str] | None = None
) -> DataFrame:
    """Apply every pending snapshot file of a landing folder, in order.

    A file that can't be loaded raises its error, keeping what committed before it (see :func:`try_files`).
    Re-running over the same folder writes nothing. Returns the summary layer.
    ``stop_at=(id, step)`` stops the run part-way on purpose.
    """
    files = manifest_files(landing, prefix)
    if not files:
        log.warning("no snapshot files to process in the landing folder")
    for outcome in try_files(wh, landing, files, stop_at):
        if outcome.error:
            raise outcome.error
    return summary_layer(wh)


def accept_rewrites(wh: Warehouse, landing: L.Landing, prefix: str = L.DEFAULT_PREFIX) -> list[Outcome]:
    """Replace loaded snapshots whose files the landing folder now holds with other bytes, then load what is pending.

    History is redone from the first rewritten snapshot on, as if the new file had come first. Later snapshots
    keep their raw and staged rows. All of them are replaced in one commit, so a stop or a failed
    check changes nothing.
    """
    files = manifest_files(landing, prefix)
    load = Load(wh)
    first = {f.snapshot_id: f for f in reversed(files)}
    rewritten = {i: first[i] for i, s in load.snapshots.items() if i in first and first[i].checksum != s.file_hash}
    if rewritten:
        try:
            staged = stage(load, landing, list(rewritten.values()))
            for sid, loaded in sorted(load.restart_from(min(rewritten)).items()):
                version(load, sid, replace(staged.get(sid, loaded), covered_days=loaded.covered_days))
        finally:
            load.clean_up()
        if not load.commit():
            raise IngestError("another run has committed meanwhile; nothing was replaced")
    return try_files(wh, landing, files)


def summary_layer(wh: Warehouse) -> DataFrame:
    """The committed summary rows, with the change-summary columns."""
    return wh.read("summary").select("snapshot_id", "n_rows", *spec.SUMMARY_COUNTS)


def rebuild_from_raw(spark: SparkSession, source: Warehouse, target: Warehouse) -> DataFrame:
    """Rebuild the staged layer and the full history from committed raw rows alone.

    Snapshots are applied in ascending id, each from its own raw rows; the
    ledger rows are carried over so file identity is kept. Returns the
    rebuilt history.
    """
    raw = source.read("raw").withColumn("file_name", F.col("snapshot_id").cast("string"))
    load = Load(target)
    missing = {i: s for i, s in sorted(source.snapshots.items()) if i not in load.snapshots}
    try:
        staged = stage(load, L.TableLanding(spark, raw, raw), [SnapshotFile(i, str(i), s.file_hash) for i, s in missing.items()]) if missing else {}
        for sid, s in missing.items():
            version(load, sid, replace(staged[sid], file_name=s.file_name, covered_days=s.covered_days))
            if not load.commit():
                raise IngestError("another run is writing to the warehouse that is being rebuilt")
    finally:
        load.clean_up()
    return history_of(target)


def history_of(wh: Warehouse) -> DataFrame:
    """Full history of the committed snapshots."""
    wh = wh.pinned()
    return history.history(wh.read("opened"), wh.read("closed"), wh.added_columns)


def register_views(wh: Warehouse) -> list[str]:
    """Make the committed layers available in SQL by name, and return the names.

    The views are ``raw``, ``staged``, ``history``, ``current_state``, ``summary`` and
    ``ledger``. They show the snapshots committed when this is called; nothing that a
    stopped load left behind is visible.
    """
    wh = wh.pinned()
    views = {
        "raw": wh.read("raw"),
        "staged": wh.read("staged"),
        "history": history_of(wh).select(*spec.HISTORY_COLUMNS, *wh.added_columns),
        "current_state": wh.current_state(),
        "summary": summary_layer(wh),
        "ledger": wh.ledger().select("snapshot_id", "file_name", "file_hash", "n_rows", "processed_at"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
