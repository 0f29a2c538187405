"""Named jobs over a landing folder given as tables.

Every job takes a Spark session and a folder holding the landing tables
(``landing_files.parquet``, ``movement_rows.parquet`` and, for the coherence
report, ``coherence_rules.parquet``) and returns a DataFrame. Jobs that read
the layers first bring the warehouse up to date with an incremental ingest,
which writes nothing when every landed snapshot is already committed. The
warehouse lives under the cluster's shared folder (``spark.checkpoint.dir``),
at a location derived from the landing folder, so jobs share one history.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import checks, diff, gaps, profile, reports, review
from tidemark.plans import ingest
from tidemark.plans.warehouse import Warehouse, shared_dir, warehouse_root_for
from tidemark.sources import landing as L

# Example customer for the per-customer audit: the one holding the most rows.
EXAMPLE_CUSTOMER = "CLI900000001"

_ONE_AT_A_TIME = threading.Lock()


def landing_tables(spark: SparkSession, landing_dir: str) -> L.TableLanding:
    d = landing_dir.rstrip("/")
    return L.TableLanding.from_parquet(spark, f"{d}/landing_files.parquet", f"{d}/movement_rows.parquet")


def raw_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of every landed file, untouched."""
    return landing_tables(spark, landing_dir).all_rows()


def warehouse(spark: SparkSession, landing_dir: str) -> Warehouse:
    """The shared warehouse of a landing folder, brought up to date.

    The listing is read on every call, so files that landed since the last one are loaded.
    """
    place = landing_dir if "://" in landing_dir else os.path.abspath(landing_dir)
    wh = Warehouse(spark, warehouse_root_for(spark, f"tables:{place}"))
    # Runs may overlap, but jobs started together would each prepare the same snapshots.
    with _ONE_AT_A_TIME:
        ingest.incremental_ingest(spark, landing_tables(spark, landing_dir), wh)
    return wh.pinned()


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse under the shared folder, for runs that must start from nothing."""
    return Warehouse(spark, f"{shared_dir(spark)}/tidemark-runs/{purpose}-{uuid.uuid4().hex[:12]}")


def _hist(wh: Warehouse) -> DataFrame:
    return ingest.history_of(wh)


def _current(wh: Warehouse) -> DataFrame:
    return wh.current_state()


def _ids(wh: Warehouse) -> list[int]:
    return wh.committed_ids()


def _middle(ids: list[int]) -> int:
    return ids[len(ids) // 2] if ids else 0


# -- sources and ingest -------------------------------------------------------

def snapshot_manifest(spark, landing_dir):
    """Snapshot files of the landing folder with their ids, in load order."""
    m = L.snapshot_manifest(landing_tables(spark, landing_dir).listing())
    return m.select("snapshot_id", "file_name", "checksum", "load_order")


def file_fingerprint(spark, landing_dir):
    """The SHA-256 of each landed file's bytes, as the landing store reports it.

    For a real folder, :func:`tidemark.sources.landing.file_fingerprints` reads the files.
    """
    return landing_tables(spark, landing_dir).listing().select("file_name", "checksum")


def replay_check(spark, landing_dir):
    """LOAD, SKIP or CONFLICT for each manifest file against an empty ledger."""
    m = L.snapshot_manifest(landing_tables(spark, landing_dir).listing())
    empty = spark.createDataFrame([], spec.LEDGER_SCHEMA)
    return L.replay_check(m, empty).select("snapshot_id", "file_name", "load_order", "decision")


def order_check(spark, landing_dir):
    """OK or OUT_OF_ORDER for each file the replay check lets load, against an empty ledger."""
    m = L.snapshot_manifest(landing_tables(spark, landing_dir).listing())
    empty = spark.createDataFrame([], spec.LEDGER_SCHEMA)
    return L.order_check(L.replay_check(m, empty), empty).select("snapshot_id", "file_name", "verdict")


def raw_ingest(spark, landing_dir):
    """The raw layer: every loaded file's rows, unchanged, with snapshot id and position."""
    return warehouse(spark, landing_dir).read("raw")


def snapshot_ledger(spark, landing_dir):
    return warehouse(spark, landing_dir).ledger().select("snapshot_id", "file_name", "file_hash", "n_rows", "processed_at")


def incremental_ingest(spark, landing_dir):
    """Main entry point: apply pending snapshot files and return the summary layer."""
    return ingest.summary_layer(warehouse(spark, landing_dir))


def apply_snapshot(spark, landing_dir):
    """Versions touched by the last applied snapshot: opened or closed at it."""
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh)
    n = ids[-1] if ids else -1
    h = _hist(wh)
    return h.where((F.col("valid_from") == n) | (F.col("valid_to") == n)).select(*spec.HISTORY_COLUMNS)


def restart_after_stop(spark, landing_dir):
    """Stop an ingest part-way through a snapshot, run again, and return the ledger.

    The stop falls after the version layers of the middle snapshot are
    written and before its ledger row; the rerun must ignore and replace that
    output.
    """
    landing = landing_tables(spark, landing_dir)
    wh = fresh_warehouse(spark, "restart")
    ids = sorted({f.snapshot_id for f in ingest.manifest_files(landing)})
    try:
        ingest.incremental_ingest(spark, landing, wh, stop_at=(_middle(ids), "current"))
    except ingest.StopRequested:
        pass
    ingest.incremental_ingest(spark, landing, wh)
    return wh.ledger().select("snapshot_id", "file_name", "file_hash", "n_rows")


def rebuild_from_raw(spark, landing_dir):
    """Rebuild staged rows and history from the raw layer alone, into a new warehouse."""
    source = warehouse(spark, landing_dir)
    target = fresh_warehouse(spark, "rebuild")
    return ingest.rebuild_from_raw(spark, source, target).select(*spec.HISTORY_COLUMNS)


# -- staging, diff and history ------------------------------------------------

def stage_snapshot(spark, landing_dir):
    return warehouse(spark, landing_dir).read("staged").select(*[f.name for f in spec.STAGED_SCHEMA.fields])


def quality_flags(spark, landing_dir):
    from tidemark.operators.stage import quality_flags as flags

    return flags(warehouse(spark, landing_dir).read("staged"))


def snapshot_diff(spark, landing_dir):
    """The change set of the last applied snapshot against the versions open before it."""
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh)
    return wh.read("changes", ids[-1:]).select("entity_id", "prior_version", "row_pos", "outcome")


def compare_snapshots(spark, landing_dir):
    """Change counts between the first and the last loaded snapshot, without history."""
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh)
    a, b = (ids[0], ids[-1]) if ids else (0, 0)
    counts = diff.count_changes(wh.read("staged", [a]), wh.read("staged", [b]))
    return counts.select(
        F.lit(a).cast("int").alias("old_snapshot"),
        F.lit(b).cast("int").alias("new_snapshot"),
        "outcome",
        F.col("n").cast("long").alias("n"),
    )


def scd2_history(spark, landing_dir):
    return _hist(warehouse(spark, landing_dir)).select(*spec.HISTORY_COLUMNS)


def current_state(spark, landing_dir):
    return _current(warehouse(spark, landing_dir))


def state_as_of(spark, landing_dir):
    """The state at the middle loaded snapshot, from history alone."""
    wh = warehouse(spark, landing_dir)
    return wh.state_as_of(_middle(_ids(wh)))


def change_summary(spark, landing_dir):
    return ingest.summary_layer(warehouse(spark, landing_dir))


def state_changes_between(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh) or [0]
    return reports.state_changes_between(_hist(wh), ids[0], ids[-1])


def entity_version_counts(spark, landing_dir):
    return reports.entity_version_counts(_hist(warehouse(spark, landing_dir)))


def change_feed(spark, landing_dir):
    return reports.change_feed(_hist(warehouse(spark, landing_dir)))


def deleted_movements(spark, landing_dir):
    """What disappeared at the last loaded snapshot."""
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh)
    return reports.deleted_movements(_hist(wh), ids[-1] if ids else -1)


def returned_movements(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.returned_movements(_hist(wh), _ids(wh))


def customer_history(spark, landing_dir):
    return reports.customer_history(_hist(warehouse(spark, landing_dir)), EXAMPLE_CUSTOMER)


def correction_audit(spark, landing_dir):
    return reports.correction_audit(_hist(warehouse(spark, landing_dir)))


def ambiguity_hotspots(spark, landing_dir):
    return reports.ambiguity_hotspots(_hist(warehouse(spark, landing_dir)))


def late_arrivals(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.late_arrivals(_hist(wh), wh.read("staged"), _ids(wh))


def corrections_by_field(spark, landing_dir):
    """Per snapshot, how many inferred corrections changed the amount, the description, or both."""
    return reports.corrections_by_field(_hist(warehouse(spark, landing_dir)))


def top_corrected_customers(spark, landing_dir):
    return reports.top_corrected_customers(_hist(warehouse(spark, landing_dir)))


def outcome_by_product(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.outcome_by_product(wh.read("staged"), _hist(wh))


def product_outcome_trend(spark, landing_dir):
    """Per product, rates of corrections and deletions at each snapshot and their change."""
    wh = warehouse(spark, landing_dir)
    return reports.product_outcome_trend(wh.read("staged"), _hist(wh), _ids(wh))


def entity_lifespans(spark, landing_dir):
    """Per product and fund, how many snapshots entities stay open before they are deleted."""
    wh = warehouse(spark, landing_dir)
    return reports.entity_lifespans(_hist(wh), _ids(wh))


def customer_flows_by_snapshot(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.customer_flows_by_snapshot(_hist(wh), _ids(wh))


def product_report_as_of(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    k = _middle(_ids(wh))
    return reports.product_as_of(wh.state_as_of(k), k)


# -- checks -------------------------------------------------------------------

def check_stage_count(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return checks.stage_count(wh.read("raw"), wh.read("staged"), _ids(wh))


def check_current_count(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return checks.open_version_counts(_hist(wh), wh.read("summary"))


def check_multiset_equal(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    ids = _ids(wh)
    return checks.multiset_equal(wh.read("staged", ids), _hist(wh), ids)


def check_constraints(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    layers = {
        "raw": wh.read("raw"),
        "staged": wh.read("staged"),
        "history": _hist(wh),
        "summary": wh.read("summary"),
        "ledger": wh.ledger(),
    }
    return checks.constraints(layers)


def check_balance(spark, landing_dir):
    return checks.balance(warehouse(spark, landing_dir).read("summary"))


def check_history_ranges(spark, landing_dir):
    return checks.history_ranges(_hist(warehouse(spark, landing_dir)))


# -- reports ------------------------------------------------------------------

def report_snapshots(spark, landing_dir):
    return reports.snapshots(warehouse(spark, landing_dir).ledger())


def report_changes(spark, landing_dir):
    return reports.changes(warehouse(spark, landing_dir).read("summary"))


def report_quality(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.quality(wh.read("staged"), _ids(wh))


def report_sign_by_direction(spark, landing_dir):
    return reports.sign_by_direction(_current(warehouse(spark, landing_dir)))


def report_by_product(spark, landing_dir):
    return reports.by_product(_current(warehouse(spark, landing_dir)))


def report_by_fund(spark, landing_dir):
    return reports.by_fund(_current(warehouse(spark, landing_dir)))


def report_concentration(spark, landing_dir):
    return reports.concentration(_current(warehouse(spark, landing_dir)))


def report_recent_dates(spark, landing_dir):
    return reports.recent_dates(_current(warehouse(spark, landing_dir)))


def report_by_month(spark, landing_dir):
    return reports.by_month(_current(warehouse(spark, landing_dir)))


def quality_trend(spark, landing_dir):
    wh = warehouse(spark, landing_dir)
    return reports.quality_trend(wh.read("staged"), _ids(wh))


def profile_coherence(spark, landing_dir):
    rules = spark.read.parquet(f"{landing_dir.rstrip('/')}/coherence_rules.parquet")
    return reports.coherence(_current(warehouse(spark, landing_dir)), rules)


def report_bundle(spark, landing_dir):
    """Publish every report section over one committed state; returns the section index."""
    from tidemark.plans.bundle import publish_reports

    return publish_reports(spark, warehouse(spark, landing_dir))


# -- profiling of raw files -------------------------------------------------

def profile_schema(spark, landing_dir):
    return profile.schema(raw_rows(spark, landing_dir))


def profile_sample(spark, landing_dir):
    return profile.sample(raw_rows(spark, landing_dir))


def profile_volume(spark, landing_dir):
    return profile.volume(raw_rows(spark, landing_dir))


def profile_volume_approx(spark, landing_dir):
    return profile.volume_approx(raw_rows(spark, landing_dir))


def profile_nulls(spark, landing_dir):
    return profile.nulls(raw_rows(spark, landing_dir))


def profile_value_counts(spark, landing_dir):
    return profile.value_counts(raw_rows(spark, landing_dir))


def value_counts_approx(spark, landing_dir):
    return profile.value_counts_approx(raw_rows(spark, landing_dir))


def profile_formats(spark, landing_dir):
    return profile.formats(raw_rows(spark, landing_dir))


def profile_numeric(spark, landing_dir):
    return profile.numeric(raw_rows(spark, landing_dir))


def profile_sign_by_group(spark, landing_dir):
    return profile.sign_by_group(raw_rows(spark, landing_dir))


def profile_duplicates(spark, landing_dir):
    return profile.duplicates(raw_rows(spark, landing_dir))


def profile_key_uniqueness(spark, landing_dir):
    return profile.key_uniqueness(raw_rows(spark, landing_dir))


def profile_group_sizes(spark, landing_dir):
    return profile.group_sizes(raw_rows(spark, landing_dir))


def profile_drilldown(spark, landing_dir):
    return profile.drilldown(raw_rows(spark, landing_dir))


def profile_precision(spark, landing_dir):
    return profile.precision(raw_rows(spark, landing_dir))


def raw_profile_report(spark, landing_dir):
    """Publish every raw profile section together; returns the section index."""
    from tidemark.plans.bundle import publish_profile

    return publish_profile(spark, raw_rows(spark, landing_dir), fresh_warehouse(spark, "profile").root)


def date_revisions(spark, landing_dir):
    """Per business date, how its movements and totals changed since first reported."""
    return reports.date_revisions(_hist(warehouse(spark, landing_dir)))


def suspected_key_edits(spark, landing_dir):
    """Deletions and new movements that are probably one movement with an edited key field."""
    return reports.suspected_key_edits(_hist(warehouse(spark, landing_dir)))


def unmapped_values(spark, landing_dir):
    """Raw dates, types and funds that cleaning can't interpret, to extend its synonyms and formats."""
    return review.unmapped_values(warehouse(spark, landing_dir).read("raw"))


def ambiguous_pair_proposals(spark, landing_dir):
    """Ambiguous deletions and new movements that are probably one corrected movement, for people to review."""
    return review.ambiguous_pairs(_hist(warehouse(spark, landing_dir)))


def layer_views(spark, landing_dir):
    """Register the committed layers as SQL views and count the rows of each."""
    names = ingest.register_views(warehouse(spark, landing_dir))
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view, count(*) AS n_rows FROM {name}" for name in names))


def flow_gap_days(spark, landing_dir):
    """Customers whose usual daily movements stop for some days, in a snapshot file of its own (``steady_rows.parquet``)."""
    name = f"{L.DEFAULT_PREFIX}.parquet"
    rows = spark.read.parquet(f"{landing_dir.rstrip('/')}/steady_rows.parquet").withColumn("file_name", F.lit(name))
    listing = spark.createDataFrame([(name, None, "steady rows")], "file_name string, landed_at timestamp, checksum string")
    wh = fresh_warehouse(spark, "steady")
    ingest.incremental_ingest(spark, L.TableLanding(spark, listing, rows), wh)
    return gaps.flow_gaps(wh.current_state())
