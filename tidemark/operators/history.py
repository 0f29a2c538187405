"""Type-2 history: gap-free entity ids, opening and closing versions, views.

History is stored as two append-only sets per snapshot: the versions opened
at it (with payload) and the closures recorded at it. A version's full row is
its opening left-joined to its closure, so nothing is ever updated in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import number_sets


def versions_to_open(changes: DataFrame, staged: DataFrame, snapshot_id: int, max_entity_id: int, added_columns: Iterable[str] = ()) -> DataFrame:
    """Every version a snapshot opens, with payload, digests and added columns from its staged row.

    A correction keeps its entity and takes the prior version + 1. New and
    ambiguously new rows get ids above the highest ever used, in position order,
    at version 1; plain and ambiguous inserts share one sequence.

    The positions to open go to every task as packed sets, so only the rows of corrections are shuffled.
    """
    outcome = F.col("outcome")
    kinds = {"_new": outcome.isin(spec.NEW, spec.NEW_AMBIGUOUS), "_ambiguous": outcome == spec.NEW_AMBIGUOUS, "_corrected": outcome == spec.CORRECTED}
    positions = number_sets.pack(changes.where(outcome.isin(spec.NEW, spec.NEW_AMBIGUOUS, spec.CORRECTED)), "row_pos", kinds)
    positions = F.broadcast(number_sets.with_earlier(positions, "_new"))
    rows = staged.select("row_pos", *spec.PAYLOAD, *spec.DIGESTS, *added_columns).withColumn("_word", number_sets.word("row_pos")).join(positions, "_word")
    inserts = rows.where(number_sets.holds("_new", "row_pos")).withColumns({
        "entity_id": F.lit(max_entity_id) + F.col("_earlier") + number_sets.place("_new", "row_pos"),
        "version": F.lit(1),
        "open_reason": F.when(number_sets.holds("_ambiguous", "row_pos"), F.lit(spec.NEW_AMBIGUOUS)).otherwise(F.lit(spec.NEW)),
    })
    prior = changes.where(outcome == spec.CORRECTED).select("row_pos", "entity_id", (F.col("prior_version") + 1).alias("version"), outcome.alias("open_reason"))
    corrections = rows.where(number_sets.holds("_corrected", "row_pos")).join(prior, "row_pos")
    return inserts.unionByName(corrections).select(
        F.lit(snapshot_id).cast("int").alias("snapshot_id"),
        F.col("entity_id").cast("long"),
        F.col("version").cast("int"),
        *spec.PAYLOAD,
        *spec.DIGESTS,
        F.col("row_pos").alias("source_pos"),
        "open_reason",
        *added_columns,
    )


def closures(changes: DataFrame, snapshot_id: int) -> DataFrame:
    """Versions a snapshot ends: corrected, deleted and ambiguously deleted."""
    return changes.where(F.col("outcome").isin(spec.CORRECTED, spec.DELETED, spec.DELETED_AMBIGUOUS)).select(
        F.lit(snapshot_id).cast("int").alias("snapshot_id"),
        F.col("entity_id").cast("long"),
        F.col("prior_version").cast("int").alias("version"),
        F.col("outcome").alias("close_reason"),
    )


def without_closed(versions: DataFrame, closed: DataFrame) -> DataFrame:
    """The versions that none of the closures ends.

    The closures go to every task as packed sets of entity ids, so no version is shuffled.
    """
    ended = number_sets.pack(closed, "entity_id", {"_ended": F.lit(True)}, ("version",))
    marked = versions.withColumn("_word", number_sets.word("entity_id")).join(F.broadcast(ended), ["version", "_word"], "left")
    return marked.where(F.col("_ended").isNull() | ~number_sets.holds("_ended", "entity_id")).drop("_word", "_ended")


def history(opened: DataFrame, closed: DataFrame, added_columns: Iterable[str] = ()) -> DataFrame:
    """Every version with its validity range ``[valid_from, valid_to)``, reasons and added columns."""
    c = closed.select(
        "entity_id",
        "version",
        F.col("snapshot_id").alias("valid_to"),
        "close_reason",
    )
    o = opened.withColumnRenamed("snapshot_id", "valid_from")
    h = o.join(c, ["entity_id", "version"], "left")
    return h.select(
        "entity_id",
        "version",
        *spec.PAYLOAD,
        *spec.DIGESTS,
        "valid_from",
        "source_pos",
        "open_reason",
        "valid_to",
        "close_reason",
        F.col("valid_to").isNull().alias("is_current"),
        *added_columns,
    )


def valid_at(hist: DataFrame, k) -> F.Column:
    """Predicate: the version was open at snapshot ``k`` (a literal or a column)."""
    kc = k if isinstance(k, F.Column) else F.lit(k)
    return (F.col("valid_from") <= kc) & (F.col("valid_to").isNull() | (kc < F.col("valid_to")))


def state_as_of(hist: DataFrame, k: int) -> DataFrame:
    """The state at snapshot ``k``, from history alone."""
    return hist.where(valid_at(hist, k)).select(
        F.lit(k).cast("int").alias("as_of"), "entity_id", "version", *spec.PAYLOAD
    )


def current_state(hist: DataFrame) -> DataFrame:
    """One row per open version: entity id and the eight cleaned fields."""
    return hist.where(F.col("is_current")).select("entity_id", *spec.PAYLOAD)
