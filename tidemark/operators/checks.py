"""Reconciliation and audit checks; each returns a DataFrame of results.

During a load the ingest raises when a check fails, so the snapshot never
commits; after a load the same checks can be run over all committed layers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import number_sets
from tidemark.operators.reports import with_all_ids


class ReconciliationError(RuntimeError):
    """A load failed one of its reconciliation checks."""


def stage_count(raw: DataFrame, staged: DataFrame, ids: list[int]) -> DataFrame:
    """Raw and staged row counts of every loaded snapshot, empty ones included, and whether they agree."""
    sides = raw.select("snapshot_id", F.lit(1).alias("r"), F.lit(0).alias("s")).unionByName(
        staged.select("snapshot_id", F.lit(0).alias("r"), F.lit(1).alias("s"))
    )
    counted = sides.groupBy("snapshot_id").agg(F.sum("r").alias("raw_rows"), F.sum("s").alias("staged_rows"))
    return with_all_ids(counted, ids).withColumn("ok", F.col("raw_rows") == F.col("staged_rows"))


def wrong_positions(staged: DataFrame) -> dict[int, int | None]:
    """Snapshots with a row position that is missing or given more than once, each with the lowest repeated one (None: only missing ones).

    Positions are counted in packed sets, so a task sends one row for up to 64 of them. Single positions are looked at only where a set is off.
    """
    sets = number_sets.pack(staged, "row_pos", {"_given": F.lit(True)}, ("snapshot_id",), "_n")
    off = sets.where(F.col("_n") > F.bit_count("_given")).groupBy("snapshot_id").agg(F.min("_word").alias("_word"))
    wrong = {}
    for r in off.collect():
        rows = staged.where((F.col("snapshot_id") == r.snapshot_id) & (number_sets.word("row_pos") == F.lit(r._word)))
        wrong[r.snapshot_id] = rows.groupBy("row_pos").count().where("count > 1").agg(F.min("row_pos")).first()[0]
    return wrong


def open_version_counts(hist: DataFrame, summary: DataFrame) -> DataFrame:
    """Open versions at each loaded snapshot against its row count.

    Versions open at n are those opened at or before n minus those closed at
    or before n, so two small per-snapshot aggregates and a running sum give
    every snapshot at once, without expanding versions.
    """
    opens = hist.groupBy(F.col("valid_from").alias("snapshot_id")).agg(F.count(F.lit(1)).alias("_opens"))
    closes = (
        hist.where(F.col("valid_to").isNotNull())
        .groupBy(F.col("valid_to").alias("snapshot_id"))
        .agg(F.count(F.lit(1)).alias("_closes"))
    )
    ids = summary.select("snapshot_id", "n_rows")
    per = ids.join(opens, "snapshot_id", "left").join(closes, "snapshot_id", "left")
    # One row per loaded snapshot: a running sum over a handful of rows.
    upto = Window.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    open_n = F.sum(F.coalesce("_opens", F.lit(0)) - F.coalesce("_closes", F.lit(0))).over(upto)
    return per.select(
        F.col("snapshot_id").cast("int"),
        F.col("n_rows").cast("long"),
        open_n.cast("long").alias("open_versions"),
    ).withColumn("ok", F.col("n_rows") == F.col("open_versions"))


def multiset_checksums(fields: list[str]) -> list[Column]:
    """Two sums over rows that are equal for equal multisets of the fields, and hardly ever (once in 2^128) for others.

    Each row adds two 64-bit hashes of its values, so the order of rows doesn't matter and no row has to move.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in fields]
    return [F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).cast("string") for h in (F.xxhash64(*values), F.xxhash64(F.lit(1), *values))]


def multiset_difference(left: DataFrame, right: DataFrame, group: list[str], fields: list[str]) -> DataFrame:
    """Per group: rows of ``left`` with no match in ``right`` and the other way.

    Rows are compared on the field values, NULL equal to NULL, repeated rows
    counted: a signed count per distinct row, with map-side partial sums.
    """
    a = left.select(*group, *fields, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    b = right.select(*group, *fields, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    per_row = a.unionByName(b).groupBy(*group, *fields).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    agg = per_row.groupBy(*group).agg(
        F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))).cast("long").alias("extra"),
    )
    return agg


def _valid_at_each(hist: DataFrame, ids: list[int]) -> DataFrame:
    """Each row of ``hist`` once for every one of the ids inside its validity range, as ``snapshot_id``."""
    id_array = F.array(*[F.lit(int(i)) for i in ids]) if ids else F.array().cast("array<int>")
    inside = F.filter(id_array, lambda k: (F.col("valid_from") <= k) & (F.col("valid_to").isNull() | (k < F.col("valid_to"))))
    return hist.withColumn("snapshot_id", F.explode(inside))


def _unequal_snapshots(staged: DataFrame, hist: DataFrame, ids: list[int]) -> list[int]:
    """Ids at which the checksums of the staged rows and of the versions valid then differ.

    Versions are summed by validity range first, so what is repeated for each id is a few sums, not rows.
    """
    sums = [c.cast("decimal(38,0)").alias(name) for name, c in zip(("_a", "_b"), multiset_checksums(spec.PAYLOAD), strict=True)]
    ranges = hist.groupBy("valid_from", "valid_to").agg(F.count("*").alias("_n"), *sums)
    versions = _valid_at_each(ranges, ids).select("snapshot_id", *[(-F.col(c)).alias(c) for c in ("_n", "_a", "_b")])
    rows = staged.groupBy("snapshot_id").agg(F.count("*").alias("_n"), *sums)
    off = rows.unionByName(versions).groupBy("snapshot_id").agg(*[F.sum(c).alias(c) for c in ("_n", "_a", "_b")]).where("_n <> 0 or _a <> 0 or _b <> 0")
    return sorted({r.snapshot_id for r in off.collect()} & set(ids))


def multiset_equal(staged: DataFrame, hist: DataFrame, ids: list[int]) -> DataFrame:
    """Staged rows of each loaded snapshot against the versions valid at it.

    Checksums of the field values tell which snapshots differ, without moving a row. Only the rows of
    those are brought together and counted, each version once for every such snapshot in its validity range.
    """
    base = staged.sparkSession.createDataFrame([(int(i),) for i in ids], "snapshot_id int")
    off = _unequal_snapshots(staged, hist, ids)
    if off:
        sides = staged.where(F.col("snapshot_id").isin(off)), _valid_at_each(hist, off)
        diff = multiset_difference(*[s.select("snapshot_id", *spec.PAYLOAD) for s in sides], ["snapshot_id"], spec.PAYLOAD)
        counted = base.join(diff, "snapshot_id", "left")
    else:
        counted = base.withColumns({"missing": F.lit(0), "extra": F.lit(0)})
    return counted.select(
        "snapshot_id",
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("extra", F.lit(0)).cast("long").alias("extra"),
    ).withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))


def balance(summary: DataFrame) -> DataFrame:
    """Outcome counts against the snapshot's rows and the previous snapshot's rows."""
    w = Window.orderBy("snapshot_id")
    s = summary.withColumn("prev_rows", F.coalesce(F.lag("n_rows").over(w), F.lit(0)).cast("long"))
    return s.select(
        F.col("snapshot_id").cast("int"),
        F.col("n_rows").cast("long"),
        "prev_rows",
        (F.col("n_rows") == F.col("unchanged") + F.col("corrected") + F.col("new") + F.col("new_ambiguous")).alias(
            "incoming_ok"
        ),
        (
            F.col("prev_rows") == F.col("unchanged") + F.col("corrected") + F.col("deleted") + F.col("deleted_ambiguous")
        ).alias("previous_ok"),
    )


def _key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return dup.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))


def _null_violations(df: DataFrame, required: list[str]) -> DataFrame:
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return df.agg(F.count_if(any_null).cast("long").alias("violations"))


CONSTRAINTS = {
    "raw": (["snapshot_id", "row_pos"], ["snapshot_id", "row_pos"]),
    "staged": (["snapshot_id", "row_pos"], ["snapshot_id", "row_pos", *spec.FLAGS, *spec.DIGESTS]),
    "history": (
        ["entity_id", "version"],
        ["entity_id", "version", *spec.DIGESTS, "valid_from", "source_pos", "open_reason", "is_current"],
    ),
    "summary": (["snapshot_id"], [f.name for f in spec.SUMMARY_SCHEMA.fields if f.name != "max_entity_id"]),
    "ledger": (["snapshot_id"], [f.name for f in spec.LEDGER_SCHEMA.fields]),
}


def constraints(layers: dict[str, DataFrame]) -> DataFrame:
    """Key uniqueness and required columns for every layer, one row per layer and rule."""
    out = None
    for layer, (keys, required) in CONSTRAINTS.items():
        df = layers[layer]
        k = _key_violations(df, keys).select(F.lit(layer).alias("layer"), F.lit("key_unique").alias("rule"), "violations")
        n = _null_violations(df, required).select(F.lit(layer).alias("layer"), F.lit("not_null").alias("rule"), "violations")
        part = k.unionByName(n)
        out = part if out is None else out.unionByName(part)
    return out


def history_ranges(hist: DataFrame) -> DataFrame:
    """Shape audit of history: five rules, each with its count of violations."""
    h = hist.select("entity_id", "version", "valid_from", "valid_to", "close_reason", "is_current")
    by_entity = Window.partitionBy("entity_id").orderBy("version")
    per_entity = h.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("version").alias("max_v"), F.min("version").alias("min_v"),
        F.count_distinct("version").alias("d"),
    )
    max_id = h.agg(F.max("entity_id")).first()[0] or 0
    n_entities = per_entity.count()
    entity_gaps = per_entity.sparkSession.createDataFrame(
        [("entity_gaps", int(max_id) - int(n_entities))], "rule string, violations long"
    )
    version_gaps = per_entity.agg(
        F.count_if((F.col("min_v") != 1) | (F.col("max_v") != F.col("n")) | (F.col("d") != F.col("n")))
        .cast("long")
        .alias("violations")
    ).select(F.lit("version_gaps").alias("rule"), "violations")
    w = h.withColumn("_next_from", F.lead("valid_from").over(by_entity)).withColumn(
        "_last", F.lead("version").over(by_entity).isNull()
    )
    range_breaks = w.agg(
        F.count_if(
            ~F.col("_last")
            & (
                F.col("valid_to").isNull()
                | (F.col("valid_to") != F.col("_next_from"))
                | ~F.coalesce(F.col("close_reason") == spec.CORRECTED, F.lit(False))
            )
        )
        .cast("long")
        .alias("violations")
    ).select(F.lit("range_breaks").alias("rule"), "violations")
    open_not_last = w.agg(
        F.count_if(
            (F.col("is_current") & ~F.col("_last")) | (F.col("is_current") != F.col("valid_to").isNull())
        )
        .cast("long")
        .alias("violations")
    ).select(F.lit("open_not_last").alias("rule"), "violations")
    empty_range = h.agg(
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).cast("long").alias("violations")
    ).select(F.lit("empty_range").alias("rule"), "violations")
    return entity_gaps.unionByName(version_gaps).unionByName(range_breaks).unionByName(open_not_last).unionByName(empty_range)
