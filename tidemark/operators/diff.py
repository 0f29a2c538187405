"""Keyless snapshot diff: classify incoming rows against the open versions.

Rows carry no identifier, so identity is inferred in two passes:

1. Identical rows pair one to one. Within one content value the n-th lowest
   incoming position pairs with the n-th lowest current entity id, so copies
   never multiply; these pairs are UNCHANGED.
2. Leftovers are counted per candidate key (all fields but amount and
   description) on each side. Exactly one on each side is a CORRECTED pair.
   Incoming leftovers with no current leftover are NEW, current leftovers with
   no incoming one are DELETED, and any other mix is ambiguous on both sides.

Plan shape: one aggregate per content value, with map-side partial counts, settles
every value that stands once on a side at most. Values with copies fetch their rows,
which one more shuffle of narrow rows brings together, numbers and pairs. Values with very
many copies are numbered, and leftovers meet the counts of their key, in blocks of
neighbouring positions. A block has a bounded number of rows, so a value or key that
holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators.ranking import BLOCK_BITS, number_rows

_IN, _CUR = 0, 1

Keep = Callable[[DataFrame], DataFrame]


def _sides(incoming: DataFrame, current: DataFrame) -> DataFrame:
    inc = incoming.select(
        F.lit(_IN).alias("side"),
        F.col("row_pos").cast("long").alias("ord"),
        F.lit(None).cast("int").alias("version"),
        "content_hash",
        "key_hash",
    )
    cur = current.select(
        F.lit(_CUR).alias("side"),
        F.col("entity_id").cast("long").alias("ord"),
        F.col("version").cast("int").alias("version"),
        "content_hash",
        "key_hash",
    )
    return inc.unionByName(cur)


def _both_sides() -> list[Column]:
    """What rows of one group hold on each side; positions and versions are those of the last row."""
    is_in, is_cur = F.col("side") == _IN, F.col("side") == _CUR
    return [
        F.count_if(is_in).alias("n_in"),
        F.count_if(is_cur).alias("n_cur"),
        F.max(F.when(is_in, F.col("ord"))).alias("row_pos"),
        F.max(F.when(is_cur, F.col("ord"))).alias("entity_id"),
        F.max("version").alias("prior_version"),
    ]


_ENDS = ["entity_id", "prior_version", "row_pos"]
_PAIRED = "n_in = 1 and n_cur = 1"


def classify(
    incoming: DataFrame, current: DataFrame, block_bits: int = BLOCK_BITS, keep: Keep = lambda df: df
) -> DataFrame:
    """Six-way change set: one row per pair or leftover.

    ``incoming`` needs ``row_pos, content_hash, key_hash``; ``current`` needs
    ``entity_id, version, content_hash, key_hash``. Returns ``entity_id``,
    ``prior_version``, ``row_pos`` and ``outcome``; inserts have no entity and
    deletions no position. Every incoming row and current entity appears once.
    ``keep`` may store results that several branches read; the change set depends
    neither on it nor on the size of blocks.
    """
    both = _sides(incoming, current)
    # A content value has one key, so grouping by both gives the same groups as by content. Most are settled here, and need their digests no more.
    contents = both.groupBy("content_hash", "key_hash").agg(*_both_sides())
    contents = keep(contents.withColumns({d: F.when(~F.expr(_PAIRED), F.col(d)) for d in spec.DIGESTS}))
    # Kept apart, so that Spark knows how few they are before it plans the joins.
    many = keep(contents.where("n_in > 1 or n_cur > 1").select("content_hash", "key_hash", F.col("n_in").alias("_first"), "n_cur"))
    copies = keep(_paired_copies(both.drop("key_hash"), many, block_bits, keep))

    alone = F.col("n_in") + F.col("n_cur") == 1
    left = contents.where(alone).select("key_hash", *_ENDS).unionByName(copies.where(alone).join(many.select(*spec.DIGESTS), "content_hash").select("key_hash", *_ENDS))
    leftovers = left.select(
        F.when(F.col("row_pos").isNull(), _CUR).otherwise(_IN).alias("side"), F.coalesce("row_pos", "entity_id").alias("ord"), F.col("prior_version").alias("version"), "key_hash"
    )
    unchanged = contents.where(_PAIRED).select(*_ENDS).unionByName(copies.where(_PAIRED).select(*_ENDS)).withColumn("outcome", F.lit(spec.UNCHANGED))
    return unchanged.unionByName(_settled(leftovers, block_bits))


def _paired_copies(both: DataFrame, many: DataFrame, block_bits: int, keep: Keep) -> DataFrame:
    """The n-th incoming and the n-th current row of each content value in ``many``, in one row; the longer side's last ones stand alone.

    All copies of a value are numbered and paired where one shuffle brings them together. Only values with more rows than a block
    are numbered block by block.
    """
    crowded = F.col("_first") + F.col("n_cur") > 1 << block_bits
    few = both.join(many.where(~crowded).select("content_hash", "_first"), "content_hash")
    # Incoming rows come first, so the number of a current row is its place behind them.
    place = F.row_number().over(Window.partitionBy("content_hash").orderBy("side", "ord"))
    few = few.withColumn("copy", place - F.when(F.col("side") == _CUR, F.col("_first")).otherwise(0)).drop("_first")
    spread = number_rows(both.join(keep(many.where(crowded).select("content_hash")), "content_hash"), ["content_hash", "side"], "ord", "copy", block_bits)
    paired = [rows.groupBy("content_hash", "copy").agg(*_both_sides()) for rows in (few, spread)]
    return paired[0].unionByName(paired[1]).select(F.when(~F.expr(_PAIRED), F.col("content_hash")).alias("content_hash"), "n_in", "n_cur", *_ENDS)


def _settled(leftovers: DataFrame, block_bits: int) -> DataFrame:
    """The outcome of every leftover, from what is left of its candidate key on both sides."""
    leftovers = leftovers.withColumn("block", F.shiftright("ord", block_bits))
    key = Window.partitionBy("key_hash")
    per_key = leftovers.groupBy("key_hash", "block").agg(*_both_sides())
    per_key = per_key.select(
        "key_hash", "block", *[F.sum(c).over(key).alias(c) for c in ("n_in", "n_cur")], *[F.max(c).over(key).alias(c) for c in ("entity_id", "prior_version")]
    )
    is_in = F.col("side") == _IN
    corrected = (F.col("n_in") == 1) & (F.col("n_cur") == 1)
    rows = leftovers.join(per_key, ["key_hash", "block"]).where(is_in | ~corrected)
    return rows.select(
        F.when(corrected, F.col("entity_id")).when(~is_in, F.col("ord")).alias("entity_id"),
        F.when(corrected, F.col("prior_version")).when(~is_in, F.col("version")).alias("prior_version"),
        F.when(is_in, F.col("ord")).alias("row_pos"),
        F.when(corrected, F.lit(spec.CORRECTED))
        .when(is_in & (F.col("n_cur") == 0), F.lit(spec.NEW))
        .when(is_in, F.lit(spec.NEW_AMBIGUOUS))
        .when(F.col("n_in") == 0, F.lit(spec.DELETED))
        .otherwise(F.lit(spec.DELETED_AMBIGUOUS))
        .alias("outcome"),
    )


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows of each outcome classifying ``new`` against ``old`` gives, without pairing rows.

    Counts do not depend on which copies pair: per content value min(a, b)
    rows are unchanged, and the leftovers per candidate key decide the rest.
    So two grouped aggregates (per content, then per key) give all six
    counts, each with map-side partial aggregation, and no row is numbered.
    Returns one row per outcome label, zeros included.
    """
    sides = old.select("key_hash", "content_hash", F.lit(0).alias("_new")).unionByName(
        new.select("key_hash", "content_hash", F.lit(1).alias("_new"))
    )
    per_content = sides.groupBy("key_hash", "content_hash").agg(
        F.sum("_new").alias("_a"), F.sum(1 - F.col("_new")).alias("_b")
    )
    per_key = per_content.groupBy("key_hash").agg(
        F.sum(F.least("_a", "_b")).alias("same"),
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("li"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("lc"),
    )
    one = (F.col("li") == 1) & (F.col("lc") == 1)
    mixed = (F.col("li") > 0) & (F.col("lc") > 0) & ~one
    totals = per_key.agg(
        F.coalesce(F.sum("same"), F.lit(0)).alias(spec.UNCHANGED),
        F.count_if(one).alias(spec.CORRECTED),
        F.coalesce(F.sum(F.when(F.col("lc") == 0, F.col("li"))), F.lit(0)).alias(spec.NEW),
        F.coalesce(F.sum(F.when(F.col("li") == 0, F.col("lc"))), F.lit(0)).alias(spec.DELETED),
        F.coalesce(F.sum(F.when(mixed, F.col("li"))), F.lit(0)).alias(spec.NEW_AMBIGUOUS),
        F.coalesce(F.sum(F.when(mixed, F.col("lc"))), F.lit(0)).alias(spec.DELETED_AMBIGUOUS),
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("n")) for o in spec.OUTCOMES])
    )
    return totals.select(stacked.alias("_o")).select("_o.outcome", "_o.n")


def compare_staged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify ``new`` staged rows against ``old`` staged rows, without history.

    The old side's ``row_pos`` stands in for the entity id.
    """
    current = old.select(
        F.col("row_pos").alias("entity_id"),
        F.lit(None).cast("int").alias("version"),
        "content_hash",
        "key_hash",
    )
    return classify(new.select("row_pos", "content_hash", "key_hash"), current)
