"""What people should look at after an ingest: values that cleaning doesn't know, and matches that were left open."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions import cleaning as C
from tidemark.operators.diff import compare_staged

#: Raw columns that cleaning interprets, with the function that gives NULL where it can't.
INTERPRETED = {"date": C.parse_date, "type": C.map_direction, "fund": C.match_fund}


def unmapped_values(raw: DataFrame) -> DataFrame:
    """Raw dates, types and funds that cleaning can't interpret, with the number of rows and the snapshots that have them.

    The cleaning functions run again on the raw rows, which saves joining them with the staged ones.
    """
    failed = [F.when(clean(c).isNull(), F.struct(F.lit(c).alias("field"), C.trim_text(c).alias("value"))) for c, clean in INTERPRETED.items()]
    found = raw.select("snapshot_id", F.explode(F.array_compact(F.array(*failed))).alias("found")).select("snapshot_id", "found.*")
    return found.groupBy("field", "value").agg(
        F.count("*").alias("n_rows"), F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot")
    )


def matching_accuracy(old: DataFrame, new: DataFrame, edit_of: Callable[[Column], Column]) -> DataFrame:
    """How often keyless matching links a row to its own later form, by what was done to the row.

    ``new`` holds the staged rows of ``old`` after known edits, each at its old position. ``edit_of`` gives
    the edit of the row at a position. Rows are counted by edit and outcome; ``n_own`` of them were paired with their own later form.
    """
    changes = compare_staged(old, new).where(F.col("entity_id").isNotNull())
    return changes.groupBy(edit_of(F.col("entity_id")).alias("edit"), "outcome").agg(
        F.count("*").alias("n"), F.count_if(F.col("entity_id") == F.col("row_pos")).alias("n_own")
    )


_KEY = ["snapshot_id", "key_hash"]
_SIDES = ("gone", "come")


def ambiguous_pairs(hist: DataFrame, block_bits: int = 16) -> DataFrame:
    """Ambiguous deletions and ambiguous new movements that are probably one corrected movement.

    Of the movements that a snapshot left ambiguous under one candidate key, two belong together if each is the other's
    single closest by amount. Movements without an amount take no part.

    Equal amounts are first merged, and the closest amount on the other side is then looked up in order. A key is
    split into blocks of ``2 ** block_bits`` cents, so no task gets more distinct amounts of one key than that.
    """
    movement = F.struct("entity_id", "amount", "description")
    known = hist.where(F.col("amount").isNotNull())
    gone = known.where(F.col("close_reason") == spec.DELETED_AMBIGUOUS).select(F.col("valid_to").alias("snapshot_id"), "key_hash", "amount", movement.alias("gone"))
    come = known.where(F.col("open_reason") == spec.NEW_AMBIGUOUS).select(F.col("valid_from").alias("snapshot_id"), "key_hash", "amount", movement.alias("come"))
    amounts = gone.unionByName(come, allowMissingColumns=True).groupBy(*_KEY, "amount").agg(
        *[F.count(side).alias(f"n_{side}") for side in _SIDES], *[F.max(side).alias(side) for side in _SIDES]
    )
    amounts = _with_neighbours(amounts.withColumn("block", F.shiftright((F.col("amount") * 100).cast("long"), block_bits)))
    one_gone, one_come, no_gone, no_come = F.col("n_gone") == 1, F.col("n_come") == 1, F.col("n_gone") == 0, F.col("n_come") == 0
    closest = F.when(one_gone & one_come, F.col("amount")).when(one_gone & no_come, _closest("come")).when(no_gone & one_come, _closest("gone"))
    # Two amounts that name each other meet here; one that isn't answered stays alone.
    met = amounts.withColumn("closest", closest).where("closest is not null").groupBy(
        *_KEY, F.least("amount", "closest").alias("low"), F.greatest("amount", "closest").alias("high")
    ).agg(*[F.max(side).alias(side) for side in _SIDES])
    return met.where("gone is not null and come is not null").select(
        "snapshot_id",
        F.col("gone.entity_id").alias("old_entity"),
        F.col("come.entity_id").alias("new_entity"),
        F.col("gone.amount").alias("amount_before"),
        F.col("come.amount").alias("amount_after"),
        F.col("gone.description").alias("description_before"),
        F.col("come.description").alias("description_after"),
    )


def _with_neighbours(amounts: DataFrame) -> DataFrame:
    """Add, for each side, the next lower and the next higher amount of the key that has a movement on that side."""
    has = {side: F.when(F.col(f"n_{side}") > 0, F.col("amount")) for side in _SIDES}

    def last_seen(value: Column, group: list[str], order: Column) -> Column:
        return F.last(value, ignorenulls=True).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    blocks = amounts.groupBy(*_KEY, "block").agg(
        *[F.max(has[side]).alias(f"{side}_highest") for side in _SIDES], *[F.min(has[side]).alias(f"{side}_lowest") for side in _SIDES]
    )
    blocks = blocks.select(
        *_KEY, "block",
        *[last_seen(F.col(f"{side}_highest"), _KEY, F.asc("block")).alias(f"{side}_in_lower_block") for side in _SIDES],
        *[last_seen(F.col(f"{side}_lowest"), _KEY, F.desc("block")).alias(f"{side}_in_higher_block") for side in _SIDES],
    )
    within = amounts.select(
        "*",
        *[last_seen(has[side], [*_KEY, "block"], F.asc("amount")).alias(f"{side}_lower") for side in _SIDES],
        *[last_seen(has[side], [*_KEY, "block"], F.desc("amount")).alias(f"{side}_higher") for side in _SIDES],
    )
    return within.join(blocks, [*_KEY, "block"]).withColumns(
        {f"{side}_{way}": F.coalesce(f"{side}_{way}", f"{side}_in_{way}_block") for side in _SIDES for way in ("lower", "higher")}
    )


def _closest(side: str) -> Column:
    """The amount on the given side that is closest; NULL if there is none or two are equally close."""
    lower, higher = F.col(f"{side}_lower"), F.col(f"{side}_higher")
    down, up = F.col("amount") - lower, higher - F.col("amount")
    return F.when(higher.isNull() | (down < up), lower).when(lower.isNull() | (up < down), higher)
