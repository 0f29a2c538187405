"""Sets of whole numbers, packed 64 to a row.

Row positions and entity ids are neighbouring numbers, so a set of them takes one row for
64 numbers, with a bit for each. Such a set is small enough to send to every task, which then tells
members and counts them without moving the rows that carry the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import BLOCK_BITS

_WORD_BITS = 6
_LAST = (1 << _WORD_BITS) - 1


def word(number: str) -> Column:
    """The row of a set that has the bit of a number."""
    return F.shiftright(number, _WORD_BITS).alias("_word")


def pack(rows: DataFrame, number: str, sets: dict[str, Column], group: tuple[str, ...] = (), count: str | None = None) -> DataFrame:
    """One row for each ``_word`` of a group, with the numbers of the rows that meet each condition, and how many rows there are if ``count`` names a column."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(number).bitwiseAND(_LAST).cast("int"))
    packed = [F.coalesce(F.bit_or(F.when(condition, bit)), F.lit(0).cast("long")).alias(name) for name, condition in sets.items()]
    counted = [F.count("*").alias(count)] if count else []
    return rows.groupBy(*group, word(number)).agg(*packed, *counted)


def _up_to(bits: str, number: str) -> Column:
    """The bits of the numbers up to the given one, whose own bit becomes the sign."""
    return F.call_function("shiftleft", F.col(bits), (F.lit(_LAST) - F.col(number).bitwiseAND(_LAST)).cast("int"))


def holds(bits: str, number: str) -> Column:
    """Whether the number is in the set."""
    return _up_to(bits, number) < 0


def place(bits: str, number: str) -> Column:
    """The place of a member, from 1, among the members in its row of the set."""
    return F.bit_count(_up_to(bits, number))


def with_earlier(sets: DataFrame, bits: str) -> DataFrame:
    """Add ``_earlier``, the number of members in the rows before each one. The set must have no groups."""
    size = F.bit_count(bits)
    sets = sets.withColumn("_block", F.shiftright("_word", BLOCK_BITS - _WORD_BITS))
    blocks = sets.groupBy("_block").agg(F.sum(size).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum(size).over(Window.partitionBy("_block").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1))
    counted = sets.withColumn("_within", within).join(blocks.select("_block", before.alias("_before")), "_block")
    return counted.withColumn("_earlier", F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0))).drop("_block", "_before", "_within")
