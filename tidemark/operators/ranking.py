"""Numbering rows in order without gathering a group into one task.

``row_number()`` needs every row of a group in one task, and over an unpartitioned
window, every row of the data. Here rows are numbered within blocks of neighbouring
positions, which hold a bounded number of rows, and each block adds the rows of the blocks before
it. Only the counts of blocks are gathered, one for up to a million rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Positions whose numbers agree but for this many last bits form a block.
BLOCK_BITS = 20


def number_rows(rows: DataFrame, group: list[str], order: str, out: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Number the rows of each group (of all rows, without group columns) 1, 2, ... by ``order``.

    ``order`` is a whole number, unique within a group; it may have gaps. Group columns must not be null.
    """
    rows = rows.withColumn("_block", F.shiftright(order, block_bits))
    block = [*group, "_block"]
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*block).agg(F.count("*").alias("_n"))
    before = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy(order))
    return rows.withColumn("_place", place).join(before, block).withColumn(out, F.col("_before") + F.col("_place")).drop("_block", "_before", "_place")
