"""Profiling of raw landed files, before any cleaning.

Every function takes the rows of landed files (``file_name``, ``row_pos`` and
the raw columns, untouched) and profiles each file separately. They are
grouped aggregates keyed by ``file_name``, with map-side partial aggregation,
so a file with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.cleaning import value_digest
from tidemark.operators.reports import ratio_tenths

# Raw date shapes: ISO year-month-day and day-first, by shape alone.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

VALUE_COUNT_COLUMNS = ["type", "fund", "product"]


def schema(rows: DataFrame) -> DataFrame:
    """Column names and simple SQL type names of the raw columns, in stored order."""
    fields = [f for f in rows.schema.fields if f.name not in ("file_name", "row_pos")]
    data = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(fields)]
    return rows.sparkSession.createDataFrame(data, "position int, column_name string, data_type string")


def first_k_per_group(df: DataFrame, group: str, order: str, k: int) -> DataFrame:
    """``(group, order)`` of the ``k`` lowest ``order`` values per group, exactly.

    Spark keeps only the first ``k`` rows of each group in every task before it shuffles them.
    """
    w = Window.partitionBy(group).orderBy(order)
    return df.select(group, order).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def sample(rows: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows of each file (the lowest positions), untouched.

    Only the chosen ``(file_name, row_pos)`` pairs, at most ``n`` per file, are
    broadcast back to pick the rows.
    """
    chosen = first_k_per_group(rows, "file_name", "row_pos", n)
    return rows.join(F.broadcast(chosen), ["file_name", "row_pos"], "left_semi").select(
        "file_name", "row_pos", *spec.RAW_COLUMNS
    )


def volume(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("id_cliente").cast("long").alias("n_customers"),
    )


def volume_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row counts and HyperLogLog++ estimates of distinct customers per file."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("id_cliente", rsd).cast("long").alias("n_customers_approx"),
    )


def nulls(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_name").agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in spec.RAW_COLUMNS]
    )


def _spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file, column and raw row value (quoted so padding shows)."""
    return rows.select(
        "file_name",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw")) for c in columns])
        ).alias("_v"),
    ).select(
        "file_name",
        F.col("_v.column_name").alias("column_name"),
        F.concat(F.lit('"'), F.col("_v.raw"), F.lit('"')).alias("value"),
    )


def value_counts(rows: DataFrame, columns: list[str] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequency of every raw spelling, in one scan for all columns."""
    return (
        _spellings(rows, columns)
        .groupBy("file_name", "column_name", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy("file_name", "column_name", F.col("n").desc(), F.col("value").asc_nulls_first())
    )


def value_counts_approx(rows: DataFrame, columns: list[str] = VALUE_COUNT_COLUMNS, support: float = 0.0075) -> DataFrame:
    """Frequent spellings per file and column.

    Counting distinct spellings is itself a combinable aggregate: partial
    counts are merged map-side, so the shuffle carries one row per spelling
    and task, however skewed the values are, and the counts are exact. Values
    under ``support`` of their file's rows are dropped from the report, which
    keeps every value at or above 1% and none below 0.5%.
    """
    counts = _spellings(rows, columns).groupBy("file_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n_approx")
    )
    totals = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    j = counts.join(totals, "file_name", "inner")
    return j.where(F.col("n_approx") >= F.col("_rows") * F.lit(support)).select(
        "file_name", "column_name", "value", F.col("n_approx").cast("long")
    )


def formats(rows: DataFrame) -> DataFrame:
    """Rows and the smallest example of each date shape per file. Each distinct text is matched once."""
    shape = (
        F.when(F.col("date").rlike(ISO_SHAPE), F.lit("yyyy-mm-dd"))
        .when(F.col("date").rlike(DAY_FIRST_SHAPE), F.lit("dd/mm/yyyy"))
        .otherwise(F.lit("otro"))
    )
    texts = rows.groupBy("file_name", "date").agg(F.count(F.lit(1)).alias("_n"))
    return texts.groupBy("file_name", shape.alias("format")).agg(F.sum("_n").cast("long").alias("n"), F.min("date").alias("example"))


def numeric(rows: DataFrame) -> DataFrame:
    """Min, max, mean (2 decimals), negatives and zeros of the raw amount per file.

    Spark orders NaN above +infinity, so one NaN makes the maximum NaN, and
    the mean follows IEEE arithmetic (NaN with any NaN or both infinities).
    """
    a = F.col("amount")
    return rows.groupBy("file_name").agg(
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.round(F.avg(a), 2).alias("mean_amount"),
        F.count_if(a < 0).cast("long").alias("n_negative"),
        F.count_if(a == 0).cast("long").alias("n_zero"),
    )


def sign_by_group(rows: DataFrame) -> DataFrame:
    a = F.col("amount")
    return (
        rows.groupBy("file_name", "type")
        .agg(
            F.count_if(a > 0).cast("long").alias("positives"),
            F.count_if(a < 0).cast("long").alias("negatives"),
            F.count_if(a == 0).cast("long").alias("zeros"),
            F.count_if(a.isNull()).cast("long").alias("nulls"),
        )
        .orderBy("file_name", F.col("type").asc_nulls_last())
    )


def duplicates(rows: DataFrame) -> DataFrame:
    """Rows minus distinct rows over the raw columns, per file (NULL equals NULL, NaN equals NaN).

    Rows are told apart by a 128-bit digest, so their text isn't shuffled.
    """
    a, b = value_digest(spec.RAW_COLUMNS)
    per_row = rows.groupBy("file_name", a.alias("_a"), b.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("file_name").agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicates"))


def key_uniqueness(rows: DataFrame, column: str = "id_cliente") -> DataFrame:
    per = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct(column).cast("long").alias("n_distinct"),
    )
    return per.select(
        "file_name", F.lit(column).alias("column_name"), "n_rows", "n_distinct",
        (F.col("n_rows") == F.col("n_distinct")).alias("is_unique"),
    )


def group_sizes(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("file_name", "id_cliente").agg(F.count(F.lit(1)).alias("_n"))
    agg = per.groupBy("file_name").agg(
        F.min("_n").cast("long").alias("min_rows"),
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_groups"),
        F.max("_n").cast("long").alias("max_rows"),
    )
    return agg.select(
        "file_name", "min_rows", ratio_tenths(F.col("_rows"), F.col("_groups")).alias("mean_rows"), "max_rows"
    )


def drilldown(rows: DataFrame) -> DataFrame:
    """Every row of the customer on each file's first row, sorted by the raw date text.

    The first row per file is found by its position (one row per file, so its
    broadcast is bounded by the number of files) and joined back on
    ``(file_name, id_cliente)``. Sorting reads its input twice, so the picked rows
    are shuffled before it, which spares a second scan of all rows.
    """
    # Spark sorts all rows to find the least by a text, so only rows at the lowest position get there.
    lowest = rows.groupBy("file_name").agg(F.min("row_pos").alias("row_pos"))
    first = rows.join(F.broadcast(lowest), ["file_name", "row_pos"], "left_semi").groupBy("file_name").agg(F.min_by("id_cliente", "row_pos").alias("id_cliente"))
    picked = rows.join(F.broadcast(first.where(F.col("id_cliente").isNotNull())), ["file_name", "id_cliente"], "left_semi")
    return picked.select("file_name", "row_pos", *spec.RAW_COLUMNS).repartition("file_name", "row_pos").orderBy(
        "file_name", F.col("date").asc_nulls_last(), "row_pos"
    )


def precision(rows: DataFrame, scale: int = 2) -> DataFrame:
    """Finite amounts whose shortest decimal form has more than ``scale`` decimals.

    Casting a double to a wide decimal keeps its shortest decimal form, so a
    value needs more than ``scale`` decimals exactly when rounding it changes it.
    """
    a = F.col("amount")
    finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
    # A double has at most ``scale`` decimals exactly when its nearest such decimal reads as the same double.
    # From 2^53 on, doubles are whole numbers.
    small = F.abs(a) < F.lit(float(2**53))
    over = finite & small & (F.when(small, a).cast(f"decimal(38,{scale})").cast("double") != a)
    return rows.groupBy("file_name").agg(
        F.count_if(finite).cast("long").alias("n_checked"),
        F.count_if(over).cast("long").alias("n_over_precision"),
    )
