"""Stream rows through Python inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 2000
BATCH_BYTES = 8_000_000
#: Spark's limit for what it sends to Python at a time.
SENT_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches; few of them exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)


def packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``BATCH_ROWS`` rows and about ``BATCH_BYTES`` of text."""

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes, list)))
        if len(held) == BATCH_ROWS or size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def free_memory() -> None:
    """Give memory that is no longer used back to the system, since Spark keeps idle Python processes."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; what they leave unused is freed after the last one."""
    try:
        yield from batches
    finally:
        free_memory()


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most 4 MB to Python at a time, unless it has a limit of its own.

    Otherwise Spark counts rows only, and ten thousand whole texts take much memory on both sides.
    """
    if spark.conf.get(SENT_BYTES, None) is None:
        spark.conf.set(SENT_BYTES, "4m")


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply a function from the rows of a partition to new rows, both streamed and in order."""
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: tidied(packed(function(unpacked(batches)), arrow)), schema)


def whole_runs(batches: Iterable[pa.RecordBatch], shift: int = 0) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, cut so that rows with equal first numbers, without their last ``shift`` bits, stay together."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if not len(columns[0]):
            continue
        runs = columns[0] >> shift
        start = int(np.searchsorted(runs, runs[-1]))
        if start or held and held[-1][0][-1] >> shift != runs[-1]:
            yield [np.concatenate(c) for c in zip(*held, [c[:start] for c in columns], strict=True)]
            held = []
        held.append([c[start:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]
