"""Staging: one cleaned, flagged and fingerprinted row per raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions import cleaning as C


def stage_snapshot(raw: DataFrame, added_columns: dict[str, str] | None = None) -> DataFrame:
    """Clean raw rows without dropping any.

    ``raw`` carries ``snapshot_id``, ``row_pos`` and the eight raw columns. The
    result has the staged layer's columns: the eight cleaned fields, eight
    quality flags and two digests, then ``added_columns``: raw columns as delivered,
    by their new names. It is a pure projection, so it pipelines with the scan and never shuffles.
    """
    added_columns = added_columns or {}
    cleaned = raw.select(
        F.col("snapshot_id").cast("int").alias("snapshot_id"),
        F.col("row_pos").cast("long").alias("row_pos"),
        C.trim_text("id_cliente").alias("customer_id"),
        C.parse_date("date").alias("txn_date"),
        C.trim_text("product").alias("product"),
        C.map_direction("type").alias("direction"),
        C.match_fund("fund").alias("fund"),
        C.to_money("amount").alias("amount"),
        C.trim_text("description").alias("description"),
        C.trim_text("commercial_name").alias("institution"),
        *[F.col(raw_column).alias(name) for name, raw_column in added_columns.items()],
    )
    flags = C.quality_flags()
    return cleaned.select(
        "snapshot_id",
        "row_pos",
        *spec.PAYLOAD,
        *[flags[f].alias(f) for f in spec.FLAGS],
        C.content_hash().alias("content_hash"),
        C.key_hash().alias("key_hash"),
        *added_columns,
    )


def quality_flags(staged: DataFrame) -> DataFrame:
    """The flag columns of staged rows, keyed by snapshot and position."""
    return staged.select("snapshot_id", "row_pos", *spec.FLAGS)
