"""Column names and schemas shared by every layer.

The cleaning rules themselves live in :mod:`tidemark.functions.cleaning`; this
module only names things so that operators, layers and reports agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one delivered snapshot file, as they arrive.
RAW_FIELDS = [
    ("id_cliente", T.StringType()),
    ("date", T.StringType()),
    ("product", T.StringType()),
    ("type", T.StringType()),
    ("fund", T.StringType()),
    ("amount", T.DoubleType()),
    ("description", T.StringType()),
    ("commercial_name", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# The eight cleaned fields of a movement.
PAYLOAD_FIELDS = [
    ("customer_id", T.StringType()),
    ("txn_date", T.DateType()),
    ("product", T.StringType()),
    ("direction", T.StringType()),
    ("fund", T.StringType()),
    ("amount", T.DecimalType(18, 2)),
    ("description", T.StringType()),
    ("institution", T.StringType()),
]
PAYLOAD = [name for name, _ in PAYLOAD_FIELDS]

# Amount and description may be corrected; every other field identifies a movement.
CORRECTABLE = ["amount", "description"]
KEY_FIELDS = [c for c in PAYLOAD if c not in CORRECTABLE]

FLAGS = [
    "invalid_date",
    "unknown_direction",
    "unknown_fund",
    "null_amount",
    "negative_amount",
    "zero_amount",
    "null_description",
    "null_institution",
]
DIGESTS = ["content_hash", "key_hash"]

# Change outcomes.
UNCHANGED = "UNCHANGED"
CORRECTED = "CORRECTED"
NEW = "NEW"
DELETED = "DELETED"
NEW_AMBIGUOUS = "NEW_AMBIGUOUS"
DELETED_AMBIGUOUS = "DELETED_AMBIGUOUS"
OUTCOMES = [UNCHANGED, CORRECTED, NEW, DELETED, NEW_AMBIGUOUS, DELETED_AMBIGUOUS]
SUMMARY_COUNTS = ["unchanged", "corrected", "new", "deleted", "new_ambiguous", "deleted_ambiguous"]


def _struct(fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


RAW_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("row_pos", T.LongType(), False)]
    + [(n, t, True) for n, t in RAW_FIELDS]
)

STAGED_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("row_pos", T.LongType(), False)]
    + [(n, t, True) for n, t in PAYLOAD_FIELDS]
    + [(f, T.BooleanType(), False) for f in FLAGS]
    + [(d, T.StringType(), False) for d in DIGESTS]
)

CHANGES_SCHEMA = _struct(
    [
        ("snapshot_id", T.IntegerType(), False),
        ("entity_id", T.LongType(), True),
        ("prior_version", T.IntegerType(), True),
        ("row_pos", T.LongType(), True),
        ("outcome", T.StringType(), False),
    ]
)

# A version as opened: payload, digests and where it came from.
OPENED_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("entity_id", T.LongType(), False), ("version", T.IntegerType(), False)]
    + [(n, t, True) for n, t in PAYLOAD_FIELDS]
    + [(d, T.StringType(), False) for d in DIGESTS]
    + [("source_pos", T.LongType(), False), ("open_reason", T.StringType(), False)]
)

CLOSED_SCHEMA = _struct(
    [
        ("snapshot_id", T.IntegerType(), False),
        ("entity_id", T.LongType(), False),
        ("version", T.IntegerType(), False),
        ("close_reason", T.StringType(), False),
    ]
)

# The open versions after a snapshot, with everything a version carries.
CURRENT_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("entity_id", T.LongType(), False), ("version", T.IntegerType(), False)]
    + [(n, t, True) for n, t in PAYLOAD_FIELDS]
    + [(d, T.StringType(), False) for d in DIGESTS]
    + [
        ("valid_from", T.IntegerType(), False),
        ("source_pos", T.LongType(), False),
        ("open_reason", T.StringType(), False),
    ]
)

SUMMARY_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("n_rows", T.LongType(), False)]
    + [(c, T.LongType(), False) for c in SUMMARY_COUNTS]
    + [("max_entity_id", T.LongType(), False)]
)

LEDGER_SCHEMA = _struct(
    [
        ("snapshot_id", T.IntegerType(), False),
        ("file_name", T.StringType(), False),
        ("file_hash", T.StringType(), False),
        ("n_rows", T.LongType(), False),
        ("processed_at", T.TimestampNTZType(), False),
    ]
)

QUALITY_COUNTS = [
    "null_amount",
    "negative_amount",
    "zero_amount",
    "null_description",
    "null_institution",
    "invalid_date",
    "unknown_direction",
    "unknown_fund",
]

QUALITY_SCHEMA = _struct(
    [("snapshot_id", T.IntegerType(), False), ("n_rows", T.LongType(), False)]
    + [(c, T.LongType(), False) for c in QUALITY_COUNTS]
)

HISTORY_COLUMNS = (
    ["entity_id", "version"]
    + PAYLOAD
    + DIGESTS
    + ["valid_from", "source_pos", "open_reason", "valid_to", "close_reason", "is_current"]
)
