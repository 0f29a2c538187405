"""tidemark: keyless snapshot history on Spark.

Turns a landing folder of daily full snapshots of financial movements, which
carry no row identifier, into an auditable type-2 history: rows are cleaned and
flagged, each snapshot is matched against the open versions, corrections are
inferred only where they are unambiguous, and every load is reconciled before
it is committed.
"""

__version__ = "0.1.0"
