"""Rows are compared on all their fields, but only digests of them are shuffled and grouped."""

from __future__ import annotations

from tidemark import spec
from tidemark.operators import profile, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_counted_by_value(spark):
    nan = float("nan")
    rows = [("a", "x", None), ("a", None, "x"), ("a", "x", None), ("a ", "x", None), ("A", "x", None)]
    full = [("f", i, c, d, p, "in", "fund", nan if i % 2 else -nan, None, None) for i, (c, d, p) in enumerate(rows)]
    full += [("f", 9, "z", None, None, None, None, zero, None, None) for zero in (0.0, -0.0)] + [("g", *full[0][1:])]
    schema = "file_name string, row_pos long, " + ", ".join(f"{name} {kind.simpleString()}" for name, kind in spec.RAW_FIELDS)
    found = profile.duplicates(spark.createDataFrame(full, schema))
    assert dict(map(tuple, found.collect())) == {"f": 2, "g": 0}
    assert not any("description" in line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line)


def test_suspected_key_edits_need_no_sorted_groups(spark):
    schema = "entity_id long, " + ", ".join(f"{name} {kind.simpleString()}" for name, kind in spec.PAYLOAD_FIELDS)
    schema += ", valid_from int, open_reason string, valid_to int, close_reason string"
    movement = lambda entity, customer, fund, *validity: (entity, customer, None, "p", "ENTRADA", fund, None, "d", None, *validity)
    history = [
        movement(1, "C1", "F", 0, spec.NEW, 1, spec.DELETED), movement(2, "C2", "F", 1, spec.NEW, None, None),
        movement(3, "C3", None, 0, spec.NEW, 1, spec.DELETED), movement(4, "C3", "G", 1, spec.NEW, None, None),
    ]
    found = reports.suspected_key_edits(spark.createDataFrame(history, schema))
    assert sorted(map(tuple, found.collect())) == [(1, "customer_id", 1, 2, "C1", "C2"), (1, "fund", 3, 4, None, "G")]
    assert "SortAggregate" not in _plan(found)
