from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from landing_builder import RAW_DDL, row
from tidemark import spec
from tidemark.operators.stage import stage_snapshot


def stage(spark, rows):
    raw = spark.createDataFrame(
        [(0, i, *[r.get(c) for c in spec.RAW_COLUMNS]) for i, r in enumerate(rows)],
        f"snapshot_id int, row_pos long, {RAW_DDL}",
    )
    return {r.row_pos: r for r in stage_snapshot(raw).collect()}


@pytest.mark.parametrize("fund, name", [("mercado\t monetario", "Mercado Monetario"), ("BALANCEADO\u00a0", "Balanceado"),
                                        ("Renta  Variable", "Renta Variable"), ("Renta", None), ("", None), (None, None)])
def test_fund_names(spark, fund, name):
    s = stage(spark, [row(fund=fund)])[0]
    assert s.fund == name and s.unknown_fund == (name is None)


def test_amounts_keep_their_sign_and_round_to_cents(spark):
    delivered = {-7.125: "-7.13", 0.0: "0.00", -0.001: "0.00", 31.0: "31.00"}
    s = stage(spark, [row(amount=a) for a in delivered])
    for r, (amount, cents) in zip((s[i] for i in range(len(delivered))), delivered.items(), strict=True):
        assert r.amount == Decimal(cents)
        assert (r.null_amount, r.negative_amount, r.zero_amount) == (False, Decimal(cents) < 0, Decimal(cents) == 0)
    missing = stage(spark, [row(amount=None)])[0]
    assert (missing.null_amount, missing.negative_amount, missing.zero_amount) == (True, False, False)


def test_digests_are_equal_exactly_when_the_fields_are(spark):
    variants = [{}, {"type": " OUT"}, {"amount": 12.499}, {"amount": None}, {"description": None}, {"description": ""}, {"product": None},
                {"commercial_name": None}, {"product": None, "commercial_name": "Plan Faro"}, {"date": "14/3/2025"}, {"fund": "?"}]
    s = list(stage(spark, [row(**v) for v in variants]).values())
    for a in s:
        for b in s:
            assert (a.content_hash == b.content_hash) == all(a[f] == b[f] for f in spec.PAYLOAD)
            assert (a.key_hash == b.key_hash) == all(a[f] == b[f] for f in spec.KEY_FIELDS)


def test_trim_strips_space_and_no_break_space_only(spark):
    s = stage(spark, [row(id_cliente="  CLI1  ", description="\tx ", product=" a  b ")])[0]
    assert s.customer_id == "CLI1"
    assert s.description == "\tx"
    assert s.product == "a  b"


def test_blank_description_is_empty_not_null(spark):
    s = stage(spark, [row(description="   ", commercial_name="")])[0]
    assert s.description == "" and not s.null_description
    assert s.institution == "" and not s.null_institution


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-1-5", datetime.date(2025, 1, 5)),
        (" 05/01/2025 ", datetime.date(2025, 1, 5)),
        ("5/1/2025", datetime.date(2025, 1, 5)),
        ("2025-02-30", None),
        ("25-01-01", None),
        ("20250-01-01", None),
        ("2025-001-01", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_date_shapes(spark, text, expected):
    s = stage(spark, [row(date=text)])[0]
    assert s.txn_date == expected
    assert s.invalid_date == (expected is None)


@pytest.mark.parametrize("spelling, label", [("IN", "ENTRADA"), (" Entrada ", "ENTRADA"), ("out", "SALIDA"),
                                              ("\tIN", None), ("otro", None), ("", None), (None, None)])
def test_direction_spellings(spark, spelling, label):
    s = stage(spark, [row(type=spelling)])[0]
    assert s.direction == label and s.unknown_direction == (label is None)


def test_special_amounts(spark):
    s = stage(spark, [row(amount=float("nan")), row(amount=float("inf")), row(amount=0.004), row(amount=1.005)])
    assert s[0].amount is None and s[0].null_amount
    assert s[1].amount is None and s[1].null_amount
    assert s[2].amount == Decimal("0.00") and s[2].zero_amount and not s[2].null_amount
    assert s[3].amount == Decimal("1.01")


def test_amount_too_large_fails(spark):
    with pytest.raises(Exception, match="too large"):
        stage(spark, [row(amount=1e17)])


def test_flags_are_never_null(spark):
    s = stage(spark, [row(**{c: None for c in spec.RAW_COLUMNS})])[0]
    assert all(getattr(s, f) is not None for f in spec.FLAGS)
