"""Column expressions that clean one raw movement.

Every function maps Columns to a Column, so the whole cleaning step stays a
single projection inside whole-stage code generation: no UDF, no shuffle.
The rule throughout is to standardise what is obvious and to null and flag
what is not; no row is dropped and no value is invented.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import spec

# Characters stripped from both ends of text: the plain space and the no-break space.
TRIM_CHARS = "\u0020\u00a0"

# Accepted date shapes: year-month-day with '-', or day/month/year with '/';
# four-digit year, one- or two-digit month and day.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Spellings of a direction, after trimming and lower-casing.
DIRECTION_SYNONYMS = {
    "entrada": "ENTRADA",
    "in": "ENTRADA",
    "salida": "SALIDA",
    "out": "SALIDA",
}

# The fund catalog, as the names are written.
FUND_NAMES = [
    "Balanceado",
    "Conservador",
    "Crecimiento",
    "Internacional",
    "Mercado Monetario",
    "Renta Fija",
    "Renta Variable",
]

# Runs of whitespace inside a fund name collapse to one space.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Exact money: decimal(18,2); anything at or above 10^16 in magnitude cannot be stored.
MONEY_PRECISION = 18
MONEY_SCALE = 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip leading and trailing spaces and no-break spaces; case and inner spaces stay."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def parse_date(c) -> Column:
    """Trimmed text as year-month-day, else day/month/year; otherwise NULL.

    The shape is checked first so that five-digit years or three-digit months
    never reach the parser; impossible dates such as 2025-02-30 give NULL.
    """
    t = trim_text(c)
    return (
        F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, "d/M/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def _looked_up(key: Column, names: dict[str, str]) -> Column:
    """The name of a key, or NULL. The key is worked out once, not for each name it is compared with."""
    return F.create_map(*[F.lit(text) for pair in names.items() for text in pair])[key]


def map_direction(c) -> Column:
    """Trimmed, lower-cased direction mapped to ENTRADA or SALIDA; otherwise NULL."""
    return _looked_up(F.lower(trim_text(c)), DIRECTION_SYNONYMS)


def match_fund(c) -> Column:
    """Collapse whitespace runs, trim, lower-case, and look the name up in the catalog."""
    return _looked_up(F.lower(trim_text(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))), {name.lower(): name for name in FUND_NAMES})


def to_money(c, precision: int = MONEY_PRECISION, scale: int = MONEY_SCALE) -> Column:
    """A finite double as an exact decimal, sign kept; NaN, infinities and NULL give NULL.

    Rounding is half away from zero on the shortest decimal text of the double
    (so 1.005 becomes 1.01). A finite value too large for the decimal fails the
    whole task with an error, so the snapshot that carries it cannot commit.
    """
    x = _col(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    limit = float(10 ** (precision - scale))
    return (
        F.when(
            finite & (F.abs(x) >= F.lit(limit)),
            F.raise_error(F.concat(F.lit("amount too large for exact money: "), x.cast("string"))),
        )
        .when(finite, x.cast(f"decimal({precision},{scale})"))
        .otherwise(F.lit(None).cast(f"decimal({precision},{scale})"))
    )


def quality_flags() -> dict[str, Column]:
    """Eight never-null flags over the cleaned columns of a staged row."""
    amount = F.col("amount")
    return {
        "invalid_date": F.col("txn_date").isNull(),
        "unknown_direction": F.col("direction").isNull(),
        "unknown_fund": F.col("fund").isNull(),
        "null_amount": amount.isNull(),
        "negative_amount": F.coalesce(amount < 0, F.lit(False)),
        "zero_amount": F.coalesce(amount == 0, F.lit(False)),
        "null_description": F.col("description").isNull(),
        "null_institution": F.col("institution").isNull(),
    }


def fingerprint(columns: list[str]) -> Column:
    """MD5 of the JSON form of the named columns, nulls written out.

    The JSON text separates fields and spells NULL explicitly, so (a, NULL) and
    (NULL, a) never collide the way a plain concatenation would.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}))


def content_hash() -> Column:
    return fingerprint(spec.PAYLOAD)


def key_hash() -> Column:
    return fingerprint(spec.KEY_FIELDS)


def value_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that agree for equal values (NULL equal to NULL, NaN to NaN), and hardly ever (once in 2^128) for others."""
    values = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(F.lit(seed), *values) for seed in (0, 1)]
