"""Fingerprints of texts that are sensitive to edit distance, by order min-hashing.

The substrings of a text, numbered by occurrence so that repeats count, are hashed into
as many bins as a fingerprint has places. The smallest ``KEPT`` of each bin are taken in
the order in which they stand in the text, and their hash fills the place. Two texts agree
on a place if they share those substrings in that order, so moving passages around costs
as much as changing them, which plain min-hashing doesn't see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import map_rows
from tidemark.llm.text_hashes import BASE, BYTE_VALUES, U, mixed

BIN_BITS = 6
KEPT = 2
#: Length of the substrings in bytes; a power of two.
PART = 8


def _numbered(text: bytes) -> np.ndarray:
    """A hash of each substring and its number among equal ones, in text order."""
    parts, size = BYTE_VALUES[np.frombuffer(text, np.uint8)], 1
    while size < PART and len(parts) > size:
        parts = parts[:-size] * U(pow(BASE, size, 1 << 64)) + parts[size:]
        size *= 2
    parts = mixed(parts)
    # Sorting hashes with positions in their lowest bits brings equal ones together in text order.
    low = U((1 << len(parts).bit_length()) - 1)
    order = np.sort(parts & ~low | np.arange(len(parts), dtype=np.uint64))
    at = (order & low).astype(np.int64)
    new = np.append(True, (order[1:] ^ order[:-1]) > low)
    index = np.arange(len(order))
    number = index - np.maximum.accumulate(np.where(new, index, 0))
    repeated = np.flatnonzero(number)
    parts[at[repeated]] = mixed(parts[at[repeated]] + number[repeated].astype(np.uint64) * U(BASE))
    return parts


def fingerprint(text: str) -> str:
    """Four hexadecimal digits for each bin; zeros where a short text leaves it empty."""
    places = np.zeros(1 << BIN_BITS, np.uint16)
    if text:
        found = _numbered(text.encode())
        # A few times as many small hashes as needed nearly always fill every bin.
        limit = min(1.0, 16 * KEPT * len(places) / len(found))
        for share in (limit, 1.0):
            at = np.flatnonzero((found << U(BIN_BITS)) <= U(int(share * (2**64 - 2**12))) + U(2**12 - 1))
            bins = (found[at] >> U(64 - BIN_BITS)).astype(np.int64)
            if share == 1.0 or np.bincount(bins, minlength=len(places)).min() >= KEPT:
                break
        order = np.argsort(found[at], kind="stable")
        at, bins = at[order], bins[order]
        smallest = np.arange(len(at)) - np.searchsorted(bins, bins) < KEPT
        at, bins = at[smallest], bins[smallest]
        in_text = np.lexsort((at, bins))
        at, bins = at[in_text], bins[in_text]
        total = np.zeros(len(places), np.uint64)
        for nth in range(KEPT):
            mine = np.flatnonzero(np.arange(len(at)) - np.searchsorted(bins, bins) == nth)
            total[bins[mine]] = mixed(total[bins[mine]] * U(BASE) + found[at[mine]])
        places[bins] = (total[bins] >> U(48)).astype(np.uint16) | np.uint16(1)
    return places.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The share of places on which two fingerprints agree, among those that either text fills."""
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint16) for x in (one, other))
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def fingerprint_of(text: Column) -> Column:
    """The fingerprints of whole texts; a null text counts as empty."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return (pd.Series([fingerprint(t) for t in batch], dtype=object) for batch in batches)

    return F.pandas_udf(fingerprints, "string")(F.coalesce(text, F.lit("")))


def fingerprinted(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Documents with the fingerprint of a text column, which replaces a column of that name.

    Rows keep their order within partitions. Equal texts have equal fingerprints, repeated
    rows included, and no documents give no rows.
    """
    return documents.withColumn(name, fingerprint_of(F.col(text)))


def compared_in_order(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts, of an edited form of each, and how like they are to one another.

    Reads ``doc_id``, ``text``, ``edited`` and ``guest`` from partitions whose rows are in the
    order to compare; a guest only ends a run of rows and isn't returned. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``, the
    likeness to the row's edited form and to the next row's text.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = None
        for doc_id, text, edited, guest in rows:
            own = fingerprint(text or "")
            if held:
                yield *held, likeness(held[3], own)
            held = None
            if not guest:
                other = fingerprint(edited or "")
                held = doc_id, len(text or ""), hashlib.sha256((edited or "").encode()).hexdigest(), own, other, likeness(own, other)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_rows(texts.select("doc_id", "text", "edited", "guest"), compare, schema)
