"""Remove long passages that an earlier document already has, with a run-length text index.

Every string of ``LENGTH`` bytes is filed under the substring with the smallest hash in it.
Neighbouring strings mostly share that substring, so a text falls into short stretches, and
equal strings always meet under the same hash, whichever texts they are in. Stretches that
occur in several documents unchanged are settled by the smallest document. Others that
agree on one side of the substring go into an index: the Burrows-Wheeler transform of all
stretches under some hashes, kept as runs. Reading every stretch from its end through the index
streams the row of each of its suffixes, and rows that agree on ``LENGTH`` bytes stand
together, with their smallest document sampled at the first. Where a passage of very many
documents leaves too many stretches under one hash for an index, Spark groups their strings
instead. Results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import free_memory, map_rows, unpacked, whole_runs
from tidemark.llm.shared import stored
from tidemark.llm.text_hashes import BASE, BYTE_VALUES, U, mixed

LENGTH = 50
#: Length of the substrings whose hashes file a string; a power of two.
PART = 16
#: Strings in one stretch at most; one number can mark them all.
STRETCH = LENGTH - PART + 1
#: Bytes that one index holds, unless the stretches under one hash alone have more.
INDEX_BYTES = 1 << 20
#: Stretches under one hash that go into an index at most.
INDEX_STRETCHES = 20_000
#: Where the substrings start that cover a stretch, as a column.
OFFSETS = np.arange(0, STRETCH + LENGTH, PART)[:, None]
ALL = np.int64(-1)
HASH = U(0xFFFFFFFF00000000)


def part_hashes(text: bytes) -> np.ndarray:
    """A hash of the ``PART`` bytes from each position on."""
    found, size = BYTE_VALUES[np.frombuffer(text, np.uint8)], 1
    while size < PART:
        found = found[:-size] * U(pow(BASE, size, 1 << 64)) + found[size:]
        size *= 2
    return found


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, file and content of each stretch of a text.

    The file has the hash of the shared substring in its upper half. The lower half has 16
    bits for what stands left of it and 16 for what stands right. Equal strings in two
    stretches reach far enough to one side for those bits to agree.
    """
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    parts = part_hashes(text)
    # Positions in the lower half let the leftmost of equal substrings win.
    least, size = parts * U(0xD6E8FEB86659FD93) & HASH | np.arange(len(parts), dtype=np.uint64), 1
    while size * 2 <= STRETCH:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(text) - LENGTH + 1], least[STRETCH - size :])
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(starts, len(least)))
    at = (least[starts] & ~HASH).astype(np.int64)
    side = STRETCH // 2
    left, right = (mixed(parts[np.clip(at + s, 0, len(parts) - 1)]) >> U(48) for s in (-side, side))
    last = starts + counts + LENGTH - 1 - PART
    # All parts of a stretch, each hashed together with its place.
    content = mixed(parts[np.minimum(starts + OFFSETS, last)] + OFFSETS.astype(np.uint64) * U(BASE)).sum(axis=0)
    content = mixed(content + counts.astype(np.uint64))
    return starts, counts, (least[starts] & HASH | left << U(16) | right).astype(np.int64), content.astype(np.int64)


def identity(filed: np.ndarray, content: np.ndarray) -> np.ndarray:
    """One number for each stretch."""
    return mixed(filed.astype(np.uint64) * U(BASE) + content.astype(np.uint64)).astype(np.int64)


class RunIndex:
    """A run-length Burrows-Wheeler transform of several stretches."""

    def __init__(self, texts: list[bytes], documents: np.ndarray):
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths + 1) - 1
        # Letters from len(texts) on; below are the ends, each a letter of its own.
        letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
        letters[ends] = np.arange(len(texts))
        shifted = lambda rank, by: np.append(rank[by:], np.zeros(min(by, len(rank)), np.int64))[: len(rank)]
        # Several letters fit into one number to start with; each round triples the length that ranks tell apart, or doubles it.
        bits, size, key = (len(texts) + 256).bit_length(), 1, letters
        while bits * 2 * size < 64:
            key = (key << (bits * size)) | shifted(key, size)
            size *= 2
        while True:
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            if LENGTH <= size * 2 <= LENGTH * 2:
                short, short_size = rank, size
            if size >= STRETCH + LENGTH:
                break
            # Some round has to end at half of LENGTH to LENGTH letters.
            times = 3 if len(rank) < 1 << 21 and not LENGTH < size * 3 < LENGTH * 3 / 2 else 2
            key = rank
            for step in range(1, times):
                key = key * len(rank) + shifted(rank, size * step)
            size *= times
        before = letters[order - 1]
        new_run = np.append(True, before[1:] != before[:-1])
        self.run_starts, self.run_of = np.flatnonzero(new_run), np.cumsum(new_run, dtype=np.int32) - 1
        # Rows of equal letters keep their order one step to the left, so each run moves as a whole.
        heads = before[self.run_starts]
        sizes = np.diff(np.append(self.run_starts, len(before)))
        by_letter = np.argsort(heads, kind="stable")
        self.moved_to = np.empty_like(heads)
        self.moved_to[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]
        # Two shorter strings that overlap or touch make up one of LENGTH bytes.
        string = (short * len(letters) + shifted(short, LENGTH - short_size))[order]
        new_string = np.append(True, string[1:] != string[:-1])
        self.string_of = np.cumsum(new_string, dtype=np.int32) - 1
        owner = np.repeat(documents, lengths + 1)[order]
        self.first_document = np.minimum.reduceat(owner, np.flatnonzero(new_string))
        self.lengths, self.documents = lengths, documents

    def repeated(self) -> np.ndarray:
        """For each stretch, a bit for each of its strings that a smaller document has too."""
        marks = np.zeros(len(self.lengths), np.uint64)
        # The end of the n-th stretch is in row n.
        rows, left, active = np.arange(len(self.lengths)), self.lengths.copy(), np.arange(len(self.lengths))
        while len(active):
            run = self.run_of[rows]
            rows = self.moved_to[run] + rows - self.run_starts[run]
            left = left - 1
            whole = np.flatnonzero(self.lengths[active] - left >= LENGTH)
            again = whole[self.first_document[self.string_of[rows[whole]]] < self.documents[active[whole]]]
            marks[active[again]] |= U(1) << left[again].astype(np.uint64)
            more = left > 0
            rows, left, active = rows[more], left[more], active[more]
        return marks.astype(np.int64)


def _filed(documents: DataFrame) -> DataFrame:
    """``filed``, ``content`` and ``doc_id`` of each distinct stretch of each document."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for doc_id, text in unpacked(batches):
            _, _, filed, content = stretches(text.encode())
            _, at = np.unique(identity(filed, content), return_index=True)
            held.append((filed[at], content[at], np.full(len(at), doc_id)))
            size += len(at)
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], ["filed", "content", "doc_id"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], ["filed", "content", "doc_id"])

    return documents.mapInArrow(file, "filed long, content long, doc_id long")


def _in_several(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each key comes with more than one document."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    several = np.minimum.reduceat(documents[order], starts) < np.maximum.reduceat(documents[order], starts)
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(several, np.diff(np.append(starts, len(keys))))
    return out


def _settled(filed: DataFrame) -> DataFrame:
    """``doc_id``, ``stretch``, ``marks`` and ``hash`` of stretches that may repeat an earlier document.

    ``marks`` is ``ALL`` where an earlier document has the whole stretch. It is 0 for the first
    document of a stretch if others that agree on one side need to be compared with it.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files, content, doc_id in whole_runs(batches, 32):
            new = np.append(True, (files[1:] != files[:-1]) | (content[1:] != content[:-1]))
            starts = np.flatnonzero(new)
            later = doc_id > np.repeat(doc_id[starts], np.diff(np.append(starts, len(files))))
            open_now = new.copy()
            open_now[starts] = _in_several(files[starts] >> 16, doc_id[starts]) | _in_several(files[starts] & ~0xFFFF0000, doc_id[starts])
            kept = later | open_now
            columns = [doc_id[kept], identity(files[kept], content[kept]), np.where(later, ALL, 0)[kept], files[kept] >> 32]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "stretch", "marks", "hash"])

    dealt = filed.repartition(F.shiftright("filed", 32)).sortWithinPartitions("filed", "content", "doc_id")
    return stored(dealt.mapInArrow(settle, "doc_id long, stretch long, marks long, hash long"), "stretches")


def _cut_out(documents: DataFrame, open_stretches: DataFrame) -> DataFrame:
    """``hash``, ``doc_id``, ``stretch`` and ``bytes`` of the given stretches."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, wanted in rows:
            data = text.encode()
            starts, counts, filed, content = stretches(data)
            found, at = np.unique(identity(filed, content), return_index=True)
            for i in at[np.isin(found, wanted)]:
                yield int(filed[i]) >> 32, doc_id, int(identity(filed[i : i + 1], content[i : i + 1])[0]), data[starts[i] : starts[i] + counts[i] + LENGTH - 1]

    wanted = open_stretches.groupBy("doc_id").agg(F.collect_list("stretch").alias("wanted"))
    texts = documents.join(wanted, "doc_id").select("doc_id", "text", "wanted")
    return map_rows(texts, cut, "hash long, doc_id long, stretch long, bytes binary")


def _grouped(cut_out: DataFrame) -> DataFrame:
    """What ``_compared`` returns, from every string of the stretches as a row of its own."""
    places = F.sequence(F.lit(0), F.length("bytes") - LENGTH)
    strings = cut_out.select("doc_id", "stretch", "bytes", F.explode(places).alias("place"))
    strings = stored(strings.select("doc_id", "stretch", "place", F.substring("bytes", F.col("place") + 1, F.lit(LENGTH)).alias("string")), "strings")
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    again = strings.join(first, "string").where("first_id < doc_id")
    return again.groupBy("doc_id", "stretch").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))


def _compared(documents: DataFrame, open_stretches: DataFrame) -> DataFrame:
    """``doc_id``, ``stretch`` and ``marks`` of stretches that share strings with an earlier document."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size, last = [], 0, None
        for row in chain(rows, [None]):
            if held and (row is None or size > INDEX_BYTES and row[0] != last):
                _, owners, names, texts = zip(*held, strict=True)
                for doc_id, name, marks in zip(owners, names, RunIndex(texts, np.array(owners)).repeated().tolist(), strict=True):
                    if marks:
                        yield doc_id, name, marks
                held, size = [], 0
            if row is not None:
                held.append(row)
                size += len(row[3])
                last = row[0]

    crowded = stored(open_stretches.groupBy("hash").count().where(F.col("count") > INDEX_STRETCHES).select("hash"), "crowded")
    several = not crowded.isEmpty()
    few = open_stretches.join(F.broadcast(crowded), "hash", "left_anti") if several else open_stretches
    dealt = _cut_out(documents, few).repartition("hash").sortWithinPartitions("hash")
    compared = map_rows(dealt, compare, "doc_id long, stretch long, marks long")
    return compared.union(_grouped(_cut_out(documents, open_stretches.join(F.broadcast(crowded), "hash")))) if several else compared


def removed_bytes(text: bytes, marked: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each byte of a text is in a marked string of the marked stretches."""
    starts, counts, filed, content = stretches(text)
    names = identity(filed, content)
    order = np.argsort(marked)
    marked, marks = marked[order], marks[order]
    at = np.minimum(np.searchsorted(marked, names), len(marked) - 1)
    found = np.where(marked[at] == names, marks[at], 0)
    bits = np.repeat(found, counts) >> (np.arange(counts.sum()) - np.repeat(starts, counts)) & 1
    edges = np.zeros(len(text) + 1, np.int32)
    edges[: len(bits)] += bits.astype(np.int32)
    edges[LENGTH : LENGTH + len(bits)] -= bits.astype(np.int32)
    return np.cumsum(edges)[:-1] > 0


def _cut(text: bytes, marked: np.ndarray, marks: np.ndarray) -> str:
    return np.frombuffer(text, np.uint8)[~removed_bytes(text, marked, marks)].tobytes().decode(errors="ignore")


def _marked(documents: DataFrame) -> DataFrame:
    """Documents with the ``stretches`` they repeat and their ``marks``, null if there are none."""
    texts = documents.where("text is not null").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    settled = _settled(_filed(texts))
    compared = _compared(texts, settled.where("marks = 0").select("hash", "doc_id", "stretch"))
    marks = settled.where("marks <> 0").select("doc_id", "stretch", "marks").union(compared)
    marks = marks.groupBy(F.col("doc_id").alias("marked_id")).agg(F.collect_list(F.struct("stretch", "marks")).alias("marked"))
    rows = documents.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("marked_id"), "text")
    return rows.join(marks, "marked_id", "left").select("document", "text", F.col("marked.stretch").alias("stretches"), F.col("marked.marks").alias("marks"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """What every document loses if repeated passages are removed.

    A byte of the UTF-8 text goes if it is in a string of ``LENGTH`` bytes that also starts
    in a document with a smaller ``doc_id``; strings never run across documents. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per row. A null text is empty, a
    null ``doc_id`` comes before all others, rows with equal ids don't count as earlier than
    one another, other columns are ignored, and no documents give no rows.
    """

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, marked, marks in rows:
            data = (text or "").encode()
            if not marked:
                yield doc_id, len(data), 0, 0, hashlib.sha256(data).hexdigest()
                continue
            gone = removed_bytes(data, np.array(marked), np.array(marks))
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            yield doc_id, len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()

    rows = _marked(documents).select(F.col("document.doc_id").cast("long").alias("doc_id"), "text", "stretches", "marks")
    return map_rows(rows, measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Documents without repeated passages, with all their columns.

    Bytes go as in ``repeated_spans``; of a character that a cut would split, the rest goes
    too. Documents of which nothing is left are dropped, and ``n_chars``, where there is such
    a column, is counted anew for those that changed.
    """

    def kept(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, marked, marks in columns:
            yield pd.Series([t if c is None else _cut(t.encode(), c, m) for t, c, m in zip(texts, marked, marks, strict=True)], dtype=object)
        free_memory()

    rows = _marked(documents).withColumn("kept", F.pandas_udf(kept, "string")("text", "stretches", "marks"))
    rows = rows.where("stretches is null or kept <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return rows.select(
        *(F.when(F.col("stretches").isNotNull(), changed[c]).otherwise(F.col("document")[c]).alias(c) if c in changed else F.col("document")[c].alias(c) for c in documents.columns)
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all ``documents`` lose if passages of earlier ones are removed."""
    return repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
