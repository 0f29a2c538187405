"""Find the cheapest edits that give a conversation a legal order of turns.

A legal conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept, deleted, given another role, or inserted.

Each turn becomes a symbol for its role and fault. Many conversations share runs of
symbols, so a grammar is made of them (Re-Pair: the most frequent pair of neighbours
becomes a new symbol, again and again). For each symbol a matrix holds the cheapest
edits that lead from one state of the legal order to another. The matrix of a pair is
the min-plus product of its parts', so shared runs are solved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import map_rows

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What an incomplete turn costs more if it stays.
TRUNCATED_COST = 3

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (START, ASSISTANT)
#: The state that a turn with a role's initial leads to.
LEGAL = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The turn that may be inserted in each state, or that a turn may become.
EXPECTED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}

#: Symbols: a role's initial (x: none of the legal ones), in upper case if truncated; d: to be deleted.
SYMBOLS = "suaxSUAXd"
FAULTS = ("blank", "duplicate", "truncated")

# Cost and letters of the cheapest edits from one state to another. Two ways of equal cost
# are never the beginning of one another, so the ASCII-least of them stays the least
# whatever follows, and tuples compare as needed.
Transfer = dict[tuple[int, int], tuple[int, str]]


def _insertions() -> Transfer:
    found = {}
    for start in STATES:
        state, edits = start, ""
        while (start, state) not in found:
            found[start, state] = (len(edits) * COSTS[INSERT], edits)
            state, edits = LEGAL[state, EXPECTED[state][0]], edits + INSERT
    return found


def joined(first: Transfer, second: Transfer) -> Transfer:
    """The min-plus product: the cheapest way through both, the ASCII-least if several cost the same."""
    found: Transfer = {}
    for (i, k), (cost, edits) in first.items():
        for j in STATES:
            if step := second.get((k, j)):
                way = (cost + step[0], edits + step[1])
                if (i, j) not in found or way < found[i, j]:
                    found[i, j] = way
    return found


INSERTIONS = _insertions()


def transfer(symbol: str) -> Transfer:
    """Any insertions, then one edit of a turn."""
    edits = {(s, s): (COSTS[DELETE], DELETE) for s in STATES}
    if symbol != "d":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for state in STATES:
            changed = LEGAL[state, EXPECTED[state][0]]
            edits[state, changed] = (COSTS[REROLE] + extra, REROLE)
        for (state, initial), after in LEGAL.items():
            if initial == symbol.lower():
                edits[state, after] = (COSTS[KEEP] + extra, KEEP)
    return joined(INSERTIONS, edits)


TRANSFERS = [transfer(s) for s in SYMBOLS]


def pair_grammar(line: np.ndarray, most_rules: int = 256) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol until none stands twice.

    ``line`` holds symbols and, between sequences, -1. Returns the shorter line and the
    pair behind each new symbol. More rules save time, but never change a result.
    """
    rules: list[tuple[int, int]] = []
    for new in range(len(SYMBOLS), len(SYMBOLS) + most_rules):
        pairs = (line[:-1] * new + line[1:])[(line[:-1] >= 0) & (line[1:] >= 0)]
        if not len(pairs):
            break
        counts = np.bincount(pairs)
        left, right = divmod(int(counts.argmax()), new)
        if counts.max() < 2:
            break
        at = np.flatnonzero((line[:-1] == left) & (line[1:] == right))
        if left == right:
            # Of overlapping pairs in a run of equal symbols, every second one.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - run) % 2 == 0]
        line[at] = new
        line = np.delete(line, at + 1)
        rules.append((left, right))
    return line, rules


def cheapest_edits(sequences: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and letters of the cheapest edits for each distinct sequence of ``SYMBOLS``, the ASCII-least if several cost the same."""
    distinct = sorted(set(sequences))
    numbers = np.full(256, -1)
    numbers[list(SYMBOLS.encode())] = range(len(SYMBOLS))
    line, rules = pair_grammar(numbers[np.frombuffer(("|".join(distinct) + "|").encode(), np.uint8)])
    transfers = list(TRANSFERS)
    for left, right in rules:
        transfers.append(joined(transfers[left], transfers[right]))
    found, start = {}, 0
    for sequence, end in zip(distinct, np.flatnonzero(line < 0), strict=True):
        parts = [transfers[s] for s in line[start:end]] or [INSERTIONS]
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = joined(parts[0], INSERTIONS)
        found[sequence] = min(whole[START, s] for s in ENDS if (START, s) in whole)
        start = end + 1
    return found


def repaired_turns(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; holds one turn at a time."""
    state, turns = START, iter(turns)
    for edit in edits:
        role, text = (EXPECTED[state], "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        role = EXPECTED[state] if edit == REROLE else role
        state = LEGAL[state, role[0]]
        yield role, text


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns with the first of their ``FAULTS`` (or null) and, in ``copy``, how often role and text stood up to here.

    Text that holds white space only is blank; a turn that repeats role and text of an earlier one
    is a duplicate; a turn whose last other character isn't ``.``, ``!`` or ``?`` is truncated.
    """
    space = r"[\x20\x09-\x0D]"
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?]" + space + r"*+\z"), "truncated")
    )
    return turns.withColumn("digest", digest).withColumn("copy", copy).withColumn("fault", fault)


ORDER = ["turn", "role", "digest", "copy"]
#: Symbols solved together; a longer conversation is solved on its own.
BATCH = 50_000


def _audited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What is wrong with each conversation, and its cheapest edits, from sorted turns without their text."""

    def solved(held: list[tuple]) -> Iterator[tuple]:
        edits = cheapest_edits(h[-1] for h in held)
        for *counts, sequence in held:
            yield *counts, *edits[sequence]

    held, size = [], 0
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        symbols, faults, illegal = bytearray(), dict.fromkeys(FAULTS, 0), 0
        first = last = before = None
        distinct = 0
        for _, turn, initial, fault in turns:
            if initial is None:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault:
                faults[fault] += 1
            symbol = "d" if fault in ("blank", "duplicate") else initial if initial and initial in "sua" else "x"
            symbols += (symbol.upper() if fault == "truncated" else symbol).encode()
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        gaps = last - first + 1 - distinct if distinct else 0
        held.append((conv_id, gaps, *faults.values(), illegal, symbols.decode()))
        size += len(symbols)
        if size > BATCH or len(held) > BATCH:
            yield from solved(held)
            held, size = [], 0
    yield from solved(held)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation: the columns of ``REPORT``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow one another, and ``audit``
    has a letter for each edit in order. Reads ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text
    counts as one space, null turns come first and equal turns by role; rows without a ``conv_id`` form one
    conversation. Conversations in ``conv_ids`` are reported even if they have no turns. No rows give no rows.
    """
    return _audit(marked_turns(_read(turns)), conv_ids)


def _read(turns: DataFrame) -> DataFrame:
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)


def _audit(marked: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    narrow = marked.select("conv_id", *ORDER, "fault")
    if conv_ids is not None:
        narrow = narrow.unionByName(conv_ids.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    narrow = narrow.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return map_rows(narrow.select("conv_id", "turn", F.left("role", F.lit(1)), "fault"), _audited, REPORT)


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The turns of each conversation after its cheapest edits: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Odd rows are read as in ``audit_conversations``. Turns stream past in order, so a conversation needs the memory
    of one letter per turn.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, report, kept in _with_reports(rows):
            for place, (role, text) in enumerate(repaired_turns(kept, report[-1])):
                yield conv_id, place, role, text

    return map_rows(_with_audit(turns, conv_ids), repaired, "conv_id long, place long, role string, text string")


def digest_repairs(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The audit of each conversation and ``repaired_sha256``, of its repaired ``role:text`` joined by line feeds."""

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, report, kept in _with_reports(rows):
            digest = hashlib.sha256()
            for place, (role, text) in enumerate(repaired_turns(kept, report[-1])):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, *report, digest.hexdigest()

    return map_rows(_with_audit(turns, conv_ids), digests, REPORT + ", repaired_sha256 string")


def _with_audit(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each conversation's report, followed by its turns in order."""
    marked = marked_turns(_read(turns))
    reports = _audit(marked, conv_ids)
    both = marked.select("conv_id", *ORDER, "text", F.lit(1).alias("part")).unionByName(
        reports.withColumn("part", F.lit(0)), allowMissingColumns=True
    )
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)
    return both.select("conv_id", *reports.columns[1:], "role", "text")


def _with_reports(rows: Iterator[tuple]) -> Iterator[tuple[int | None, tuple, Iterator[tuple[str, str]]]]:
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        report = next(group)[1:-2]
        yield conv_id, report, ((r[-2], r[-1]) for r in group)
