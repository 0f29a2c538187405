"""Join documents whose word shingles overlap, with an R-tree over count vectors.

Documents with equal shingle sets form a class, and classes are compared instead of
documents. Two sets with a Jaccard similarity of at least t share one of their first
n - ceil(t * n) + 1 shingles in any common order, so classes meet in blocks by those
shingles. The order puts shingles of crowded hash buckets last, which keeps blocks small.

Within a block, shingles are hashed into groups, and the counts by group are a point
for each set. The sum of the smaller coordinates of two points bounds the overlap of the
sets, and the sum against the upper corner of a box bounds it for all points inside. An
R-tree of such boxes finds the pairs that may reach the threshold. Only sets in such a
pair stay; their shingles are brought together and decide. The result is exact.

Large groups of similar sets, such as one template with another name in each copy, are
cut into parts. Each part is compared within itself and with a few leaders of the group,
which connects most sets. Then only parts that are still apart are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.rows import map_rows, unpacked, whole_runs
from tidemark.llm.shared import stored
from tidemark.llm.text_hashes import U, mixed, shingles

SKETCH_BITS = 20
#: Buckets of the sketch that travel as one row.
SKETCH_PART = 1 << 14
#: About how many sets are compared with each other in one task; larger groups are cut into parts.
BLOCK = 1024
#: Sets of a large group that all its parts are compared with.
LEADERS = 16
LEAF = 32


def set_id(found: np.ndarray) -> int:
    """An order-free 64-bit identity of a shingle set."""
    return int((mixed(found ^ U(0x5BD1E995)).sum(dtype=np.uint64) + U(len(found))).astype(np.int64))


def least_overlap(n: np.ndarray | int, m: np.ndarray | int, percent: int):
    """The smallest intersection with which sets of n and m elements reach the threshold."""
    return -(-percent * (n + m) // (100 + percent))


def group_counts(found: np.ndarray, bits: int) -> np.ndarray:
    """The number of shingles in each of 2^bits groups."""
    return np.bincount((found >> U(64 - bits)).astype(np.int64), minlength=1 << bits)


def point_bits(size: int) -> int:
    """Groups, as a power of two, that give about four shingles each."""
    return min(16, max(5, size.bit_length() - 2))


class CountTree:
    """An R-tree over the group counts of shingle sets that come in order of size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, sizes, percent
        self.levels = [(points, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            corners, least, most = self.levels[-1]
            starts = np.arange(0, len(corners), LEAF)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))

    def candidates(self, query: int) -> np.ndarray:
        """Positions after ``query`` whose overlap with it may reach the threshold."""
        point, size = self.points[query], self.sizes[query]
        inside = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least, most = self.levels[level]
            if level < len(self.levels) - 1:
                inside = (inside[:, None] * LEAF + np.arange(LEAF)).ravel()
                inside = inside[inside < len(corners)]
            inside = inside[(inside >= query // LEAF**level) & (100 * size >= self.percent * least[inside]) & (100 * most[inside] >= self.percent * size)]
            bound = np.minimum(corners[inside], point).sum(1)
            inside = inside[bound >= least_overlap(size, least[inside], self.percent)]
        return inside[inside > query]


def companions(points: list[np.ndarray], sizes: list[int], percent: int) -> list[np.ndarray]:
    """Groups of positions that candidate pairs connect; positions without a candidate are left out.

    Larger sets have more groups. Each resolution has a tree that also holds the finer
    points of larger sets that may be similar, added up to its own number of groups.
    """
    sizes = np.array(sizes)
    group = np.arange(len(sizes))
    by_bits: dict[int, np.ndarray] = {}
    for position in np.argsort(sizes, kind="stable"):
        by_bits.setdefault(len(points[position]), []).append(position)
    for groups, mine in by_bits.items():
        larger = [y for finer, others in by_bits.items() if finer > groups for y in others if percent * sizes[y] <= 100 * sizes[mine[-1]]]
        members = np.array(mine + larger)
        coarse = [points[y].reshape(groups, -1).sum(1) for y in larger]
        tree = CountTree(np.array([points[y] for y in mine] + coarse, np.int32), sizes[members], percent)
        for x in range(len(mine)):
            joined = np.unique(group[members[tree.candidates(x)]])
            if len(joined):
                group[np.isin(group, joined)] = group[members[x]]
    return [np.flatnonzero(group == g) for g, n in zip(*np.unique(group, return_counts=True), strict=True) if n > 1]


def verified_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which links connect; pairs that are connected already are left out."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    # About one group for each shingle, so that different shingles rarely hide in one count.
    bits = int(np.clip(np.ceil(np.log2(np.median(sizes) + 1)), 4, 10))
    tree = CountTree(np.array([group_counts(s, bits) for s in sets]), sizes, percent)
    group = np.arange(len(sets))
    for x, mine in enumerate(sets):
        near = tree.candidates(x)
        for start in range(0, len(near), 64):
            some = near[start : start + 64]
            some = some[group[some] != group[x]]
            if not len(some):
                continue
            others = np.concatenate([sets[y] for y in some])
            at = np.minimum(np.searchsorted(mine, others), len(mine) - 1)
            overlap = np.add.reduceat((mine[at] == others).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for y in some[overlap >= least_overlap(sizes[x], sizes[some], percent)]:
                if group[y] != group[x]:
                    group[group == group[y]] = group[x]
                    yield int(order[x]), int(order[y])


def _shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``point`` of every document, and the partial sketch of each task as ``part`` and ``counts``."""

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        sketch, counted, size = np.zeros(1 << SKETCH_BITS, np.uint32), [], 0
        for doc_id, text in rows:
            found = shingles((text or "").encode(), width)
            counted.append((found >> U(64 - SKETCH_BITS)).astype(np.int32))
            size += len(found)
            if size > 1 << SKETCH_BITS:
                sketch += np.bincount(np.concatenate(counted), minlength=len(sketch)).astype(np.uint32)
                counted, size = [], 0
            point = group_counts(found, point_bits(len(found))).astype(np.uint16).tobytes()
            yield doc_id, len(found), set_id(found) if len(found) else None, point, None, None
        if counted:
            sketch += np.bincount(np.concatenate(counted), minlength=len(sketch)).astype(np.uint32)
        for part, counts in enumerate(sketch.reshape(-1, SKETCH_PART)):
            if counts.any():
                yield None, None, None, None, part, counts.tobytes()

    return stored(map_rows(documents, sets, "doc_id long, n_shingles long, set_id long, point binary, part int, counts binary"), "shingle-sets")


def _crowding(sketches: DataFrame) -> np.ndarray:
    """The order of magnitude of each hash bucket's count, one byte each, whatever the corpus size."""

    def summed(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals: dict[int, np.ndarray] = {}
        for part, counts in rows:
            totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        for part, total in totals.items():
            yield part, np.log2(total + U(1)).astype(np.uint8).tobytes()

    crowding = np.zeros((1 << SKETCH_BITS) // SKETCH_PART * SKETCH_PART, np.uint8).reshape(-1, SKETCH_PART)
    for part, levels in map_rows(sketches.repartition("part"), summed, "part int, levels binary").collect():
        crowding[part] = np.frombuffer(levels, np.uint8)
    return crowding.ravel()


def _first_shingles(documents: DataFrame, crowding: np.ndarray, width: int, percent: int) -> DataFrame:
    """``shingle`` and ``set_id`` for the first shingles of every set, those in the least crowded buckets."""
    shared = documents.sparkSession.sparkContext.broadcast(crowding)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()

        def batch() -> pa.RecordBatch:
            ids = np.repeat(np.array(owners, np.int64), [len(f) for f in firsts])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(firsts).astype(np.int64)), pa.array(ids)], ["shingle", "set_id"])

        owners, firsts, size = [], [], 0
        for (text,) in unpacked(batches):
            found = shingles((text or "").encode(), width)
            if not len(found) or (owner := set_id(found)) in seen:
                continue
            seen.add(owner)
            level = shared.value[(found >> U(64 - SKETCH_BITS)).astype(np.int64)]
            needed = len(found) + percent * len(found) // -100 + 1
            owners.append(owner)
            firsts.append(found[np.argsort(level, kind="stable")[:needed]])
            size += needed
            if size > 200_000:
                yield batch()
                owners, firsts, size = [], [], 0
        if owners:
            yield batch()

    return documents.select("text").mapInArrow(first, "shingle long, set_id long")


def _blocks(postings: DataFrame) -> DataFrame:
    """``block``, ``set_id`` and ``whole``: the sets that meet in some shingle, each distinct company once.

    A company of more than ``BLOCK`` sets comes in slices that share their first set; these are ``whole``, and kept together unseen.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for keys, ids in whole_runs(batches):
            distinct = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
            keys, ids = keys[distinct], ids[distinct]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            names = np.add.reduceat(mixed(ids.astype(np.uint64)), starts).astype(np.int64)
            several = np.flatnonzero(sizes > 1)
            _, first = np.unique(names[several], return_index=True)
            new = [i for i in several[first].tolist() if int(names[i]) not in seen]
            seen.update(names[new].tolist())
            placed = [_placed(ids[starts[i] : starts[i] + sizes[i]]) for i in new]
            if placed:
                columns = [pa.array(np.concatenate(c)) for c in zip(*placed, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "set_id", "whole"])

    dealt = postings.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    return dealt.mapInArrow(blocks, "block long, set_id long, whole boolean").distinct()


def _placed(company: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block, set and ``whole`` for the members of a company, in slices if it is large.

    Large companies of nearly the same sets have nearly the same slices, so that most rows fall together.
    """
    if len(company) <= BLOCK:
        return np.full(len(company), set_id(company.astype(np.uint64))), company, np.zeros(len(company), bool)
    slices = 1 << (2 * len(company) // BLOCK).bit_length()
    names = mixed(np.arange(slices, dtype=np.uint64) + mixed(company[:1].astype(np.uint64)) + U(slices)).astype(np.int64)
    own = (mixed(company[1:].astype(np.uint64)) & U(slices - 1)).astype(np.int64)
    owners = np.concatenate([np.repeat(company[:1], slices), company[1:]])
    return np.concatenate([names, names[own]]), owners, np.ones(len(owners), bool)


def _grouped(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows of each block, which follow one another."""
    return (list(rows) for _, rows in groupby(rows, key=lambda r: r[0]))


def _groups(blocks: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``root`` of the sets that the tree can't rule out; sets of different roots aren't similar.

    Similar sets meet in many blocks. Chains of candidate pairs join those blocks into one
    group, so that the shingles of each set need not travel to every block.
    """

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for members in _grouped(rows):
            _, whole, owners, sizes, found = zip(*members, strict=True)
            if whole[0]:
                first = min(owners)
                yield from ((first, owner) for owner in owners)
                continue
            for company in companions([np.frombuffer(p, np.uint16) for p in found], sizes, percent):
                yield from ((owners[company[0]], owners[i]) for i in company[1:])

    placed = blocks.join(points.select("set_id", "n_shingles", "point"), "set_id").select("block", "whole", "set_id", "n_shingles", "point")
    chains = map_rows(placed.repartition("block").sortWithinPartitions("block"), search, "a long, b long")
    roots = connected_components(chains)
    groups = roots.union(roots.select("root", "root").distinct()).toDF("set_id", "root")
    return stored(groups.join(groups.groupBy("root").agg(F.count("*").alias("members")), "root"), "groups")


def _slice_of(members: Column) -> Column:
    """The slice of a set when so many members are cut into slices of about half a block."""
    return F.pmod(F.xxhash64("set_id"), F.ceil(members * 2 / BLOCK)).cast("int")


def _first_blocks(groups: DataFrame) -> DataFrame:
    """``set_id`` and ``block``: each group as one block, or in parts that its leaders join."""
    small, large = groups.where(F.col("members") <= BLOCK), groups.where(F.col("members") > BLOCK)
    leaders = large.groupBy("root", "members", F.pmod(F.xxhash64("set_id", F.lit(1)), F.lit(LEADERS))).agg(F.min("set_id").alias("set_id"))
    parts = F.sequence(F.lit(0), F.ceil(F.col("members") * 2 / BLOCK).cast("int") - 1)
    placed = large.select("set_id", "root", _slice_of(F.col("members")).alias("part")).union(leaders.select("set_id", "root", F.explode(parts)))
    return small.select("set_id", F.xxhash64("root").alias("block")).union(placed.select("set_id", F.xxhash64("root", "part")).distinct())


def _second_blocks(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id`` and ``block`` for what the first blocks left apart in large groups.

    Sets that links connect already form parts of their own, which need no comparison with
    each other. Small components share parts. Spark joins every two parts that may hold a new link.
    """
    large = groups.where(F.col("members") > BLOCK).join(roots.toDF("set_id", "found"), "set_id", "left")
    large = large.select("set_id", "root", F.coalesce("found", "set_id").alias("found"))
    sizes = large.groupBy("root", "found").agg(F.count("*").alias("size")).withColumn("own", F.col("size") * 2 >= BLOCK)
    rest = sizes.groupBy("root").agg(F.coalesce(F.sum(F.when(~F.col("own"), F.col("size"))), F.lit(0)).alias("rest"))
    shared = F.pmod(F.xxhash64("found"), F.greatest(F.ceil(F.col("rest") * 2 / BLOCK), F.lit(1))).cast("int")
    component = F.when(F.col("own"), F.col("found"))
    placed = large.join(sizes, ["root", "found"]).join(rest, "root")
    placed = stored(placed.select("set_id", "root", component.alias("component"), F.when(F.col("own"), _slice_of(F.col("size"))).otherwise(shared).alias("part")), "parts")
    parts = placed.select("root", "component", "part").distinct()
    order = F.struct("component", "part")
    a, b = parts.select("root", order.alias("a")), parts.select("root", order.alias("b"))
    apart = a.join(b, "root").where((F.col("a") <= F.col("b")) & ~F.coalesce(F.col("a.component") == F.col("b.component"), F.lit(False)))
    block = F.xxhash64("root", "a", "b").alias("block")
    wanted = apart.select("root", F.col("a").alias("side"), block).union(apart.select("root", F.col("b"), block)).distinct()
    wanted = wanted.select("root", "side.*", "block")
    same = (placed["root"] == wanted["root"]) & placed["component"].eqNullSafe(wanted["component"]) & (placed["part"] == wanted["part"])
    return placed.join(wanted, same).select("set_id", "block")


def _links(documents: DataFrame, speakers: DataFrame, blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all similar sets of each block, found in the text of one document of each set."""
    wanted = blocks.groupBy("set_id").agg(F.collect_list("block").alias("blocks")).join(speakers, "set_id")
    members = documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["doc_id"])).select("set_id", "text", "blocks")

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for owner, text, blocks in rows:
            found = shingles((text or "").encode(), width)
            # Rows may repeat a doc_id with another text.
            if len(found) and set_id(found) == owner:
                for block in blocks:
                    yield block, owner, found.tobytes()

    def linked(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group in _grouped(rows):
            for x, y in verified_links([np.frombuffer(data, np.uint64) for _, _, data in group], percent) if len(group) > 1 else ():
                yield group[x][1], group[y][1]

    dealt = map_rows(members, sets, "block long, set_id long, shingles binary").repartition("block").sortWithinPartitions("block")
    return map_rows(dealt, linked, "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs without ASCII white space, with A-Z in lower case. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to, its own included. A text of fewer words has all of them as its one
    shingle. A null text, or one without words, has none and no links. Repeated rows are
    copies like any others, other columns are ignored, and no documents give no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    found = _shingle_sets(documents, width)
    sets = found.where("part is null").drop("part", "counts")
    crowding = _crowding(found.where("part is not null").select("part", "counts"))
    # One document speaks for all with the same set.
    speakers = sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "point")).alias("of")).select("set_id", "of.*")
    blocks = _blocks(_first_shingles(documents, crowding, width, percent))
    groups = _groups(blocks, speakers, percent)
    links = stored(_links(documents, speakers, _first_blocks(groups), width, percent), "links")
    roots = connected_components(links)
    if not groups.where(F.col("members") > BLOCK).isEmpty():
        more = _links(documents, speakers, _second_blocks(groups, roots), width, percent)
        roots = connected_components(links.union(more))

    placed = sets.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    first = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """The documents with the smallest ``doc_id`` of each group of near-duplicates, with all their columns.

    Rows that repeat that ``doc_id`` stay together.
    """
    kept = near_duplicates(documents, percent, width).where("doc_id <=> component_id").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
