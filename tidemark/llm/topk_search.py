"""Exact top-k search by inner product with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to that pivot. For a
query q at distance D from the pivot, the triangle inequality keeps each vector x
at distance r at least |D - r| away from q, so

    q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2  <=  (|q|^2 + |x|^2 - (D - r)^2) / 2.

A search first takes the query's own pivot, which gives a k-th score to beat, and
then only pivots whose bound reaches it. Within a pivot, vectors sorted by distance
form annuli; a query expands them by falling bound and stops at the first one that
can't beat its k-th score. Every vector is indexed and results are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ANNULUS = 256
BLOCK = 16_384


def integer_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x turned into floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(vector).isNotNull() & finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; short ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _inner(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point while every sum stays below 2^53."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(query, score, vec_id, k: int) -> np.ndarray:
    """Positions of each query's k best rows: by score, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


def _upper_bound(query_norm, query_distance, norm, nearest, farthest):
    """The most that an inner product with a vector of an annulus can be."""
    gap = np.maximum(0, np.maximum(nearest - query_distance, query_distance - farthest))
    squares = query_norm**2 + norm**2
    return (squares - gap**2) / 2 + 1 + 1e-9 * squares


def search_block(queries: np.ndarray, query_ids, to_pivot, floor, vectors: np.ndarray, ids, distance, k: int):
    """Each query's k best vectors of one block, as query positions, scores and ids.

    ``floor`` is a score that each query already has k times or more elsewhere, so
    lower ones are of no use.
    """
    order = np.argsort(distance, kind="stable")
    vectors, ids, distance = vectors[order], ids[order], distance[order]
    starts = np.arange(0, len(ids), ANNULUS)
    ends = np.append(starts[1:], len(ids))
    norms = np.sqrt((vectors**2).sum(1))
    bounds = _upper_bound(
        np.sqrt((queries**2).sum(1))[:, None], to_pivot[:, None], np.maximum.reduceat(norms, starts)[None], distance[starts][None], distance[ends - 1][None]
    )
    turn = np.argsort(-bounds, axis=1, kind="stable")
    least = floor.astype(np.float64)
    at, score, found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for step in range(len(starts)):
        annulus = turn[:, step]
        active = np.flatnonzero(bounds[np.arange(len(queries)), annulus] >= least)
        if not len(active):
            break
        new = [(at, score, found)]
        for a in np.unique(annulus[active]):
            mine = active[annulus[active] == a]
            inside = slice(starts[a], ends[a])
            s = _inner(queries[mine], vectors[inside])
            i, j = np.nonzero((s >= least[mine, None]) & (ids[inside][None] != query_ids[mine, None]))
            new.append((mine[i], s[i, j], ids[inside][j]))
        at, score, found = (np.concatenate(c) for c in zip(*new, strict=True))
        kept = _best(at, score, found, k)
        at, score, found = at[kept], score[kept], found[kept]
        full = np.flatnonzero(np.bincount(at, minlength=len(queries)) == k)
        last = np.searchsorted(at, full, side="right") - 1
        least[full] = np.maximum(least[full], score[last])
    return at, score, found


def _searched(queries: DataFrame, vectors: DataFrame, width: int, k: int) -> DataFrame:
    """k best of each query and each (pivot, block, part) it was sent to."""

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        query_ids = q["query_id"].to_numpy()
        at, score, found = search_block(
            _matrix(q["vector"], width), query_ids, q["to_pivot"].to_numpy(), q["floor"].to_numpy(),
            _matrix(v["vector"], width), v["vec_id"].to_numpy(), v["distance"].to_numpy(), k,
        )
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": found, "score": score})

    keys = ["pivot", "block", "part"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 16) -> DataFrame:
    """The k vectors with the highest inner product with each query.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A
    vector is never matched with a query of its own ``vec_id``; a query with fewer than
    k partners gets them all. Repeated vectors each count; of repeated queries one is
    used. Components that a shorter vector lacks count as zero. No rows give no rows.

    The index is fitted on ``n_pivots`` vectors and holds every vector. Vectors of a
    pivot are spread over blocks, and queries over parts, of about ``BLOCK`` rows each,
    so that no task grows with the number of vectors near one pivot.
    """
    spark = vectors.sparkSession
    out = "query_id long, rank int, vec_id long, score long"
    pivot_rows = vectors.orderBy(F.xxhash64("vec_id"), "vector").select("vector").limit(n_pivots).collect()
    if not pivot_rows:
        return spark.createDataFrame([], out)
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    pivots = _matrix([r.vector for r in pivot_rows], width)

    def keyed(batches):
        for batch in batches:
            x = _matrix(batch["vector"], width)
            squares = (x**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * (x @ pivots.T)
            distances = np.sqrt(np.maximum(squares, 0))
            batch["pivot"] = distances.argmin(1)
            batch["distance"] = distances.min(1)
            batch["norm"] = np.sqrt((x**2).sum(1))
            batch["distances"] = list(distances)
            yield batch

    schema = "vec_id long, vector array<long>, pivot long, distance double, norm double"
    index = vectors.mapInPandas(lambda b: (x.drop(columns="distances") for x in keyed(b)), schema)
    near = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    near = near.mapInPandas(keyed, schema + ", distances array<double>")

    pivot_stats = index.groupBy("pivot").agg(
        F.count("*").alias("n"), F.min("distance").alias("nearest"), F.max("distance").alias("farthest"), F.max("norm").alias("norm")
    )
    cells = {r.pivot: r for r in pivot_stats.collect()}
    blocks = F.array(*(F.lit(-(-cells[p].n // BLOCK) if p in cells else 0) for p in range(len(pivots))))
    n_parts = max(1, -(-near.count() // BLOCK))

    index = index.select(
        "pivot", F.pmod(F.xxhash64("vec_id"), F.get(blocks, F.col("pivot"))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"), "vec_id", "vector", "distance",
    )

    def sent(to: DataFrame) -> DataFrame:
        return to.select(
            F.col("vec_id").alias("query_id"), "vector", "pivot", "to_pivot", "floor",
            F.explode(F.sequence(F.lit(0).cast("long"), F.get(blocks, F.col("pivot")) - 1)).alias("block"),
            F.pmod(F.hash("vec_id"), F.lit(n_parts)).alias("part"),
        )

    lowest = F.lit(-(2**63)).cast("long")
    home = sent(near.select("*", F.col("distance").alias("to_pivot"), lowest.alias("floor")))
    first = _ranked(_searched(home, index, width, k), k).drop("rank").checkpoint()

    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(lowest).alias("floor")
    )

    def reaching(batches):
        """Queries, once for each other pivot whose bound reaches the floor."""
        for batch in batches:
            distances = np.array(batch["distances"].tolist())
            for p, cell in cells.items():
                bound = _upper_bound(batch["norm"].to_numpy(), distances[:, p], cell.norm, cell.nearest, cell.farthest)
                sends = (bound >= batch["floor"].to_numpy()) & (batch["pivot"].to_numpy() != p)
                yield batch[sends].assign(pivot=p, to_pivot=distances[sends, p])[["vec_id", "vector", "pivot", "to_pivot", "floor"]]

    others = near.join(floors, "vec_id", "left").fillna({"floor": -(2**63)})
    others = others.mapInPandas(reaching, "vec_id long, vector array<long>, pivot long, to_pivot double, floor long")
    rest = _searched(sent(others), index, width, k)
    return _ranked(first.unionByName(rest), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector of ``embeddings``, among all of them."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
