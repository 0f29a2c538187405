"""Mix sources, languages and topics to target weights.

Iterative proportional fitting rakes token weights: it scales the cells of a
(source, lang, topic) table to each set of target shares in turn until all hold at
once. Documents are then sampled with probabilities in proportion to the factors
of their cells. Weights that are given by value are met exactly where they can hold together.
Otherwise the factors are bounded, so that a cell of few tokens can't rise until nearly all
other documents are left out. Only the small table of cells takes part in the fitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

DIMENSIONS = ("source", "lang", "topic")

#: The weight that one value may have at most, so that none dominates the mix.
TARGETS: dict[str, float | dict[str, float]] = {"source": 0.2, "lang": 0.5, "topic": 0.8}

#: A bounded factor of a cell is at most so many times what its values need one by one, and never above ``MOST``.
SLACK = 2.0
MOST = 10.0
#: The share of the sample that may be missing from cells whose documents can't be drawn often enough.
MISSING = 0.01


def text_form(text: Column) -> Column:
    """A topic for corpora without topic labels: what a text mainly consists of."""
    size = F.length(text)
    return (
        F.when(F.regexp_count(text, F.lit("[0-9]")) * 20 > size, "figures")
        .when(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) * 20 > size, "markup")
        .when(F.regexp_count(text, F.lit("\n")) * 100 > size, "lines")
        .otherwise("prose")
    )


def _cells(documents: DataFrame, topic: Column) -> DataFrame:
    """Documents with their cell in columns of their own; the original columns are kept in ``document``."""
    return documents.select(
        F.struct("*").alias("document"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(topic, F.lit("")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"),
    )


def _target_shares(cells: DataFrame, dimension: str, target: float | dict[str, float]) -> DataFrame:
    """The share ``wanted`` for each value, its given weight or its present share up to a limit, and the factor it would ``need`` alone.

    What values above the limit give up goes to the others in proportion, none of which rises
    above the limit either. Only where too few values have tokens do all of them exceed it.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    share = (F.sum("tokens") / total).alias("share")
    if isinstance(target, dict):
        given = F.coalesce(*(F.when(F.col(dimension) == v, F.lit(float(w))) for v, w in target.items()), F.lit(0.0))
        weights = cells.groupBy(dimension).agg(F.max(given).alias("wanted"), share)
    else:
        shares = stored(cells.groupBy(dimension).agg(share), "shares")
        limit, scale, capped = float(target), 1.0, 0
        while True:
            above = (F.col("share") > 0) & (F.col("share") * scale >= limit)
            now, rest = shares.agg(F.count_if(above), F.sum(F.when(~above, F.col("share")))).first()
            if now == capped:
                break
            if not rest or now * limit >= 1:
                scale = float("inf")
                break
            capped, scale = now, (1 - now * limit) / rest
        wanted = F.least(F.col("share") * scale, F.lit(limit)) if scale < float("inf") else F.lit(limit)
        weights = shares.withColumn("wanted", F.when(F.col("share") > 0, wanted).otherwise(0.0))
    whole = weights.agg(F.sum("wanted")).first()[0] or 1.0
    weights = weights.withColumn("wanted", F.col("wanted") / whole)
    need = F.when(F.col("share") > 0, F.greatest(F.lit(1.0), F.col("wanted") / F.col("share"))).otherwise(1.0)
    return stored(weights.select(dimension, "wanted", need.alias("need")), "targets")


def _with_factors(cells: DataFrame, factors: dict[str, DataFrame], bounded: bool) -> DataFrame:
    """Cells with ``factor``, the product of the factors of their values, up to a bound if ``bounded``."""
    for dimension, table in factors.items():
        cells = cells.join(table.select(dimension, F.col("factor").alias(f"{dimension}_factor"), F.col("need").alias(f"{dimension}_need")), dimension)
    product, bound = F.lit(1.0), F.lit(SLACK)
    for dimension in factors:
        product, bound = product * F.col(f"{dimension}_factor"), bound * F.col(f"{dimension}_need")
    return cells.withColumn("factor", F.least(product, bound, F.lit(MOST)) if bounded else product).drop(*(f"{d}_{c}" for d in factors for c in ("factor", "need")))


def _fitted(cells: DataFrame, wanted: dict[str, DataFrame], bounded: bool, tolerance: float, max_sweeps: int) -> tuple[DataFrame, bool]:
    """Cells with their fitted ``factor``, and whether the fit came to rest."""
    whole = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    factors = {d: w.select(d, "need", F.lit(1.0).alias("factor")) for d, w in wanted.items()}
    change = 0.0
    for _ in range(max_sweeps):
        for dimension, shares in wanted.items():
            now = _with_factors(cells, factors, bounded).groupBy(dimension).agg((F.sum(F.col("tokens") * F.col("factor")) / whole).alias("now"))
            fitted = shares.join(now, dimension).join(factors[dimension].select(dimension, F.col("factor").alias("before")), dimension)
            factor = F.when(F.col("now") > 0, F.col("before") * F.col("wanted") / F.col("now")).otherwise(F.col("before")).alias("factor")
            # A written table has its true size; a checkpoint would keep the estimate of its plan, which multiplies with every join.
            factors[dimension] = stored(fitted.select(dimension, "need", factor, "before"), "factors")
        # A value that shall vanish has factor 0 from the first sweep on.
        changes = [f.where("factor > 0").select(F.abs(1 - F.col("before") / F.col("factor")).alias("change")) for f in factors.values()]
        change = reduce(DataFrame.unionAll, changes).agg(F.max("change")).first()[0] or 0.0
        if change <= tolerance:
            break
    return _with_factors(cells, factors, bounded), change <= tolerance


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], tolerance: float = 0.01, max_sweeps: int = 12) -> DataFrame:
    """Add to a table of cells with ``tokens`` the ``factor`` that brings every dimension to its target shares.

    A cell's factor is the product of one factor for each of its values. Each sweep fits
    the factors of one dimension after the other, and the fit stops once none changes by
    more than ``tolerance``. Where all targets are weights by value (or a limit of 1, which is none),
    factors may be as high as the weights need. With limits, which matter less than keeping
    documents, and with weights that can't hold together, as when a language has one source only,
    factors are bounded, and the targets are approached for ``max_sweeps``. Values without tokens have factor 1.
    """
    wanted = {d: _target_shares(cells, d, t) for d, t in targets.items()}
    if all(isinstance(t, dict) or t >= 1 for t in targets.values()):
        exact, met = _fitted(cells, wanted, False, tolerance, 2 * max_sweeps)
        if met:
            return exact
    return _fitted(cells, wanted, True, tolerance, max_sweeps)[0]


def _chances(placed: DataFrame, targets: dict[str, float | dict[str, float]] | None) -> DataFrame:
    """Cells with their ``tokens`` and the ``probability`` of their documents."""
    cells = stored(rake(stored(placed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells"), targets or TARGETS), "raked")
    highest = cells.where("tokens > 0").agg(F.max("factor")).first()[0] or 1.0
    # The lowest factor that can count as certain: what the cells above it then lack hardly matters.
    levels = [highest * 0.9**k for k in range(60)]
    lacking = [F.sum(F.col("tokens") * F.greatest(F.col("factor") - level, F.lit(0.0))) for level in levels]
    whole, *lacks = cells.agg(F.sum(F.col("tokens") * F.col("factor")), *lacking).first()
    certain = min((level for level, lack in zip(levels, lacks, strict=True) if (lack or 0) <= MISSING * (whole or 0)), default=highest)
    return cells.select(*DIMENSIONS, "tokens", F.least(F.col("factor") / certain, F.lit(1.0)).alias("probability"))


def _placed(documents: DataFrame, topic: Column | None) -> DataFrame:
    return _cells(documents, text_form(F.col("text")) if topic is None else topic)


def _mixed(documents: DataFrame, targets: dict[str, float | dict[str, float]] | None, topic: Column | None, seed: int) -> DataFrame:
    """Documents with their cell, ``probability`` and whether they are ``sampled``."""
    placed = _placed(documents, topic)
    drawn = F.shiftrightunsigned(F.xxhash64("document.doc_id", F.lit(seed)), 11) / 2.0**53
    return placed.join(_chances(placed, targets).drop("tokens"), list(DIMENSIONS)).withColumn("sampled", drawn < F.col("probability"))


def mixture_shares(documents: DataFrame, targets: dict[str, float | dict[str, float]] | None = None, topic: Column | None = None) -> DataFrame:
    """The share of tokens that each value has and the share it reaches in the sample, on average.

    Returns ``dimension, value, present, reached, kept``; ``kept`` is the part of the value's own tokens that the sample keeps.
    """
    cells = _chances(_placed(documents, topic), targets)
    drawn = F.col("tokens") * F.col("probability")
    tokens, sampled = cells.agg(F.sum("tokens"), F.sum(drawn)).first()
    share = lambda part, whole: F.sum(part) / F.lit(float(whole or 1))
    columns = [share("tokens", tokens).alias("present"), share(drawn, sampled).alias("reached"), F.try_divide(F.sum(drawn), F.sum("tokens")).alias("kept")]
    return reduce(DataFrame.unionAll, [cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(*columns) for d in DIMENSIONS])


def mixing_probabilities(
    documents: DataFrame, targets: dict[str, float | dict[str, float]] | None = None, topic: Column | None = None, seed: int = 7
) -> DataFrame:
    """The sampling probability of each document and whether it is drawn, one row per document.

    ``targets`` gives for source, lang and topic either weights by value (others get
    none) or the highest weight a value may have. Returns ``doc_id, source, lang, topic,
    tokens, probability, sampled``; the best-placed cells have probability 1, so the sample
    has about the target shares of tokens on average and repeats nothing. Where targets can't
    hold together, it keeps documents rather than come closer; ``mixture_shares`` tells the
    shares reached. A null source, lang
    or topic counts as an empty one, a null text has no tokens, repeated rows share their
    fate, and no documents give no rows.
    """
    return _mixed(documents, targets, topic, seed).select("document.doc_id", *DIMENSIONS, "tokens", "probability", "sampled")


def sample_mixture(
    documents: DataFrame, targets: dict[str, float | dict[str, float]] | None = None, topic: Column | None = None, seed: int = 7
) -> DataFrame:
    """The sampled documents with all their columns; see ``mixing_probabilities``."""
    return _mixed(documents, targets, topic, seed).where("sampled").select("document.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing probabilities of all ``documents``."""
    return mixing_probabilities(spark.read.parquet(f"{data_dir}/documents.parquet"))
