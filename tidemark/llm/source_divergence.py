"""Measure how much the sources of each language differ in the terms they use.

Each document is an exact sparse vector of term counts, and the vectors of a source are
summed. The vectors are kept as rows, one for each term that isn't zero, so that no
vocabulary has to pass through the driver. Sources are then compared pair by pair, and with
their language as a whole. Most terms are missing from most sources, so a pair is worked
out from the terms that both have and from totals of each one alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import whole_runs
from tidemark.llm.shared import stored

# Terms are runs of ASCII letters, in lower case, and all characters beyond ASCII; the rest becomes spaces.
LETTERS = bytes(ord(chr(i).lower()) if chr(i) in ascii_letters else i if i >= 128 else 32 for i in range(256))
#: Terms of sources that a task holds before it passes their counts on.
HELD = 300_000
#: Shares are counted in parts of this.
WHOLE = 1_000_000_000
MOST_TERMS = 200


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """The share of a term in a source that has ``total`` terms, one more being granted to each of ``n_terms``; at least 1."""
    counted = (count + 1).cast("decimal(38,0)") * WHOLE
    return F.call_function("div", counted, F.greatest(total + n_terms, F.lit(1)).cast("decimal(38,0)")) + 1


def divergence(p: Column | np.ndarray, q: Column | np.ndarray) -> Column | np.ndarray:
    """How far share p is from q: the whole part of its squared distance over q."""
    squared = (p - q) * (p - q)
    return squared // q if isinstance(squared, np.ndarray) else F.call_function("div", squared, q)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    sources: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in sources.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            names = [pa.repeat(name, len(n)) for name in (lang, source)]
            numbers = [pa.array(c, pa.int64()) for c in (list(n.values()), [documents[t] for t in n])]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["lang", "source", "term", "n", "n_documents"])
        sources.clear()

    held = 0
    for batch in batches:
        langs, names, texts = (batch.column(i) for i in range(3))
        for i in range(batch.num_rows):
            n, documents = sources.setdefault((langs[i].as_py(), names[i].as_py()), (Counter(), Counter()))
            words = texts[i].as_py().encode().translate(LETTERS).split()
            held -= len(n)
            n.update(words)
            documents.update(set(words))
            held += len(n)
            if held > HELD:
                yield from counts()
                held = 0
    yield from counts()


def count_terms(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """How often each source has each term that at least ``least_documents`` documents of its language have.

    Returns ``lang``, ``source``, ``term``, its ``term_id``, the count ``n``, and the count in the whole language, ``lang_n``.
    """
    rows = documents.select("lang", "source", "text").mapInArrow(_counted, "lang string, source string, term string, n long, n_documents long")
    # Counted in tasks already, the rows of a term are few, so they move once, to where its language is counted too.
    rows = rows.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    term = Window.partitionBy("lang", "term")
    rows = rows.withColumn("row_id", F.monotonically_increasing_id())
    rows = rows.withColumns({"all_documents": F.sum("n_documents").over(term), "lang_n": F.sum("n").over(term), "term_id": F.min("row_id").over(term)})
    return stored(rows.where(F.col("all_documents") >= least_documents).select("lang", "source", "term", "term_id", "row_id", "n", "lang_n"), "term-counts")


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share change in the divergence of one from the other, summed by pair."""

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[:2])]
        starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
        return np.vstack([rows[:2, starts], np.add.reduceat(rows[2], starts)])

    held, size = [], 0
    for term, source, p, none in whole_runs(batches):
        for distance in range(1, len(term)):
            first = np.flatnonzero(term[distance:] == term[:-distance])
            if not len(first):
                break
            for a, b in ((first, first + distance), (first + distance, first)):
                change = divergence(p[a], p[b]) - divergence(p[a], none[b]) - divergence(none[a], p[b]) + divergence(none[a], none[b])
                held.append(np.vstack([source[a], source[b], change]))
                size += len(a)
            if size > 1_000_000:
                held = [summed(held)]
                size = 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, summed(held))), ["a", "b", "shared"])


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def source_divergence(documents: DataFrame, least_documents: int = 3, most_terms: int = MOST_TERMS) -> DataFrame:
    """How each source of a language diverges from the others, and by which terms from the whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the highest value first). In the part
    ``pair`` the items are the other sources of the language; in the part ``term`` the ``most_terms`` terms that are
    furthest above their share in the language. A null text, language or source counts as empty; repeated rows count
    each. A source without terms is compared too, and no rows give no rows. Other columns are ignored.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = count_terms(documents, least_documents)
    sizes = counts.groupBy("lang").agg(F.count_if(F.col("row_id") == F.col("term_id")).alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_own"))
    sources = documents.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    none = share(F.lit(0), F.col("total"), F.col("n_terms"))
    sources = stored(sources.select("*", none.alias("none"), F.monotonically_increasing_id().alias("id")), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("n_terms")))
    pairs = _pairs(sources, shares)

    whole = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    terms = shares.join(whole, "lang").withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))).where("p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", _ranked(terms)).where(F.col("rank") <= most_terms)

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": _ranked(pairs)}).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language, summed over all terms."""
    # Terms of one source, against the share that another grants to terms it doesn't have.
    own = shares.groupBy("lang", "id", "p").agg(F.count("*").alias("n")).join(sources.select("lang", F.col("none").alias("other_none")).distinct(), "lang")
    p, none, n = F.col("p"), F.col("other_none"), F.col("n")
    own = stored(own.groupBy("id", "other_none").agg(F.sum(divergence(p, none) * n).alias("from_none"), F.sum(divergence(none, p) * n).alias("to_none")), "own-terms")
    sorted_shares = shares.select("term_id", "id", "p", "none").repartition("term_id").sortWithinPartitions("term_id")
    shared = sorted_shares.mapInArrow(_shared_terms, "a long, b long, shared long").groupBy("a", "b").agg(F.sum("shared").alias("shared"))

    a = sources.select("lang", "source", "n_terms", F.col("id").alias("a"), F.col("none").alias("a_none"), F.col("n_own").alias("a_own"))
    b = sources.select("lang", F.col("source").alias("item"), F.col("id").alias("b"), F.col("none").alias("b_none"), F.col("n_own").alias("b_own"))
    both = a.join(b, "lang").where("a <> b").join(shared, ["a", "b"], "left")
    both = both.join(own.select(F.col("id").alias("a"), F.col("other_none").alias("b_none"), "from_none"), ["a", "b_none"], "left")
    both = both.join(own.select(F.col("id").alias("b"), F.col("other_none").alias("a_none"), "to_none"), ["b", "a_none"], "left")
    neither = (F.col("n_terms") - F.col("a_own") - F.col("b_own")) * divergence(F.col("a_none"), F.col("b_none"))
    value = sum((F.coalesce(c, F.lit(0)) for c in ("from_none", "to_none", "shared")), neither)
    return both.select("lang", "source", "item", value.alias("value"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all ``documents`` diverge."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
