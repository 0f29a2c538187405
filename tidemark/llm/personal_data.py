"""Find personal data in texts: known forms first, then identifiers that stand in the same contexts.

Addresses, card and phone numbers of a known form are found by patterns. They are the
seeds: the words before them become contexts, and a context that nearly always
introduces one kind of personal data vouches for other identifiers that follow it,
such as a phone number without a country code after "call me at". Those vouch for
further contexts in the next round. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import stored

#: Each kind: a quick test whether a text can hold it, and its pattern.
#: Patterns start only where a run of their characters starts, and never give back what they took, so they read long runs once.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Identifiers of no known form: letters and digits, joined by marks; those with fewer digits are passed over.
UNSEEN = (r"[0-9]", r"(?<![0-9A-Za-z])[A-Za-z]{0,4}+[0-9](?:[._/()-]{0,2}[0-9A-Za-z])++")
UNSEEN_DIGITS = 6
#: Characters before an identifier in which its context is looked for.
CONTEXT = 60

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match is what its form promises."""
    n_digits = F.length(_digits(value))
    return (
        F.when(kind == "ip", value.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"))
        .when(kind == "card", n_digits.between(13, 19) & F.call_function("luhn_check", _digits(value)))
        .when(kind == "phone", n_digits.between(9, 15))
        .when(kind == "unseen", n_digits >= UNSEEN_DIGITS)
        .otherwise(True)
    )


def _matches(text: Column, quick: str, pattern: str) -> Column:
    """Every match with the length of the text since the match before, and its last characters."""
    possible = text.contains(quick) if quick == "@" else text.rlike(quick)
    gaps = F.transform(F.split(text, pattern, -1), lambda t: F.struct(F.length(t).alias("gap"), F.right(t, F.lit(CONTEXT)).alias("before")))
    return F.when(possible, F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("since")))


DOCUMENT = ["doc_id", "text_id"]


def scan_texts(documents: DataFrame) -> DataFrame:
    """All matches in each document, found in one pass over the texts."""
    text = F.coalesce("text", F.lit(""))
    found = [F.struct(F.lit(kind).alias("kind"), _matches(text, *forms).alias("matches")) for kind, forms in (KINDS | {"unseen": UNSEEN}).items()]
    return stored(documents.select("doc_id", F.xxhash64(text).alias("text_id"), F.array(*found).alias("found")), "personal-data")


def locate(scanned: DataFrame) -> DataFrame:
    """A row for each span: ``kind``, ``start``, ``end``, ``value`` and the text ``before`` it.

    Positions count characters from 0, the end excluded. The kind is ``unseen`` for identifiers
    of no known form; those that overlap a span of a known form are left out.
    """
    rows = scanned.select(*DOCUMENT, F.explode("found").alias("found")).select(*DOCUMENT, "found.kind", F.posexplode("found.matches").alias("place", "match"))
    rows = rows.select(*DOCUMENT, "kind", "place", "match.value", "match.since.*").where("value is not null")
    # Repeated rows hold the same matches, which count once.
    rows = rows.repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "kind", "place"])
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy(*DOCUMENT, "kind").orderBy("place"))
    spans = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(_holds(F.col("kind"), F.col("value")))
    known, place = F.col("kind") != "unseen", Window.partitionBy(*DOCUMENT)
    reached = F.max(F.when(known, F.col("end"))).over(place.orderBy("start", F.desc(known)))
    following = F.min(F.when(known, F.col("start"))).over(place.orderBy(F.desc("start"), F.desc(known)))
    spans = spans.withColumns({"reached": reached, "following": following})
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("following", "end") >= F.col("end"))
    return spans.where(known | apart).select(*DOCUMENT, "kind", "start", "end", "value", "before")


def contexts(before: Column) -> Column:
    """The last word before an identifier, and the last two, in lower case, with the marks that follow them."""
    tail = F.lower(before)
    return F.array_distinct(F.filter(F.array(*[F.regexp_extract(tail, rf"(?:\S++\s++){{{n}}}\S*+\z", 0) for n in (1, 2)]), lambda c: c != ""))


def discover(spans: DataFrame, rounds: int = 3, least_share: float = 0.8, least_support: int = 5) -> DataFrame:
    """Unseen identifiers that stand where personal data stands: ``value`` and ``found_kind``.

    Contexts and distinct values form a graph. In each round a context is trusted for the kind that makes up at
    least ``least_share`` of the values it introduces, if their scores add up to ``least_support``; seeds score 1. A value
    gets the highest share of the trusted contexts before it as its score, and the kind of that context.
    """
    edges = stored(spans.select("kind", "value", F.explode(contexts(F.col("before"))).alias("context")).distinct(), "contexts")
    unseen = edges.where("kind = 'unseen'").select("value", "context")
    seeds = edges.where("kind <> 'unseen'").withColumn("score", F.lit(1.0))
    found = None
    for _ in range(rounds):
        if found is None:
            scored = seeds.unionByName(unseen.select("value", "context", F.lit(None).cast("string").alias("kind"), F.lit(0.0).alias("score")))
        else:
            known = found.select("value", F.col("found_kind").alias("kind"), "score")
            scored = seeds.unionByName(unseen.join(known, "value", "left").fillna({"score": 0.0}))
        sums = [F.struct(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias("support"), F.lit(k).alias("kind")) for k in KINDS]
        best = scored.groupBy("context").agg(F.count("*").alias("n_values"), F.greatest(*sums).alias("best"))
        trusted = best.select("context", F.col("best.kind").alias("found_kind"), (F.col("best.support") / F.col("n_values")).alias("score"), "best.support")
        trusted = trusted.where((F.col("score") >= least_share) & (F.col("support") >= least_support))
        pairs = unseen.join(trusted, "context")
        highest = F.max(F.struct("score", "found_kind")).alias("best")
        found = stored(pairs.groupBy("value").agg(highest).select("value", "best.found_kind", "best.score"), "identifiers")
    return found


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind, then start."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind_no"])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame, **options) -> DataFrame:
    """Spans of personal data in each document.

    Returns ``doc_id``; the numbers of spans of a known form, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``;
    ``known_spans`` with those and ``spans`` with all, as ``kind:start:end`` joined by commas. ``options`` are those of
    ``discover``. A null text counts as empty, repeated rows give equal rows, and other columns are ignored.
    """
    scanned = scan_texts(documents)
    spans = stored(locate(scanned), "spans")
    seen = spans.where("kind <> 'unseen'")
    more = spans.where("kind = 'unseen'").join(discover(spans, **options), "value").withColumn("kind", F.col("found_kind"))
    every = seen.withColumn("known", F.lit(True)).unionByName(more.select(*seen.columns).withColumn("known", F.lit(False)))
    row = F.struct(F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("kind_no"), "start", "end", "known")
    listed = every.groupBy(*DOCUMENT).agg(F.collect_list(row).alias("all"), *[F.count_if(F.col("known") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS])
    listed = listed.select(
        F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), *[f"n_{k}" for k in KINDS],
        _joined(F.filter("all", lambda s: s["known"])).alias("known_spans"), _joined(F.col("all")).alias("spans"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_id") == F.col("_text_id"))
    joined = scanned.select(*DOCUMENT).join(listed, same, "left")
    return joined.select("doc_id", *listed.columns[2:]).fillna(0, [f"n_{k}" for k in KINDS]).fillna("", ["known_spans", "spans"])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``, with a digest of the spans of a known form."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("known_spans", 256).alias("base_sha256"), "spans")
