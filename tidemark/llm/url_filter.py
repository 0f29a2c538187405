"""Judge URLs by host and path rules, and by boosted trees where no rule fits.

The trees see lexical features only: lengths, depth, share of digits, entropy,
number of parameters, and how often training URLs with the same host suffix were
blocked. Everything runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdicts by host and path; a host stands for its subdomains too.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

FEATURES = ["url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters", "domain_blocked", "suffix_blocked"]
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, AUTHORITY, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path from its slash up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or null. One expression for a hand-kept list of rules."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _occurrences(text: Column, part: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns(
        {
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_labels": _occurrences(F.col("host"), "."),
            "depth": _occurrences(F.col("path"), "/"),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
            "hyphens": _occurrences(F.col("host"), "-"),
            "entropy": entropy,
            "parameters": F.regexp_count(url, F.lit("[?&][^&#]")),
            "domain": F.substring_index("host", ".", -2),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and suffix statistics; ``constant`` is the verdict where labels left nothing to learn."""

    trees: GBTClassificationModel | None
    blocked: dict[str, DataFrame]
    prior: float
    constant: str

    def vectors(self, urls: DataFrame) -> DataFrame:
        for level, shares in self.blocked.items():
            urls = urls.join(shares, level, "left").fillna({f"{level}_blocked": self.prior})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(urls)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score`` (0 to 1) and ``model_verdict`` to rows with features."""
        if self.trees is None:
            return urls.withColumns({"block_score": F.lit(float(self.constant == "block")), "model_verdict": F.lit(self.constant)})
        scored = self.trees.transform(self.vectors(urls)).withColumn("block_score", vector_to_array("probability")[1])
        return scored.withColumn("model_verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))


def fit_url_model(labelled: DataFrame, max_rows: int = 10_000, n_trees: int = 20, depth: int = 4) -> UrlModel:
    """Learn from rows with ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

    At most ``max_rows`` of them are used, picked by a hash of the URL. Without rows the
    model allows everything; with rows of one verdict only, it always gives that one.
    """
    picked = labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked"))
    picked = with_features(picked.orderBy(F.xxhash64("url"), "url").limit(max_rows)).checkpoint()
    rows, prior = picked.agg(F.count("*"), F.avg("blocked")).first()
    if not rows or prior in (0.0, 1.0):
        return UrlModel(None, {}, 0.0, "block" if prior == 1.0 else "allow")
    # A few rows say little about a suffix, so its share is drawn towards the overall one.
    smoothed = (F.sum("blocked") + 10 * prior) / (F.count("*") + 10)
    blocked = {level: picked.groupBy(level).agg(smoothed.alias(f"{level}_blocked")).checkpoint() for level in ("domain", "suffix")}
    model = UrlModel(None, blocked, prior, "allow")
    learner = GBTClassifier(labelCol="blocked", maxIter=n_trees, maxDepth=depth, seed=7)
    return UrlModel(learner.fit(model.vectors(picked)), blocked, prior, "allow")


def filter_urls(pages: DataFrame, rules: dict[str, str] | None = None, max_rows: int = 10_000) -> DataFrame:
    """Judge the ``url`` of every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score``.

    The longest fitting rule decides. URLs that a rule decides are the labelled examples
    from which the trees learn to judge the others. A null URL, or one without ``://``,
    has an empty host and path, fits no rule and is left to the trees. Repeated pages are
    judged alike; other columns are ignored; no pages give no rows.
    """
    rules = RULES if rules is None else rules
    verdicts = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("rule_verdict", verdicts)
    labelled = judged.where("rule_verdict is not null").withColumn("blocked", F.col("rule_verdict") == "block")
    model = fit_url_model(labelled, max_rows)
    return model.judge(with_features(judged)).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "model_verdict").alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on every URL of ``pages``."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
