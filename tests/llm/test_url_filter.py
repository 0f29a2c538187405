"""URL rules and the learned verdict. All URLs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm.url_filter import RULES, filter_urls, fit_url_model, host_of, path_of, with_features


def test_rules_and_odd_urls(spark):
    expected = {
        "http://a.COM/x": ("a.com", "/x", "com/", "allow"),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://www.example.com/en/?q=://b.net/es/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "https://b.net/es": ("b.net", "/es", None, None),
        "https://b.com": ("b.com", "", None, None),
        "https://É.com#/es/": ("É.com", "", None, None),
        "no host/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u, "clash") for i, u in enumerate(expected)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, verdict string")
    got = filter_urls(pages).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        host, path, rule, verdict = expected[rows[r.page_id][1]]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert filter_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in filter_urls(pages.where("page_id = 0")).collect()} == {"allow"}


def test_every_listed_rule_has_a_verdict():
    assert set(RULES.values()) == {"allow", "block"}


def test_trees_learn_lexical_habits(spark):
    n = F.col("id")
    urls = spark.range(1200).select(
        (n % 2).alias("blocked"), (n % 3 == 0).alias("held_out"),
        F.when(n % 2 == 1, F.concat(F.lit("http://buy-now-"), n, F.lit(".org/p?a="), n, F.lit("&b=1&c=2")))
        .otherwise(F.concat(F.lit("http://news.org/"), F.lit("story/about/"), F.translate(n.cast("string"), "0123456789", "abcdefghij"))).alias("url"),
    )
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    model = fit_url_model(urls.where("not held_out"), n_trees=5)
    judged = model.judge(with_features(urls.where("held_out")))
    right = judged.agg(F.avg(((F.col("model_verdict") == "block") == (F.col("blocked") == 1)).cast("double"))).first()[0]
    assert right > 0.95
