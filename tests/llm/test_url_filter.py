"""Tests for URL parsing, filter rules and the n-gram model. All URLs are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from gatetally.llm.plans import URL_RULES
from gatetally.llm.url_examples import example_urls
from gatetally.llm.url_filter import UrlModel, judge_urls
from tests.llm.corpora import table, words

URL_CASES = {
    "https://WWW.Example.NET/en/A?x=/de/": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?a/b": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://a.example.com/de/#top": (
        "a.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://a.example.com/DE/": ("a.example.com", "/DE/", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x?://É.ORG/fr/\nb://c": ("É.org", "/fr/\nb://c", "org/fr/", "allow"),
    "http://a.org/fr/"
    + "é" * 200_000: ("a.org", "/fr/" + "é" * 200_000, "org/fr/", "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def test_parsing_and_rules_handle_edge_case_and_duplicate_urls(spark):
    untrained_model = UrlModel.fit(
        make_labelled_urls_df(spark, [("http://a.example", None)])
    )
    pages_df = table(spark, [(url,) for url in URL_CASES] * 2, url=pa.string())
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "Path", "rule", "verdict", "features")}
    )
    results = (
        judge_urls(pages_df, untrained_model, URL_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
    )
    assert len(results) == 2 * len(URL_CASES)
    assert all(row[1:] == URL_CASES[row.url] for row in results)
    assert judge_urls(pages_df.limit(0), untrained_model).collect() == []


def test_model_learns_from_hosts_and_paths_and_generalizes_to_unseen_urls(spark):
    rng = random.Random(10)
    templates = [("{}-jackpot.example/{}", True), ("{}.example/warez/{}", True)]
    templates += [("{}.example/{}", False), ("{}.example/doc/{}", False)]
    rows = [
        ("https://" + template.format(*words(rng, 2)), blocked)
        for template, blocked in templates * 75
    ]
    model = UrlModel.fit(make_labelled_urls_df(spark, [*rows[:200], (None, False)]))
    held_out = judge_urls(make_labelled_urls_df(spark, rows[200:]), model).collect()
    assert sum((row.verdict == "block") == row.blocked for row in held_out) >= 97


def test_model_trained_on_packaged_examples_generalizes_to_new_hosts(spark):
    expected = {
        "mega-casino24": "block",
        "pokerbonus": "block",
        "torrent-crack": "block",
    }
    expected |= {"village-library": "allow", "kelomi": "allow"}
    urls = [(name, f"https://{name}.example.com/en/1") for name in expected]
    pages_df = table(spark, urls, name=pa.string(), url=pa.string())
    assert (
        dict(
            judge_urls(pages_df, UrlModel.fit(example_urls(spark)))
            .select("name", "verdict")
            .collect()
        )
        == expected
    )
