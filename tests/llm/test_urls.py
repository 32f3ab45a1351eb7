"""Tests for URL filtering: rules take precedence, and a trained model classifies the rest."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from plugtrace.llm.queries import URL_RULES, url_verdicts
from plugtrace.llm.urls import fit_url_model, with_url_rules, with_url_verdicts
from plugtrace.llm.words import GOLDEN, mix64
from tests.llm.corpus import with_conflicting_columns

LABELLED_SCHEMA = "url string, verdict string"

# All URLs in this file are synthetic.
URL_RULE_CASES = [
    (
        "https://A.Example.COM/en/X?q=/es/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?next=http://a.net/es/", "example.com", "", None, None),
    ("x://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, None),
    ("http://Üb.com:80/", "Üb.com:80", "/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(count, seed):
    rng, rows = random.Random(seed), []
    for n in range(count):
        host = rng.choice(["daily-news", "wiki", "cooking"])
        path = rng.choice(["story", "casino"])
        if n % 3 == 0:
            host = rng.choice(["casino", "best-casino", "cheap-pills"])
        elif n % 3 == 1:
            path = "free-jackpot"
        url = f"https://{host}{rng.randrange(99)}.example.org/{path}/{rng.randrange(9999)}"
        rows.append((url, "allow" if n % 3 == 2 else "block"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(300, seed=0),
        (None, "allow"),
        ("http://a.org/", None),
        ("b", "maybe"),
    ]
    return fit_url_model(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)), 200
    )


def reference_rule_match(url):
    """Return the expected host, path, matching rule and verdict for an ASCII URL."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.lower(), slash + rest
    domains = [host.split(".", dots)[-1] for dots in range(host.count(".") + 1)]
    matching_rules = [
        rule for rule in URL_RULES if any((d + path).startswith(rule) for d in domains)
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, URL_RULES.get(rule)


def reference_probability(weights, host, path):
    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    feature_counts = Counter()
    for part, text in enumerate((f"{host}\n", f"{path}\n"), start=1):
        char_hashes = [hash64(ord(character) | part << 32) for character in text]
        ngrams = [
            char_hashes[n : n + size]
            for size in (3, 4, 5)
            for n in range(len(text) - size + 1)
        ]
        ngram_hashes = [
            sum(c * int(GOLDEN) ** n for n, c in enumerate(ngram[::-1]))
            for ngram in ngrams
        ]
        feature_counts.update(hash64(value) >> 48 for value in ngram_hashes)
    values = {feature: 1 + math.log(count) for feature, count in feature_counts.items()}
    margin = sum(
        weights[f] * value / math.hypot(*values.values()) for f, value in values.items()
    )
    return 1 / (1 + math.exp(-margin - weights[-1]))


def test_block_probabilities_match_reference_implementation(spark, model):
    urls = [row[:1] for row in URL_RULE_CASES + make_labelled_urls(20, seed=2)]
    for row in with_url_verdicts(
        spark.createDataFrame(urls, "url string"), {}, model
    ).collect():
        assert row.block_chance == pytest.approx(
            reference_probability(model.weights, row.host, row.path)
        )


def test_job_applies_rules_to_every_sample_page(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    urls = (
        pq.read_table(data_dir / "pages.parquet").sort_by("page_id")["url"].to_pylist()
    )
    for row, url in zip(
        sorted(url_verdicts(spark, str(data_dir)).collect()), urls, strict=True
    ):
        *match_fields, verdict = reference_rule_match(url)
        assert row[1:5] == (
            *match_fields,
            verdict or ("block" if row.block_chance > 0.5 else "allow"),
        )


def test_extracts_host_and_path_and_matches_rules(spark):
    pages = spark.createDataFrame([row[:1] for row in URL_RULE_CASES], "url string")
    assert with_url_rules(pages, URL_RULES).collect() == URL_RULE_CASES


def test_longer_host_breaks_ties_between_equal_length_rules(spark):
    pages = spark.createDataFrame([("http://a.org/b/",)], "url string")
    assert (
        with_url_rules(pages, {"org/b/": "allow", "a.org/": "block"}).first().rule
        == "a.org/"
    )


def test_model_distinguishes_host_and_path_features_on_unseen_urls(spark, model):
    rows = make_labelled_urls(150, seed=1)
    pages = spark.createDataFrame(rows, LABELLED_SCHEMA).select("url")
    assert (
        with_url_verdicts(pages, {}, model).select("url", "verdict").collect() == rows
    )


def test_rule_overrides_model(spark, model):
    pages = spark.createDataFrame([("http://cheap-pills.example.com/",)], "url string")
    row = with_url_verdicts(pages, URL_RULES, model).first()
    assert row.block_chance > 0.5 and row.verdict == "allow"


def test_classifies_malformed_long_and_duplicate_urls(spark, model):
    urls = [row[0] for row in URL_RULE_CASES] * 2 + [
        "http://wiki.org/" + "story/" * 100_000
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame([(url, "old") for url in urls], LABELLED_SCHEMA)
    )
    actual = with_url_verdicts(pages, URL_RULES, model).collect()
    assert [row.url for row in actual] == urls
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_handles_empty_training_and_scoring_data(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    pages = spark.createDataFrame([("http://casino.org/",)], "url string")
    assert (
        with_url_verdicts(pages, {}, fit_url_model(empty_df)).first().verdict == "allow"
    )
    assert with_url_verdicts(empty_df, URL_RULES, model).collect() == []
