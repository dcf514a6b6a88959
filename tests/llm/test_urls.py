"""Tests for URL rules, hostname segmentation and the word-based classifier. All hosts are synthetic."""

import math
import random

import pytest

from tieout.llm.queries import URL_RULES
from tieout.llm.urls import UrlRule, count_words, classify_urls, segment_names

PAGES_SCHEMA = "page_id long, url string, html string"
WORD_COUNTS_SCHEMA = "word string, count long"


def make_pages_df(spark, urls, html=None):
    return spark.createDataFrame(
        [(page_id, url, html) for page_id, url in enumerate(urls)], PAGES_SCHEMA
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/1?q=/x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://bigcasinonight.example.org/": (
            "bigcasinonight.example.org",
            "/",
            None,
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_rows = (
        classify_urls(
            make_pages_df(spark, list(cases), "<p>a big night</p>"), URL_RULES
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in classified_rows] == list(cases.values())


def test_model_generalizes_rules_to_unseen_hosts(spark, without_broadcasts):
    rng = random.Random(11)
    words_by_verdict = {
        "block": ["lucky", "spin", "bonus", "cash", "prize"],
        "allow": ["garden", "recipe", "school", "river", "book"],
    }
    verdict_by_host = {
        "".join(rng.sample(words, 3)) + ".test": verdict
        for verdict, words in words_by_verdict.items()
        for _ in range(50)
    }
    hosts = sorted(verdict_by_host)
    rules = [UrlRule(verdict_by_host[host], host) for host in hosts[::2]]
    text = " ".join(words_by_verdict["block"] + words_by_verdict["allow"])
    classified_rows = classify_urls(
        make_pages_df(spark, [f"http://{host}/" for host in hosts], text), rules
    ).collect()
    assert {row.host: row.verdict for row in classified_rows} == verdict_by_host
    assert all(len(row.words) == 4 for row in classified_rows)


def test_segmentation_finds_minimum_cost_split(spark):
    word_counts = {
        "a": 50,
        "an": 30,
        "ant": 5,
        "the": 80,
        "them": 9,
        "anthem": 1,
        "hem": 2,
        "t": 1,
        "he": 22,
    }
    names = {"anthem", "theanthem", "xyzthe", "antqqhem", "q", "thethemant"}

    def word_cost(word):
        return (
            math.log(200 / word_counts[word])
            if word in word_counts
            else math.log(200) + len(word) * math.log(10)
        )

    def min_cost(name):
        return min(
            (word_cost(name[:i]) + min_cost(name[i:]) for i in range(1, len(name) + 1)),
            default=0,
        )

    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    segments = dict(
        segment_names(
            names_df, spark.createDataFrame(word_counts.items(), WORD_COUNTS_SCHEMA)
        ).collect()
    )
    assert {"".join(words) for words in segments.values()} == names and segments[
        "xyzthe"
    ] == ["xyz", "the"]
    assert {
        name: sum(map(word_cost, segments[name])) for name in names
    } == pytest.approx({n: min_cost(n) for n in names})


def test_counts_only_visible_words_valid_in_hostnames(spark):
    html = '<style>p{x:y}</style><p class="z">Tea, tea; thé</p><SCRIPT>a="</p>b"</script>pot'
    assert dict(count_words(make_pages_df(spark, [None], html)).collect()) == {
        "tea": 2,
        "pot": 1,
    }


def test_classify_urls_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, "http://a.com/", None)] * 2 + [
        (None, "http://b.net/es/" + "long" * 2000, "")
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS count"
    )
    assert sorted(
        row.verdict for row in classify_urls(pages_df, URL_RULES).collect()
    ) == ["allow", "allow", "block"]
    assert classify_urls(pages_df.limit(0), []).count() == 0
