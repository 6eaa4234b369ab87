"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_records
from tests.llm.corpora import random_words
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import filter_urls, has_suspect_word
from tickloom.primitives.joins import BROADCAST_ROWS_SETTING


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 20_000
    cases = {
        "https://Shop.COM/x?next=http://b.net/es/": ("shop.com", "/x", "com/", "allow"),
        "http://a.example.com/en/1#top": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://m.www.example.com/en/1": (
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "ftp://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.com?x=/": ("a.com", "", None, "allow"),
        "http://É.com:80/": ("É.com:80", "/", None, "allow"),
        f"http://a.org{deep_path}": ("a.org", deep_path, None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_columns = [
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "label",
        "segments",
        "shape_key",
    ]
    pages = spark.createDataFrame([(url,) for url in cases] * 2, "url STRING")
    pages = pages.withColumns(dict.fromkeys(conflicting_columns, F.lit(1)))
    classified_df = filter_urls(pages, URL_RULES, has_suspect_word()).select(
        "url", "host", "path", "rule", "verdict", "label"
    )
    assert_same_rows(
        classified_df, [(url, *expected, 1) for url, expected in cases.items()] * 2
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1000])
def test_unlabelled_urls_inherit_template_verdict(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    slugs = [
        f"{first}-{second}"
        for first, second in zip(random_words(1, 40), random_words(2, 40))
    ]
    labelled = [
        *((f"http://site.test/news/{i}", i < 2) for i in range(60)),
        *((f"http://site.test/tag/{slug}", True) for slug in slugs),
        *(
            (f"http://site.test/user/{slug}/{page}", page == "likes")
            for slug in slugs
            for page in ("likes", "essays")
        ),
        *(
            (f"http://pair.test/{section}/{i}", section != "ok")
            for section in ("print", "amp", *["ok"] * 9)
            for i in range(5)
        ),
        *((f"http://thin.test/tag/{i}", True) for i in range(2)),
    ]
    expected = {
        "http://site.test/tag/never-seen": "block",
        "http://site.test/user/newcomer/likes": "block",
        "http://site.test/user/newcomer/essays": "allow",
        "http://site.test/news/777": "allow",
        "http://pair.test/print/777": "block",
        "http://thin.test/tag/777": "allow",
        "http://other.test/tag/never-seen": "allow",
        **{f"http://site.test/unreviewed/{i}": "allow" for i in range(5)},
    }
    pages = session.createDataFrame(
        labelled + [(url, None) for url in expected], "url STRING, bad BOOLEAN"
    )
    rows_by_url = {
        row["url"]: row
        for row in to_sorted_records(filter_urls(pages, [], F.col("bad")))
    }
    assert {url: rows_by_url[url]["verdict"] for url in expected} == expected
    assert (
        rows_by_url["http://pair.test/print/1"]["template"]
        == rows_by_url["http://pair.test/amp/1"]["template"]
    )
    assert rows_by_url["http://pair.test/print/1"]["purity"] == pytest.approx(10.4 / 12)
    assert rows_by_url["http://site.test/unreviewed/1"]["template"] == "/unreviewed/{n}"


def test_suspect_words_match_only_whole_words_in_host_or_path(spark):
    urls = [
        "http://big-casino.test/",
        "http://a.test/XXX/1",
        "http://roads.test/?q=poker",
        None,
    ]
    labels = spark.createDataFrame([(url,) for url in urls], "url STRING").select(
        has_suspect_word()
    )
    assert [label for (label,) in labels.collect()] == [True, True, False, None]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(
        spark.createDataFrame([], "url STRING"), URL_RULES, has_suspect_word()
    ).isEmpty()


def test_distinguishes_path_branches_at_any_depth(spark):
    cases = [
        (f"http://{host}.test{'/a' * depth}/{section}/{i}", section == "casino")
        for host, depth, bad_count in (
            ("even", 6, 20),
            ("mostly-bad", 6, 180),
            ("very-deep", 500, 20),
        )
        for section, count in (("casino", bad_count), ("news", 20))
        for i in range(count)
    ]
    unlabelled_path = "/b" * 500
    pages = spark.createDataFrame(
        cases + [(f"http://new.test{unlabelled_path}", None)] * 5,
        "url STRING, bad BOOLEAN",
    )
    classified_df = filter_urls(pages, [], F.col("bad"))
    assert set(classified_df.select("bad", "verdict").collect()) == {
        (True, "block"),
        (False, "allow"),
        (None, "allow"),
    }
    assert classified_df.where("bad IS NULL").first().template == unlabelled_path
