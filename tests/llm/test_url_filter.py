"""Tests for URL rules, canonicalization and the Bloom filter, using synthetic URLs."""

import pytest
from pyspark.sql import functions as F

from coldtrail.llm.bloom import BlockedBloomFilter
from coldtrail.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.compare import assert_rows
from tests.llm.corpus import results

URLS_SCHEMA = "url STRING"
RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "site.test", "/en/"),
    UrlRule(ALLOW, "www.site.test", "/en/"),
]


def test_canonical_url_normalizes_url_variants(frame):
    expected = {
        "HTTPS://user:pw@WWW.Site.test.:443/A/b/?z=1&utm_source=x&a=2&&ref#top": "site.test/A/b?a=2&z=1",
        "http://site.test:8080//?referrer=1": "site.test:8080?referrer=1",
        "http://m.www.site.test#a?b": "m.www.site.test",
        "site.test/a": None,
        "file:///a": None,
        None: None,
    }
    assert_rows(
        frame(URLS_SCHEMA, zip(expected)).select("url", canonical_url("url")),
        expected.items(),
    )


def test_classify_urls_uses_longest_matching_rule_then_blocklist(frame, documents):
    expected = {
        "http://A.Site.TEST/en/1?q": (
            "a.site.test",
            "/en/1",
            "site.test/en/",
            False,
            BLOCK,
        ),
        "http://x.www.site.test/en/#f": (
            "x.www.site.test",
            "/en/",
            "www.site.test/en/",
            False,
            ALLOW,
        ),
        "http://notsite.test/en/": ("notsite.test", "/en/", "test/", True, ALLOW),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", False, ALLOW),
        "http://site.test?/en/": ("site.test", "", None, False, ALLOW),
        "http://site.test:80/en/": ("site.test:80", "/en/", None, False, ALLOW),
        "x?u=http://É.example/a\nb://c": ("É.example", "/a\nb://c", None, False, ALLOW),
        "https://www.bad.example/p/#top": ("www.bad.example", "/p/", None, True, BLOCK),
        "bad.example/p": ("", "", None, False, ALLOW),
        "": ("", "", None, False, ALLOW),
        None: ("", "", None, False, ALLOW),
        "http://long.example/"
        + "p" * 200_000: ("long.example", "/" + "p" * 200_000, None, False, ALLOW),
    }
    blocklist = [
        "http://bad.example/p",
        "http://bad.example/p/",
        "http://notsite.test/en",
        "bad.example/p",
        "",
        None,
    ]
    pages_df = documents(list(zip(expected)) * 2, URLS_SCHEMA)
    for row in results(
        pages_df,
        classify_urls(pages_df, frame(URLS_SCHEMA, zip(blocklist)), RULES),
        "url_verdict",
    ):
        host, path, _, *rest = row.url_verdict
        assert (host, path, *rest) == expected[row.url]


def make_urls_df(spark, start, end):
    return spark.range(start, end).select(
        "id", F.format_string("http://host.example/%d", "id").alias("url")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(make_urls_df(spark, 0, 5000).select("url"))
    matches_df = bloom.probe(
        make_urls_df(spark, 0, 55_000), F.col("url"), "possible"
    ).where("possible")
    assert (
        matches_df.where("id < 5000").count() == 5000
        and matches_df.where("id >= 5000").count() < 250
    )


def test_exact_join_removes_false_positives_from_saturated_filter(spark, capsys):
    classified_df = classify_urls(
        make_urls_df(spark, 0, 3000),
        make_urls_df(spark, 1000, 2000),
        max_filter_bytes=64,
    )
    assert_rows(
        classified_df.where("url_verdict.verdict = 'block'").select("id"),
        zip(range(1000, 2000)),
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffledHashJoin" in plan
        and "Python" not in plan
    )


def test_empty_inputs_block_nothing_and_invalid_rule_raises(frame):
    empty_df = frame(URLS_SCHEMA, [])
    single_df = frame(URLS_SCHEMA, [("http://a.example/",)])
    assert (
        classify_urls(empty_df, single_df).isEmpty()
        and classify_urls(single_df, empty_df).first().url_verdict.verdict == ALLOW
    )
    with pytest.raises(ValueError):
        UrlRule("deny", "example")
