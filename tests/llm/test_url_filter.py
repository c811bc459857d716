import random
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.url_filter import canonical_url, filter_urls
from tests.llm.support import (
    documents,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows


def urls(spark, values):
    return documents(spark, [[value] for value in values], "url string")


def test_canonicalizes_url_variants(spark):
    # The credentials below are dummy values.
    cases = {
        "HTTPS://me:word@WWW.Example.org.:443//a/b/?z=1&utm_source=x&a=2#top": "example.org/a/b?a=2&z=1",
        " example.org/a/b?a=2&z=1 ": "example.org/a/b?a=2&z=1",
        "http://example.org:8080/A?ref=x": "example.org:8080/A",
        "http://example.org?to=me@example.net": "example.org?to=me@example.net",
        "#top": "",
        None: None,
    }
    assert_same_rows(
        urls(spark, cases).select("url", canonical_url(F.col("url"))), cases.items()
    )


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = {
        "com/": "allow",
        "example.com/en/": "block",
        "www.example.com/en/": "allow",
    }
    cases = [
        (
            "http://A.Example.com/en/1?x#y",
            "a.example.com",
            "/en/1",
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
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.org/a://b", "É.org", "/a://b", None, "allow"),
        *[("https://www.example.org/1/#top", "www.example.org", "/1/", None, "block")]
        * 2,
        ("example.com/en/1", "", "", None, "allow"),
        ("http://a.org/" + "x" * 500_000, "a.org", "/" + "x" * 500_000, None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist_df = urls(
        spark,
        ["badexample.com/en/1", "http://example.org/1", "example.org/1", "", None],
    )
    pages_df = with_conflicting_columns(
        urls(spark, [case[0] for case in cases])
    ).withColumn("host", F.lit(0))
    result = check_and_drop_conflicting_columns(
        filter_urls(pages_df, blocklist_df, rules)
    )
    assert_same_rows(result.select(["url", "host", "path", "rule", "verdict"]), cases)


@pytest.mark.parametrize("max_blocks", [1, 6, 1000])
def test_bloom_false_positives_and_url_skew_do_not_affect_verdicts(
    scattered, max_blocks
):
    def make_urls_df(n_rows: int, path_expr: str):
        return scattered.range(0, n_rows, 1, 3).selectExpr(
            "id", f"concat('http://example.org/', {path_expr}) AS url"
        )

    result = filter_urls(
        make_urls_df(9000, "if(id < 3000, 0, id)"),
        make_urls_df(1000, "id * 7"),
        max_blocks=max_blocks,
    )
    expected = [(i, i < 3000 or (i < 7000 and i % 7 == 0)) for i in range(9000)]
    assert_same_rows(result.selectExpr("id", "verdict = 'block'"), expected)


def test_large_blocklist_splits_bloom_filter_and_join_removes_false_positives(
    scattered, monkeypatch
):
    def spy_possible_hits(bloom, df, column):
        calls.append((bloom.is_split, original_possible_hits(bloom, df, column)))
        return calls[-1][1]

    calls = []
    original_possible_hits = BlockedBloomFilter.possible_hits
    monkeypatch.setattr(BlockedBloomFilter, "possible_hits", spy_possible_hits)
    pages_df = scattered.range(50_000).selectExpr(
        "id", "'http://example.org/' || id AS url"
    )
    blocklist_df = scattered.range(49_990, 60_000).selectExpr(
        "'HTTPS://WWW.example.org:443//' || id || '/#top' AS url"
    )
    blocked_df = (
        filter_urls(pages_df, blocklist_df, max_blocks=8).where("listed").select("id")
    )
    assert_same_rows(blocked_df, zip(range(49_990, 50_000)))
    assert [is_split for is_split, _ in calls] == [True, False] and 10 < calls[0][
        1
    ].count() < 200


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)
    hosts = ["org", "a.org", "b.a.org", "ba.org", "a.net"]
    paths = ["/", "/x/", "/x/y/", "/xy/"]
    rules = {
        "org/x/": "block",
        "a.org/": "allow",
        "b.a.org/": "block",
        "a.org/x/": "allow",
        "net/x/y/": "block",
    }
    url_templates = ["http://{}{}", "HTTPS://www.{}{}?utm_source=feed", "x://{}{}#top"]
    blocklist = rng.sample(
        [(host, path) for host in [*hosts, "absent.example"] for path in paths], 12
    )
    expected = []
    for host, path, template in (
        (host, path, template)
        for host in hosts
        for path in paths
        for template in url_templates
    ):
        url = template.format(host.upper(), path)
        matching_rules = [
            rule
            for rule in sorted(rules)
            if f".{host}".endswith(f".{rule.split('/')[0]}")
            and path.startswith(rule[rule.index("/") :])
        ]
        rule = max(matching_rules, key=len, default=None)
        blocklist_verdict = "block" if (host, path) in blocklist else "allow"
        expected.append(
            (url, urlsplit(url).hostname, rule, rules.get(rule, blocklist_verdict))
        )
    blocklist_df = urls(
        spark, [rng.choice(url_templates).format(*page) for page in blocklist]
    )
    result = filter_urls(urls(spark, [row[0] for row in expected]), blocklist_df, rules)
    assert_same_rows(result.select("url", "host", "rule", "verdict"), expected)
    # Two eight-character rules match this URL, so the tie is broken alphabetically.
    assert ("http://B.A.ORG/x/", "b.a.org", "a.org/x/", "allow") in expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(5000), "id")
    assert bloom.sure_misses(spark.range(5000), "id").count() == 0
    assert 0 < bloom.possible_hits(spark.range(5000, 205_000), "id").count() < 600


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    urls_df = urls(spark, ["http://example.org/"])
    empty_df = urls(spark, [])
    assert filter_urls(urls_df, empty_df).first().verdict == "allow"
    assert filter_urls(empty_df, urls_df).count() == 0
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(urls_df, urls_df, {"org/": "maybe"})
