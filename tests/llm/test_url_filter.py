"""Tests for URL rules and the Bloom filter cascade. All URLs are synthetic."""

import random

import pytest

from oddsmith.llm.bloom_cascade import BloomCascade
from oddsmith.llm.queries import URL_RULES
from oddsmith.llm.url_filter import classify_urls, create_rule_table
from oddsmith.operators.frames import create_local_df
from tests.llm.corpora import with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/es/" + "x" * 200_000
    cases = {
        "https://A.Example.COM/en/1?q#f": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, "http://a.net/fr/"), (None, "http://a.net/fr/")]
    actual = classify_urls(
        pages(spark, rows), create_rule_table(spark, URL_RULES)
    ).collect()
    assert [row[1:] for row in actual[:-2]] == list(cases.values())
    assert actual[-2:] == [(None, "a.net", "/fr/", "net/fr/", "block")] * 2


def test_large_rule_set_matches_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "cc", "d", "ee", "f"], k=rng.randint(2, 5))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(2500)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if path.startswith(rule_path) and f".{host}".endswith(f".{rule_host}")
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((rule, verdict))
    urls_df = pages(
        spark, [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    )
    classified_df = classify_urls(
        urls_df, create_local_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert [
        (row.rule, row.verdict) for row in sorted(classified_df.collect())
    ] == expected


def test_bloom_cascade_is_exact_on_its_universe_and_uses_multiple_levels(spark):
    universe_df = spark.range(100_000).toDF("key")
    cascade = BloomCascade.build(universe_df.filter("key % 37 = 0"), universe_df)
    members_df = universe_df.filter(cascade.contains(universe_df.key))
    assert [row.key for row in members_df.collect()] == list(range(0, 100_000, 37))
    assert len(cascade.levels) > 2
    assert sum(len(level.words) for level in cascade.levels) * 64 < 20 * 2703
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(universe_df, universe_df, max_bytes=1000)


def test_handles_empty_tables_and_edge_case_rules(spark):
    assert (
        classify_urls(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    urls_df = pages(spark, [(1, "http://a.org"), (2, None)])
    edge_case_rules = [
        ("block", "A.org", None),
        ("block", None, ""),
        ("block", "", ""),
        (None, "org", ""),
    ]
    verdicts = [
        [
            row.verdict
            for row in classify_urls(
                urls_df, create_local_df(spark, rules, RULES_SCHEMA)
            ).collect()
        ]
        for rules in ([], edge_case_rules)
    ]
    assert verdicts == [["allow", "allow"], ["block", "allow"]]
