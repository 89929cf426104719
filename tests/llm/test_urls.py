"""Test the URL digest index against a brute-force scan of all rules. All URLs are synthetic."""

import random

import pytest

from foldwise.llm.urls import UrlIndex, apply_url_rules
from foldwise.runtime import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan

RULE_SCHEMA = "host string, path string, verdict string"


def make_random_host_and_path(rng):
    host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
    return host, "".join(rng.choices(["/", "/x", "/xé", "/y"], k=rng.randint(0, 3)))


def brute_force_match_rule(rules, host, path):
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[:1:-1] if matches else (None, "block")


@pytest.mark.parametrize(
    "digest_bits", [64, 3], ids=["full digests", "forced collisions"]
)
def test_verdicts_match_brute_force_scan(spark, tmp_path, digest_bits):
    rng = random.Random(0)
    rules = [
        (*make_random_host_and_path(rng), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    host_paths = [make_random_host_and_path(rng) for _ in range(600)] + [("c", "/x")]
    UrlIndex.build(
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        tmp_path / "a b",
        40,
        digest_bits,
    )
    index = UrlIndex.open(spark, tmp_path / "a b")
    urls = [(f"https://{host}{path}?q=/x",) for host, path in host_paths]
    result_df = apply_url_rules(
        create_small_dataframe(spark, urls, "url string"), index, default="block"
    )
    assert len(index.files) == 4 and "Exchange" not in get_executed_plan(result_df)
    expected = [
        (host, path, *brute_force_match_rule(rules, host, path))
        for host, path in host_paths
    ]
    assert result_df.drop("url").collect() == expected


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    rules = [("A.org", None, "allow"), ("a.org", "", "block")]
    rules += [(None, "/", "block"), ("b", "/", None)]
    index = UrlIndex.build(create_small_dataframe(spark, rules, RULE_SCHEMA))
    urls = [("http://x.a.org",), ("http://b/",), (None,), (None,)]
    pages_df = create_small_dataframe(spark, urls, "path string")
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "RULE"), index, url="path"
    )
    assert result_df.select("host", "path", "rule", "verdict").collect() == [
        ("x.a.org", "", "a.org", "block"),
        ("b", "/", None, "allow"),
        *[("", "", None, "allow")] * 2,
    ]
    assert (
        apply_url_rules(create_small_dataframe(spark, [], "url string"), index).count()
        == 0
    )


def test_empty_index_returns_default_verdict(spark):
    index = UrlIndex.build(create_small_dataframe(spark, [], RULE_SCHEMA))
    row = apply_url_rules(
        create_small_dataframe(spark, [("http://a/",)], "url string"), index
    ).first()
    assert (row.rule, row.verdict) == (None, "allow")


def test_rejects_malformed_rule(spark):
    with pytest.raises(Exception, match="not a rule"):
        UrlIndex.build(
            create_small_dataframe(spark, [("a.org", "no-slash", "block")], RULE_SCHEMA)
        )
