"""Test the URL trie against a linear scan of all rules."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, normalize_rows
from tremorlake.llm import url_filter
from tremorlake.llm.queries import URL_RULES
from tremorlake.llm.url_filter import (
    UrlRule,
    build_trie,
    find_matching_rules,
    classify_urls,
    find_path_tries,
)
from tremorlake.sources.tables import create_local_table

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("/xy", max_size=5)


def make_pages_df(spark, rows):
    return create_local_table(spark, rows, "page_id bigint, url string").withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )


@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from(["allow", "block"]), HOSTS, PATHS),
        max_size=30,
    ),
    HOSTS,
    PATHS,
)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matching_rules = [
        (len(rule.host + rule.path), rule.verdict == "block", rule.host + rule.path)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert max(
        find_matching_rules(find_path_tries(build_trie(rules), host), path),
        default=None,
    ) == max(matching_rules, default=None)


def test_parses_and_classifies_urls(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/1?q=/x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (5, "http://example.com?/en/", "example.com", "", None, "allow"),
        (6, "x://É.NET/fr/a://b", "É.net", "/fr/a://b", "net/fr/", "block"),
        (7, "example.net/es/", "", "", None, "allow"),
        (8, f"http://net{long_path}", "net", long_path, "net/es/", "block"),
        (9, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [case[:2] for case in cases]), URL_RULES
    )
    assert normalize_rows(classified_df) == normalize_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_block_rule_wins_ties_and_default_is_configurable(spark):
    rules = [
        UrlRule("block", "a.org", "/x"),
        UrlRule("allow", "a.org", "/x"),
        UrlRule("allow", "b.org"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "x://a.org/xy"), (2, "x://b.org"), (3, "x://c.org")]),
        rules,
        "block",
    )
    assert normalize_rows(classified_df.select("page_id", "verdict")) == normalize_rows(
        [(1, "block"), (2, "allow"), (3, "block")]
    )


def test_verdicts_are_unchanged_when_rules_exceed_broadcast_limit(
    spark, as_if_vast, monkeypatch
):
    rng = random.Random(3)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "B", "ab", "É"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            ["/", *rng.choices("/x🙂", k=4)][: rng.randint(0, 5)]
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path(3))
        for _ in range(80)
    ]
    urls = (
        ["x://" + "".join(generate_host_and_path(4)) for _ in range(300)]
        + ["x://a/x"] * 150
        + [None, "", "x://.a", "x://a..b/"]
    )
    pages_df = make_pages_df(
        spark, [(None, "x://a/" + "x/" * 50_000), *enumerate(urls), (1, urls[1])]
    )
    expected = classify_urls(pages_df, rules, "block").collect()
    assert len({row.rule for row in expected}) > 20
    monkeypatch.setattr(url_filter, "MAX_RULES", 2)
    assert normalize_rows(classify_urls(pages_df, rules, "block")) == normalize_rows(
        expected
    )
    with pytest.raises(ValueError, match="1 of them"):
        classify_urls(pages_df, [*rules, UrlRule("block", None)])


def test_handles_empty_input(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []


def test_rejects_invalid_verdict_and_too_many_rules(monkeypatch):
    with pytest.raises(ValueError, match="verdict"):
        build_trie([UrlRule("maybe", "a.org")])
    monkeypatch.setattr(url_filter, "MAX_RULES", 2)
    with pytest.raises(ValueError, match="too many"):
        build_trie(URL_RULES)
