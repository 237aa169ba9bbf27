"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    translate,
)

from tremorlake.llm.frames import materialize
from tremorlake.operators.skew import join_lookup
from tremorlake.sources.tables import create_local_table

ALLOW, BLOCK = "allow", "block"
# Every task holds the whole trie, at a few hundred bytes per rule. Larger rule sets are joined to the URLs instead.
MAX_RULES = 500_000
MAX_RULE_BYTES = 32 * 2**20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SEGMENT = re.compile("[^/]*/|[^/]+")
# A trie node is a dict from the next label or segment to a child node. These reserved keys hold its path trie and rules.
_PATHS, _RULES = 0, 1
_NO_RULE = 0, None, None


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule] | DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url`` by its longest matching rule, returning ``(page_id, host, path, rule, verdict)``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both are empty
    if the URL is null or has no ``://``. Block rules win ties on length. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Ids are passed through unchanged and duplicate rows are preserved. Long URLs are not
    truncated, and empty input produces no rows.

    ``rules`` may be a ``(verdict, host, path)`` DataFrame of any size, in which a null path is treated as empty. A rule
    with a missing host or an unknown verdict raises ``ValueError``.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_case(host).alias("host"), path.alias("path"))
    if not isinstance(rules, DataFrame) and len(rules) > MAX_RULES:
        rules = create_local_table(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    with_rule = (
        _match_with_rules_table(urls, rules)
        if isinstance(rules, DataFrame)
        else _match_with_trie(urls, rules)
    )
    verdict_sql = f"if(coalesce(found.blocks, {default == BLOCK}), '{BLOCK}', '{ALLOW}') AS verdict"
    return with_rule.selectExpr("page_id", "host", "path", "found.rule", verdict_sql)


def _lower_case(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_with_trie(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each URL's longest matching rule as ``found``, using a broadcast trie.

    Each distinct host is looked up once per batch, and paths are only matched for hosts that have rules.
    """
    trie = urls.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, blocks boolean")
    def find_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        hosts = hosts.dictionary_encode()
        tries = [
            find_path_tries(trie.value, host) for host in hosts.dictionary.to_pylist()
        ]
        host_ids = hosts.indices.to_numpy()
        has_rules = np.array([bool(host_tries) for host_tries in tries])[host_ids]
        matches_per_url = (
            find_matching_rules(tries[host_id], path)
            for host_id, path in zip(
                host_ids[has_rules], paths.filter(has_rules).to_pylist()
            )
        )
        _, block_flags, rule_texts = zip(
            _NO_RULE, *(max(matches, default=_NO_RULE) for matches in matches_per_url)
        )
        columns = pa.array(rule_texts, pa.string()), pa.array(block_flags, pa.bool_())
        return pa.StructArray.from_arrays(columns, ["rule", "blocks"]).take(
            has_rules.cumsum() * has_rules
        )

    return urls.withColumn("found", find_longest_rule("host", "path"))


def _match_with_rules_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match URLs against a rules DataFrame, delegating to ``_match_with_trie`` if it is small enough to broadcast.

    Otherwise two joins replace the two levels of the trie. The first looks up the rule path lengths for each host
    suffix, and the second looks up the URL's path prefixes of those lengths.
    """
    rules = rules.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in UrlRule._fields)
    )
    invalid_count_sql = f"count_if(host = '' OR verdict NOT IN ('{ALLOW}', '{BLOCK}'))"
    aggregates = (
        "count(*)",
        "coalesce(sum(octet_length(host || path)), 0)",
        "max(size(split(host, '[.]')))",
        invalid_count_sql,
    )
    n_rules, n_bytes, max_labels, n_invalid = rules.selectExpr(*aggregates).first()
    if n_invalid:
        raise ValueError(
            f"A rule needs a host and the verdict {ALLOW} or {BLOCK}, which {n_invalid} of them lack."
        )
    if n_rules <= MAX_RULES and n_bytes <= MAX_RULE_BYTES:
        return _match_with_trie(urls, [UrlRule(*rule) for rule in rules.collect()])

    urls = materialize(urls, "urls")
    url_keys = ["host", "path"]
    rules = rules.select(_lower_case(col("host")), "path", "verdict").toDF(
        "suffix", "prefix", "verdict"
    )
    rules = materialize(
        rules.groupBy("suffix", "prefix").agg(
            expr(f"bool_or(verdict = '{BLOCK}') AS blocks")
        ),
        "rules",
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        expr("collect_set(length(prefix)) AS lengths")
    )
    suffix_sql = f"explode(array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))))"
    prefix_sql = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n)))"
    host_matches = join_lookup(
        urls.select(url_keys).distinct().selectExpr("*", f"{suffix_sql} suffix"),
        prefix_lengths,
        ["suffix"],
        "inner",
    )
    rule_matches = join_lookup(
        host_matches.selectExpr(*url_keys, "suffix", f"{prefix_sql} prefix"),
        rules,
        ["suffix", "prefix"],
        "inner",
    )
    longest_match = expr(
        "max(struct(length(suffix || prefix), blocks, suffix || prefix AS rule)) AS found"
    )
    return join_lookup(
        urls, rule_matches.groupBy(url_keys).agg(longest_match), url_keys
    )


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Build a trie of rules keyed by reversed host labels, then by complete path segments."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are too many to broadcast; the most is {MAX_RULES}."
        )
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}, not {verdict!r} for {host!r}."
            )
        node, host = root, host.encode().lower().decode()
        directory, slash, segment_prefix = path.rpartition("/")
        for key in [
            *reversed(host.split(".")),
            _PATHS,
            *_SEGMENT.findall(directory + slash),
        ]:
            node = node.setdefault(key, {})
        node_rules = node.setdefault(_RULES, {})
        entry = (len(host + path), verdict == BLOCK, host + path)
        node_rules[segment_prefix] = max(entry, node_rules.get(segment_prefix, entry))
    return root


def find_path_tries(trie: dict, host: str) -> list[dict]:
    """Return the path tries for a host and its parent domains."""
    path_tries = []
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            break
        if _PATHS in trie:
            path_tries.append(trie[_PATHS])
    return path_tries


def find_matching_rules(
    path_tries: Sequence[dict], path: str
) -> Iterator[tuple[int, bool, str]]:
    """Yield ``(length, is_block, text)`` for each rule that matches ``path`` in the tries from ``find_path_tries``."""
    segments = [*_SEGMENT.findall(path), ""]
    for node in path_tries:
        for segment in segments:
            yield from (
                entry
                for prefix, entry in node.get(_RULES, {}).items()
                if segment.startswith(prefix)
            )
            if (node := node.get(segment)) is None:
                break
