"""Detect and redact credentials in text using only built-in DataFrame functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. Rules with no required trigrams
fall back to a full scan.
"""

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.llm.frames import materialize_and_count
from tremorlake.llm.trigram_index import (
    BIT_MASK_SQL,
    BLOCK_ID_SQL,
    MATCH_ALL,
    build_trigram_index,
    search_trigram_index,
    build_trigram_query,
)
from tremorlake.operators.skew import can_broadcast, join_lookup, split_by_bloom_filter


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret.

    ``pattern`` must not match the empty string. A match is reported if ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and key assignments, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Documented private key and service token formats, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES
REDACTION_MARKER = "[REDACTED]"


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, where a span is ``(start, end, kind)`` in code points, end-exclusive.

    Each rule reports its leftmost non-overlapping matches. Spans are sorted by start, then by rule order. Null or
    empty text has no spans. Ids may be null or duplicated; each row's result depends only on its own text.
    Each text is scanned by a single task regardless of length. Empty input returns no rows.
    ``index`` is an optional prebuilt trigram index of ``docs``.
    """
    return _scan_documents(docs, rules, index).selectExpr(
        "row.doc_id",
        "transform(spans, span -> struct(span.start, span.end, span.kind)) AS spans",
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets with ``mark``, preserving all rows, columns and nulls."""

    def extract_clean_parts(spans: Column, utf32: Column) -> Column:
        starts = concat(array(lit(0)), _prefix_scan(spans["end"], greatest))
        ends = concat(spans["start"], array((F.length(utf32) / 4).cast("int")))
        gaps = zip_with(
            starts,
            ends,
            lambda pos, end: struct(pos.alias("start"), (end - pos).alias("length")),
        )
        gaps = F.filter(
            gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(spans))
        )
        # UTF-32 is fixed-width, so slicing needs no scan. Prepend a byte order mark because decoding strips one.
        bom = lit(codecs.BOM_UTF32_BE)
        parts = transform(
            gaps, lambda gap: substring(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        )
        return transform(parts, lambda part: decode(concat(bom, part), "UTF-32"))

    spans, text = col("spans"), col("row.text")
    redacted = array_join(
        _let(encode(text, "UTF-32"), lambda utf32: extract_clean_parts(spans, utf32)),
        mark,
    )
    row = col("row").withField("text", when(size(spans) > 0, redacted).otherwise(text))
    return _scan_documents(docs, rules, None).select(row.alias("row")).select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input ``row`` as a struct, with its regex-verified ``spans``."""
    queries = {
        f"rule_{rule_idx}": build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}
    rows = docs.selectExpr(
        "struct(*) AS row", f"{BLOCK_ID_SQL} AS block", f"{BIT_MASK_SQL} AS bit"
    )
    if queries:
        index = build_trigram_index(docs) if index is None else index
        rows = _with_candidates(rows, search_trigram_index(index, queries))

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        is_candidate = (
            expr(f"rule_{rule_idx} & bit != 0")
            if f"rule_{rule_idx}" in queries
            else lit(True)
        )
        return coalesce(
            when(is_candidate, _match_spans(col("row.text"), rule_idx, rule)), array()
        )

    spans = sort_array(
        concat(*(apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules)))
    )
    return rows.select("row", spans.alias("spans"))


def _with_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each rule's candidate bitmap onto the rows. Non-candidate rows may get null instead.

    If the bitmaps are too large to broadcast, only rows that pass a Bloom filter of candidate ids are shuffled.
    """
    candidates, n_blocks = materialize_and_count(candidates, "candidates")
    if can_broadcast(n_blocks):
        return rows.join(broadcast(candidates), "block", "left")
    any_rule = " | ".join(candidates.drop("block").columns)
    exploded = candidates.selectExpr(
        "*", "explode(transform(sequence(0, 63), place -> shiftleft(1L, place))) AS bit"
    )
    key = xxhash64("block", "bit")
    possible_matches, unmatched = split_by_bloom_filter(
        rows, key, exploded.filter(f"({any_rule}) & bit != 0"), key
    )
    return join_lookup(possible_matches, candidates, ["block"]).unionByName(
        unmatched, allowMissingColumns=True
    )


def _match_spans(text: Column, rule_idx: int, rule: SecretRule) -> Column:
    """Return a rule's spans, or null if its pattern has no match. Ends are cumulative sums of gap and match lengths."""

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(lengths))
        ends = _prefix_scan(
            zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length),
            lambda a, b: a + b,
        )
        spans = zip_with(
            ends,
            lengths,
            lambda end, length: struct(
                (end - length).alias("start"),
                lit(rule_idx).alias("rule"),
                end.alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        )
        values = regexp_extract_all(text, lit(rule.pattern), rule.group)
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(F.length(value) >= rule.min_length, span),
        )
        return when(size(lengths) > 0, array_compact(valid_spans))

    return _let(
        transform(
            regexp_extract_all(text, lit(rule.pattern), 0), lambda m: F.length(m)
        ),
        build_spans,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return _let(values, scan)
