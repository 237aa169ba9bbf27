"""Synthetic data generators and helpers for the corpus operator tests."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tremorlake.sources.tables import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row block bit spans start end score bytes digest node component shard size queue ids anchor origin label "
    "features rule_0 count removed items host path rule found buckets stays"
).split()

_SYLLABLES = [
    "an",
    "ble",
    "ción",
    "de",
    "èle",
    "ing",
    "ña",
    "or",
    "que",
    "re",
    "st",
    "th",
    "über",
    "vi",
    "wh",
]
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).capitalize()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split a text into words, lowercasing only ASCII letters. Used as the reference implementation."""
    return _WORD_PATTERN.findall((text or "").encode().lower().decode())


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Return ``(doc_id, text)`` rows plus edge cases: nulls, no words, a very long text, and duplicate ids and rows."""
    duplicate_row = (9004, generate_text(9004, 120))
    text_edge_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \n?!"),
        (9003, generate_text(9003, 60_000)),
        duplicate_row,
        duplicate_row,
    ]
    id_edge_cases = [
        (None, generate_text(9005, 90)),
        (None, generate_text(9006, 90)),
        (-7, generate_text(9007, 90)),
        (-7, "🙂 " + generate_text(9008, 90)),
    ]
    return [*enumerate(texts), *text_edge_cases, *id_edge_cases]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    df = create_local_table(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id bigint, text string, source string",
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def spy_on_first_arg(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that records the first argument of each call."""
    captured_args = []
    original_func = getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda first, *rest: captured_args.append(first) or original_func(first, *rest),
    )
    return captured_args


def normalize_rows(rows) -> list[str]:
    """Normalize rows for order-independent comparison. Spark rows and nested rows are converted to tuples."""

    def normalize_value(value):
        if isinstance(value, tuple | list):
            return tuple(map(normalize_value, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(
        repr(normalize_value(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )
