"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "É é naïve 日本語 🙂 no\u00a0break\u2028here\x1c \x00 nul\x00",
    "same\nsame\n\n\nsame \nsame\r\nsame",
    "x" * 70_000 + " " + "x" * 69_999 + "y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_row _salt _salts _draw _fields _spread count key node other size Score draw family row place "
    "host rule address token target copies budget failures kept slot offset dotted.name"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(
            "ta ne ri lo mu sa ke di po vu".split()[int(digit)] for digit in str(rank)
        )
        for rank in ranks
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = "".join(rng.choices(ascii_lowercase, k=9))
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    rows = [
        (n, text, None, sources[n % len(sources)], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
