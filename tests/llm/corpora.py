"""Small synthetic corpora and helpers for the text operator tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id LONG, text STRING"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key row key group count shard repeats score kept size rate seed content wins col a.b"
).split()


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to ``num_edits`` words in the text."""
    tokens = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randrange(2)] = [f"e{rng.randrange(30)}"] * rng.randrange(2)
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, unusual whitespace, ties and duplicates."""
    rng = random.Random(1)
    base_text = generate_text(rng, 60)
    other_text = generate_text(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, base_text),
        (4, base_text),
        (5, base_text.replace(" ", " \n\t")),
        (6, base_text.upper()),
        (7, other_text),
        (7, generate_text(rng, 30)),
        (None, other_text),
        (None, "no id at all"),
        (None, None),
        (-(2**63), "one"),
        (2**63 - 2, "ONE"),
        (
            8,
            "É é e\u0301 ΟΔΟΣ İ 你好 🙂 a\u00a0b\u00a0  c\u3000 d\x1ce \x00 it's <|endoftext|>x \a",
        ),
        (9, generate_text(rng, 30_000)),
        (10, "x" * 50_000),
        (11, "again " * 3000),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
