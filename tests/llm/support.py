"""Synthetic text generators and edge-case inputs that every operator must handle."""

from __future__ import annotations

import hashlib
import random

SYLLABLES = (
    "an ber ción de eau en er heit in ka la mé on ou que re sch st th ün".split()
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row order version lines spans count size rank position sequence_id class_id digest score "
    "trusted values gaps features found bigrams host wrapper payload path _salt _hot _name a.b "
    "window shingle wording key part said phrase kind"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed: int, line_words: int = 12) -> str:
    tokens = words(count, seed)
    return "\n".join(
        " ".join(tokens[start : start + line_words])
        for start in range(0, count, line_words)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    """Create a documents DataFrame from a {doc_id: text} dict or a list of (doc_id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows, replaced=()) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
