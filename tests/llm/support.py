"""Helpers for building synthetic test corpora."""

import random

from tests.support import table


def generate_text(num_words, seed):
    """Generate ``num_words`` random words. Texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(spark, texts, *extra_columns):
    """Build a DataFrame from texts or ``(id, text)`` pairs. Use ``extra_columns`` to test for name collisions."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = table(spark, "doc_id bigint, text string", rows)
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def index_by_id(df):
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}
