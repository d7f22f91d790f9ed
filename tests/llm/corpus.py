"""Small synthetic corpora for tests."""

import random

from riskweave.operators.joins import create_local_table

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "bes", "qua", "zi", "nor", "pe", "vi", "ga")
# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "count",
    "n_rows",
    "kept",
    "content",
    "size",
    "score",
    "_range",
    "rank_before",
    "a.b",
)
LONG_TEXT = " ".join(f"w{i % 7919}x{i % 13}" for i in range(150_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Ünïcödé 東京 \U0001f600 no break \x00 nul \x7f  wide"),
    (6, "a row that comes twice, word for word"),
    (6, "a row that comes twice, word for word"),
    (None, "a row without an id"),
    (7, "one id with one text"),
    (7, "the same id with another text"),
    (-(2**62), LONG_TEXT),
    (2**62, "x" * 20_000),
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_documents_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a repartitioned DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    df = create_local_table(spark, rows, schema).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
