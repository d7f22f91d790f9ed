import hashlib
import re
from collections import defaultdict

import pytest

from riskweave.llm import exact_dedup, frames
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, sort_rows

# A third of these rows share one hot key: the same text in two whitespace variants.
SKEWED_ROWS = [
    (
        100 + n,
        ("hot text", "hot \r\n\x0b text")[n % 2] if n % 3 == 0 else f"text {n // 4}",
    )
    for n in range(600)
]
NORMALIZATION_EDGE_CASES = [
    (20, "a b"),
    (21, " a b"),
    (22, "a  b"),
    (23, "A b"),
    (24, "a b"),
    (None, "a\tb"),
    (25, "\n\na b"),
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


@pytest.mark.parametrize(
    "support", [0.001, 0.1, 0.9], ids=["all hot", "one hot", "none hot"]
)
def test_results_are_independent_of_hot_key_threshold(spark, support):
    rows = EDGE_CASE_ROWS + NORMALIZATION_EDGE_CASES + SKEWED_ROWS
    docs_df = create_documents_df(spark, rows)
    expected = list(brute_force_dedup(rows))
    assert sort_rows(
        exact_dedup.find_exact_duplicates(docs_df, support).collect()
    ) == sort_rows(expected)

    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, support)
    assert deduplicated_df.columns == docs_df.columns
    canonical_docs = {
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest in expected
        if is_canonical
    }
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        doc[:1] for doc in canonical_docs
    )


def test_only_verified_heavy_hitters_are_reported(spark):
    keys_df = spark.range(0, 3000, 1, 7).selectExpr(
        "IF(id % 3 = 0, 'hot', IF(id % 10 = 1, 'warm', string(id))) AS key"
    )
    assert dict(frames.find_heavy_hitters(keys_df, "key", support=0.05).collect()) == {
        "hot": 1000,
        "warm": 200,
    }


def test_drops_duplicates_with_broadcast_disabled(spark, setting):
    setting("spark.riskweave.broadcastLimitBytes", "0")
    rows = EDGE_CASE_ROWS + SKEWED_ROWS
    assert exact_dedup.drop_exact_duplicates(
        create_documents_df(spark, rows), 0.1
    ).count() == len({r[4] for r in brute_force_dedup(rows)})


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.find_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )
    assert (
        exact_dedup.drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )
