import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import jaccard_join, shingles
from riskweave.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def shingle_set(text, n=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)}
        if words
        else set()
    )


def links(shingle_sets, threshold_percent):
    for a, b in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield a, b, intersection_size, union_size


def brute_force_clusters(rows, threshold_percent=75, n=5):
    shingle_sets = [shingle_set(text, n) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b, _, _ in links(shingle_sets, threshold_percent):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for index in clusters[b]:
                clusters[index] = clusters[a]
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(doc_shingles), cluster_id)
        for row, doc_shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicates above and below the threshold, a chain of edits, truncations and shared boilerplate."""
    rng = random.Random(1)
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        apply_random_edits(generate_text("popular", 120), rng.randrange(7), rng)
        for _ in range(150)
    ]
    for group_id in range(12):
        texts += [
            apply_random_edits(
                generate_text(group_id, 20 + 37 * group_id),
                rng.randrange(2 + group_id),
                rng,
            )
            for _ in range(5)
        ]
    texts += [f"{generate_text(i, i % 40)} {boilerplate}" for i in range(100, 180)]
    texts += [
        generate_text("truncated", length)
        for length in (4, 5, 6, 7, 8, 34, 44, 79, 104, 105, 138, 300)
    ]
    texts.append(generate_text("chain", 200))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += ["ONE", "Éa", "éa", "a ROW that comes\ttwice, word for word"]
    return EDGE_CASE_ROWS + list(zip(rng.sample(range(10, 5000), len(texts)), texts))


def test_clusters_match_brute_force(spark, rows):
    assert sort_rows(
        jaccard_join.find_near_duplicates(create_documents_df(spark, rows)).collect()
    ) == sort_rows(brute_force_clusters(rows))


def test_dedup_matches_brute_force_with_small_blocks_few_candidates_and_no_broadcast(
    spark, rows, monkeypatch, setting
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 7)
    monkeypatch.setattr(jaccard_join, "FIRST_TRIES", 1)
    monkeypatch.setattr(jaccard_join, "FIRST_PARTNERS", 2)
    setting("spark.riskweave.broadcastLimitBytes", "0")
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df, threshold=0.8, n=3)
    assert deduplicated_df.columns == docs_df.columns
    canonical_docs = {
        (row, assignment)
        for row, assignment in zip(rows, brute_force_clusters(rows, 80, 3))
        if assignment[0] == assignment[2]
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        row for row, _ in canonical_docs
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    rows_with_id = [row for row in rows if row[0] is not None]
    min_id_by_set = {
        frozenset(shingle_set(text)): doc_id
        for doc_id, text in sort_rows(rows_with_id)[::-1]
    }
    ids = list(min_id_by_set.values())
    expected = [
        (*sorted((ids[a], ids[b])), intersection_size, union_size)
        for a, b, intersection_size, union_size in links(list(min_id_by_set), 75)
    ]
    assert len(expected) > 1000
    assert sort_rows(
        jaccard_join.find_similar_pairs(
            create_documents_df(spark, rows_with_id)
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_handles_input_without_shingles(spark, rows):
    assert sort_rows(
        jaccard_join.find_near_duplicates(create_documents_df(spark, rows)).collect()
    ) == brute_force_clusters(rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=2, max_size=200, unique=True),
    st.data(),
)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(values, data):
    shift = data.draw(st.integers(1, len(values) // 2))
    bitmap_a, bitmap_b = (
        shingles.bitmap(np.array(subset, np.uint64))
        for subset in (values[shift:], values[:-shift])
    )
    assert (
        int.from_bytes(bitmap_a) ^ int.from_bytes(bitmap_b)
    ).bit_count() <= 2 * shift


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
