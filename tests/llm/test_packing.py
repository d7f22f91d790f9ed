import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import packing, packing_plan
from riskweave.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def n_bins(layouts):
    return sum(layout.n_bins for layout in layouts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11), max_size=25
    ),
    st.sampled_from([0.1, 0.25]),
    st.integers(1, 20),
)
def test_plan_packs_every_item_once_within_capacity(
    histogram, small_fraction, n_groups
):
    layouts = packing_plan.plan_bins(histogram, 60, small_fraction, n_groups)
    packed_counts = Counter()
    for layout in layouts:
        assert layout.n_bins > 0 and 0 < layout.used <= 60
        for length, count in layout.content:
            packed_counts[length] += layout.n_bins * count
    assert packed_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = packing_plan.group_lengths_linearly({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


def test_plan_finds_optimum_when_best_fit_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert n_bins(packing_plan.best_fit([], histogram, 100)) == 1100
    assert n_bins(packing_plan.plan_bins(histogram, 100, 0.2, 10)) == 900


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    rng = random.Random(0)
    length_counts = Counter(
        int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(30_000)
    )
    histogram = {length: count * 10**6 for length, count in length_counts.items()}
    layouts = packing_plan.plan_bins(histogram, 2048, 0.25, 512)
    assert len(layouts) < 4 * 2048
    assert (
        n_bins(layouts)
        < 1.002 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_packed_sequences_preserve_all_token_ids(spark):
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json")
    capacity = 128
    rows = EDGE_CASE_ROWS + [(100 + i, generate_text(i, i % 90)) for i in range(400)]
    packed_df = packing.pack(
        packing.split_into_pieces(
            create_documents_df(spark, rows), vocabulary_path, capacity, 0
        ),
        capacity,
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(vocabulary_path)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        expected += [
            (doc_id, i, start, end - start, ids[start:end])
            for i, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sort_rows(
        (*piece[:4], np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ) == sort_rows(expected)

    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = packing.assemble_sequences(packed_df).collect()
    assert (
        len(sequences)
        == len(pieces_by_sequence)
        <= math.ceil(sum(piece.length for piece in pieces) / capacity) + 3
    )
    for sequence in sequences:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        assert [*sequence.offsets, sequence.n_tokens] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ]
        assert sequence.n_tokens <= capacity and sequence.ids == b"".join(
            piece.ids for piece in sequence_pieces
        )


def test_pack_handles_identical_lengths_and_column_name_collisions(spark):
    packed_df = packing.pack(
        spark.range(1000).selectExpr(
            "30 AS length", "'theirs' AS offset", "id % 2 AS row"
        ),
        100,
    )
    assert packed_df.columns == ["length", "offset_1", "row", "sequence_id", "offset"]
    assert len({(row.sequence_id, row.offset) for row in packed_df.collect()}) == 1000
    assert packed_df.select("sequence_id").distinct().count() == 334


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_pack_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        packing.pack(spark.range(2).selectExpr(f"{length} AS length"), 100)


def test_empty_input_returns_no_rows(spark):
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, []),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        128,
        0,
    )
    assert packing.pack(pieces_df, 128).collect() == []
