"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark computes a histogram of piece lengths, which ``packing_plan`` turns into sequence layouts.
Each piece is then ranked among pieces of the same length, and its rank determines its slot in the
plan. Packing is therefore global, neither the histogram nor the plan grows with the corpus, and the
length distribution may be arbitrarily skewed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from riskweave import workspace
from riskweave.functions.names import make_unique_names
from riskweave.llm import arrays, frames, tasks, tokenizing
from riskweave.llm.packing_plan import Layout, plan_bins
from riskweave.operators.joins import collect_at_most, create_local_table
from riskweave.operators.ordering import order_by

PLACEMENT_COLUMNS = ("sequence_id", "offset")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split; all pieces but the first are always full length.
    Rows with a null or duplicate id are processed like any other.
    """
    vocabulary = tokenizing.broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    split_chunk = partial(
        _split_chunk, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tasks.map_chunks(
        frames.select_texts(docs), split_chunk, schema, tokenizing.CHUNK_BYTES
    )


def pack(
    pieces: DataFrame, capacity: int, small_fraction: float = 0.25, n_groups: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence (from 0, without gaps).

    Every ``length`` must be between 1 and ``capacity``, or an error is raised. Pieces longer than
    ``small_fraction`` of the capacity are rounded to at most ``n_groups`` sizes. Duplicate rows each
    get their own slot, and empty input returns an empty DataFrame. An existing ``sequence_id`` or
    ``offset`` column is kept with a suffix, e.g. ``offset_1``.
    """
    nested = pieces.select("length", frames.row_struct(pieces))
    materialized = workspace.materialize(
        nested.withColumn("content", frames.content_hash(pieces))
    )
    histogram = dict(
        collect_at_most(
            materialized.groupBy("length").count(), capacity, "different lengths"
        )
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")

    placements = create_local_table(
        pieces.sparkSession,
        _iter_placements(plan_bins(histogram, capacity, small_fraction, n_groups)),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long",
    )
    ranked = order_by(materialized, ["length"], "content").ranks()
    placed = ranked.join(broadcast(placements), "length").where(
        "rank_before >= first_rank AND rank_before < end_rank"
    )
    return placed.selectExpr(
        f"{frames.ROW_COLUMN}.*",
        "first_sequence + (rank_before - first_rank) div per_sequence",
        "first_offset + (rank_before - first_rank) % per_sequence * length",
    ).toDF(*make_unique_names(pieces.columns, PLACEMENT_COLUMNS), *PLACEMENT_COLUMNS)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        )
    )


def _split_chunk(
    chunk: pa.RecordBatch, vocabulary: Broadcast[bytes], capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, doc_offsets = tokenizing.get_encoder(vocabulary).encode(chunk["text"], end_id)
    n_tokens = np.diff(doc_offsets)
    piece_offsets = arrays.lengths_to_offsets(-(-n_tokens // capacity))
    doc_indices = arrays.offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices))
    end = n_tokens[doc_indices] - capacity * (
        piece_offsets[doc_indices + 1] - piece_indices - 1
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": (piece_indices - piece_offsets[doc_indices]).astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": arrays.to_binary(ids, arrays.lengths_to_offsets(end - start)),
        }
    )


def _iter_placements(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each layout."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for n_bins, content in layouts:
        offset = 0
        for length, count in content:
            first_rank = next_rank[length]
            next_rank[length] += n_bins * count
            yield length, first_rank, next_rank[length], count, first_sequence, offset
            offset += length * count
        first_sequence += n_bins
