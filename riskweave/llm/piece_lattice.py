"""Lattice of all possible tokenizations of texts under a SentencePiece vocabulary.

Nodes are byte positions in the normalised text, and edges are the pieces that start at them. A
path's probability is proportional to the product of its piece probabilities. A backward pass computes
each edge's probability conditional on its source node, so paths can be sampled from left to right.

If two bytes are never adjacent within a piece, every path has a token boundary between them. The
lattice is split into *segments* at these boundaries, and each distinct segment is built once per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskweave.llm import arrays

SPACE_MARK = "▁"


class Vocabulary:
    """A byte-level trie of a model's pieces, with a log probability for each piece.

    Unigram models provide log probabilities directly. BPE models only have merge ranks, so their
    probabilities are approximated with Zipf's law, decreasing with rank.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_pieces = {
            processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode(): piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        byte_ids = filter(processor.is_byte, ids)
        byte_pieces = {
            bytes.fromhex(processor.id_to_piece(piece)[3:5]): piece
            for piece in byte_ids
        }
        surfaces = {
            piece: surface
            for surface, piece in (*normal_pieces.items(), *byte_pieces.items())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self.log_probs = self._log_probs()

        # Out-of-vocabulary characters use byte fallback if available, otherwise a single unknown piece.
        self.fallback_piece = np.array(
            [byte_pieces.get(bytes([byte]), processor.unk_id()) for byte in range(256)]
        )
        character_length = (
            np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right") + 1
        )
        self.fallback_length = (
            np.ones(256, np.int64) if byte_pieces else character_length
        )
        self.character_length = character_length

        self.side_by_side = np.zeros((256, 256), bool)
        self.side_by_side[:, 0x80:0xC0] = True
        nodes = {b"": -1}
        for surface in normal_pieces:
            self.side_by_side[list(surface[:-1]), list(surface[1:])] = True
            for length in range(1, len(surface) + 1):
                nodes.setdefault(surface[:length], len(nodes) - 1)
        prefixes = list(nodes)[1:]
        self._steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.array([normal_pieces.get(prefix, -1) for prefix in prefixes])

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each trie node's child for the next byte, or -1 if there is none. The root is also -1."""
        return self._steps.get_indexer(256 * nodes + next_bytes)

    def normalise(self, text: str) -> bytes:
        return self.processor.normalize(text).replace(SPACE_MARK, " ").encode()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, piece_offsets = arrays.from_binary(self.surfaces.take(ids), np.uint8)
        texts = arrays.to_binary(data, piece_offsets[offsets]).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(" " * self.adds_space)
            for text in texts
        ]

    def _log_probs(self) -> np.ndarray:
        scores = np.array(
            [self.processor.get_score(piece) for piece in range(len(self.surfaces))]
        )
        if (scores != np.round(scores)).any():
            return scores
        frequencies = 1 / np.arange(1, len(scores) + 1)
        return np.log(frequencies / frequencies.sum())


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Tokenization lattices for a batch of texts, with path probabilities raised to the power ``alpha``.

    ``edges_at(p)`` returns the outgoing edges at position ``p`` of the concatenated texts. Each edge has
    a ``piece``, a ``length`` and a ``log_prob`` conditional on reaching its source node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes], alpha: float):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = arrays.lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.side_by_side.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        segments = arrays.to_binary(data, self._cuts).dictionary_encode()
        distinct_data, distinct_offsets = arrays.from_binary(
            segments.dictionary, np.uint8
        )
        shifts = distinct_offsets[segments.indices.to_numpy()] - self._cuts[:-1]
        self._node_at = np.repeat(shifts, np.diff(self._cuts)) + np.arange(len(data))

        remaining_bytes = np.repeat(
            distinct_offsets[1:], np.diff(distinct_offsets)
        ) - np.arange(len(distinct_data))
        node, self.length, self.piece = _build_edges(
            vocabulary, distinct_data, remaining_bytes
        )
        # Sort edges by distance to the segment end, keeping the longest piece first within each node.
        order = np.lexsort(
            (
                node,
                remaining_bytes[node].astype(
                    np.min_scalar_type(remaining_bytes.max(initial=0))
                ),
            )
        )
        node, self.length, self.piece = (
            node[order],
            self.length[order],
            self.piece[order],
        )
        starts = arrays.find_run_starts(node)
        self._first_edge, self._n_edges = np.empty((2, len(distinct_data)), np.int64)
        self._first_edge[node[starts]], self._n_edges[node[starts]] = starts, np.diff(
            starts, append=len(node)
        )
        self.log_prob = self._backward(
            node, remaining_bytes[node], alpha * vocabulary.log_probs[self.piece]
        )

        self._threshold = np.exp(self.log_prob)
        for edge_offset in range(1, self._n_edges.max(initial=0)):
            edges = self._first_edge[self._n_edges > edge_offset] + edge_offset
            self._threshold[edges] += self._threshold[edges - 1]
        self._threshold[self._first_edge + self._n_edges - 1] = 1

    def edges_at(self, position: int) -> range:
        node = self._node_at.item(position)
        first = self._first_edge.item(node)
        return range(first, first + self._n_edges.item(node))

    def draw_endings(
        self, positions: np.ndarray, seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path for each text from its entry in ``positions`` to its end, and return the edges.

        Sampling is vectorised across segments. Each choice depends only on the text's seed and the
        offset within that text.
        """
        text_indices = self.bounds.searchsorted(self._cuts[:-1], side="right") - 1
        position = np.maximum(self._cuts[:-1], positions[text_indices])
        end = self._cuts[1:]
        stream = (seeds - self.bounds[:-1].astype(np.uint64))[text_indices]
        sampled_edges = np.full(self.bounds[-1], -1, np.int32)
        while len(active := np.flatnonzero(position < end)):
            position = position[active]
            end = end[active]
            stream = stream[active]
            uniform = (
                arrays.splitmix64(stream + position.view(np.uint64)) >> np.uint64(11)
            ).view(np.int64) * 2.0**-53
            edge = self._first_edge[self._node_at[position]]
            pending = np.flatnonzero(uniform >= self._threshold[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[uniform[pending] >= self._threshold[edge[pending]]]
            sampled_edges[position] = edge
            position = position + self.length[edge]
        visited = np.flatnonzero(sampled_edges >= 0)
        return np.split(sampled_edges[visited], visited.searchsorted(self.bounds[1:-1]))

    def _backward(
        self, node: np.ndarray, remaining_bytes: np.ndarray, log_weight: np.ndarray
    ) -> np.ndarray:
        """Compute each edge's log probability given its source node, using the total weight of all path suffixes."""
        log_beta = np.zeros(len(self._first_edge) + 1)
        target = np.where(self.length < remaining_bytes, node + self.length, -1)
        level_offsets = [*arrays.find_run_starts(remaining_bytes).tolist(), len(node)]
        for level in map(slice, level_offsets, level_offsets[1:]):
            log_weight[level] += log_beta[target[level]]
            starts = arrays.find_run_starts(node[level])
            log_beta[node[level][starts]] = np.logaddexp.reduceat(
                log_weight[level], starts
            )
        return log_weight - log_beta[node]


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each edge's source node, length and piece, longest first, using a vectorised trie traversal."""
    edges_by_length = []
    has_character_piece = np.zeros(len(data), bool)
    start = np.arange(len(data))
    state = np.full(len(data), -1)
    length = 0
    while len(start):
        state = vocabulary.follow(state, data[start + length])
        length += 1
        start = start[state >= 0]
        state = state[state >= 0]
        pieces = vocabulary.piece_at[state]
        nodes = start[pieces >= 0]
        edges_by_length.append(
            (nodes, np.full(len(nodes), length), pieces[pieces >= 0])
        )
        has_character_piece[
            nodes[vocabulary.character_length[data[nodes]] == length]
        ] = True
        is_active = remaining_bytes[start] > length
        start, state = start[is_active], state[is_active]
    oov_nodes = np.flatnonzero(~has_character_piece)
    fallbacks = (
        oov_nodes,
        vocabulary.fallback_length[data[oov_nodes]],
        vocabulary.fallback_piece[data[oov_nodes]],
    )
    return tuple(map(np.concatenate, zip(*reversed(edges_by_length), fallbacks)))
