"""Sample distinct SentencePiece segmentations of whole texts without replacement.

Uses the Gumbel-top-k trick (Kool et al., 2019): add Gumbel noise to every path's log probability and
keep the top ``k``. There are too many paths to enumerate, so an A* search perturbs them lazily. Its
priority queue holds disjoint path sets, each keyed by the exact maximum of its perturbed scores.
Splitting a set samples the maxima of its subsets, conditioned on the largest being equal to the
parent's. Complete paths are therefore popped in descending order of perturbed score.

The highest score left in the queue determines each sample's inclusion probability. Weighting samples
by probability / inclusion probability gives an unbiased estimate of any mean over all segmentations.
"""

from __future__ import annotations

import heapq
import math
import random
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from riskweave.llm import arrays, frames, tasks, tokenizing
from riskweave.llm.piece_lattice import Lattice, vocabulary_for
from riskweave.llm.tokenizing import TOKEN_ID
from riskweave.llm.words import to_python_strings

SAMPLE_SCHEMA = (
    "doc_id long, sample int, n_pieces long, log_prob double, perturbed_score double, log_inclusion double, "
    "round_trips boolean, ids binary"
)


def sample_segmentations(
    docs: DataFrame, model_path: str, k: int = 4, alpha: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return ``k`` sampled segmentations per input row, or all of them if the text has fewer.

    Each output row has ``doc_id``, ``sample`` (zero-based), ``n_pieces``, ``log_prob``, ``perturbed_score``,
    ``log_inclusion``, ``ids`` and ``round_trips``. The last is true if the ids decode to the original
    text, which fails when the model's normalisation is lossy. A smaller ``alpha`` samples more uniformly.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so retries and duplicate rows give
    the same samples. A null ``doc_id`` is treated as a regular id. A null or empty text has one
    segmentation with no pieces. Empty input produces empty output, and no shuffle is required.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    model = tokenizing.broadcast_vocabulary(docs.sparkSession, model_path)
    seeded = frames.select_texts(docs).withColumn("seed", xxhash64(lit(seed), "doc_id"))
    return tasks.map_chunks(
        seeded, partial(_sample_chunk, model=model, k=k, alpha=alpha), SAMPLE_SCHEMA
    )


def decode_segmentations(samples: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id``, ``sample`` and ``text``. Null ids decode to an empty string."""
    model = tokenizing.broadcast_vocabulary(samples.sparkSession, model_path)
    encoded = samples.selectExpr(
        "bigint(doc_id) AS doc_id", "int(sample) AS sample", "coalesce(ids, X'') AS ids"
    )
    return tasks.map_batches(
        encoded,
        partial(_decode_batches, model=model),
        "doc_id long, sample int, text string",
    )


class Sample(NamedTuple):
    edges: np.ndarray
    # Log probability of the path suffix starting at each step.
    log_rest: np.ndarray
    perturbed_score: float


class _PathSet(NamedTuple):
    """Paths that follow the sampled path ``model`` for ``n_steps`` steps to ``position``, then take ``edge``.

    If ``edge`` is None, the set contains every continuation except that of ``model`` itself.
    """

    model: Sample
    n_steps: int
    position: int
    edge: int | None = None


class PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of a single text.

    The highest-scoring path with a given prefix is just a random sample with that prefix. The search
    therefore only selects prefixes, and the lattice samples suffixes for many texts in one batch.
    """

    def __init__(self, lattice: Lattice, start: int, seed: int):
        self.samples: list[Sample] = []
        self.random = random.Random(seed % 2**64)
        # Start position of the next sample's suffix. None once every path has been sampled.
        self.position: int | None = start
        self._lattice, self._queue = lattice, []
        self._beginning, self._score = np.empty(0, np.int32), self._gumbel(0)

    def finish_sample(self, suffix: np.ndarray) -> None:
        edges = np.concatenate([self._beginning, suffix])
        suffix_log_probs = np.zeros(len(edges) + 1)
        np.cumsum(self._lattice.log_prob.take(edges[::-1]), out=suffix_log_probs[1:])
        sample = Sample(edges, suffix_log_probs[::-1], self._score)
        self.samples.append(sample)
        for log_mass, paths in self._departing(
            sample, len(self._beginning), self.position
        ):
            self._push(self._truncated_gumbel(log_mass, self._score), paths)

    def find_next_beginning(self) -> None:
        length = self._lattice.length
        log_prob = self._lattice.log_prob
        self.position = None
        while self._queue:
            negated_score, _, (model, n_steps, position, edge) = heapq.heappop(
                self._queue
            )
            if edge is not None:
                self._beginning, self._score = (
                    np.append(model.edges[:n_steps], edge),
                    -negated_score,
                )
                self.position = position + length.item(edge)
                return
            sampled_edge = model.edges.item(n_steps)
            prefix_log_prob = model.log_rest.item(0) - model.log_rest.item(n_steps)
            subsets = self._departing(
                model, n_steps + 1, position + length.item(sampled_edge)
            )
            for alt_edge in self._lattice.edges_at(position):
                if alt_edge != sampled_edge:
                    subsets.append(
                        (
                            prefix_log_prob + log_prob.item(alt_edge),
                            _PathSet(model, n_steps, position, alt_edge),
                        )
                    )
            best_subset = max(subsets, key=lambda subset: self._gumbel(subset[0]))
            for subset in subsets:
                self._push(
                    (
                        -negated_score
                        if subset is best_subset
                        else self._truncated_gumbel(subset[0], -negated_score)
                    ),
                    subset[1],
                )

    def log_inclusion(self, sample: Sample) -> float:
        """Return the log probability that this path's perturbed score exceeds the highest unsampled score."""
        if not self._queue:
            return 0.0
        excess = sample.log_rest.item(0) + self._queue[0][0]
        return (
            excess
            if excess < -30
            else math.log(-math.expm1(-math.exp(min(excess, 30))))
        )

    def _departing(
        self, model: Sample, n_steps: int, position: int
    ) -> list[tuple[float, _PathSet]]:
        """Return the log mass and set of paths that diverge from ``model`` after ``n_steps`` or more steps, if any."""
        suffix_log_prob = model.log_rest.item(n_steps)
        if suffix_log_prob >= 0:
            return []
        log_mass = (
            model.log_rest.item(0)
            - suffix_log_prob
            + math.log(-math.expm1(suffix_log_prob))
        )
        return [(log_mass, _PathSet(model, n_steps, position))]

    def _push(self, score: float, paths: _PathSet) -> None:
        heapq.heappush(self._queue, (-score, self.random.random(), paths))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self.random.expovariate(1) or math.ulp(0))

    def _truncated_gumbel(self, location: float, upper_bound: float) -> float:
        untruncated = self._gumbel(location)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def search_all(
    lattice: Lattice, seeds: list[int], k: int
) -> list[PerturbedAStarSearch]:
    """Draw up to ``k`` samples for each text in the lattice and return the completed searches."""
    searches = [
        PerturbedAStarSearch(lattice, start, seed)
        for start, seed in zip(lattice.bounds.tolist(), seeds)
    ]
    for sample_index in range(k):
        for search in searches if sample_index else ():
            search.find_next_beginning()
        positions = [
            end if s.position is None else s.position
            for s, end in zip(searches, lattice.bounds[1:])
        ]
        stream_seeds = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        for search, suffix in zip(
            searches, lattice.draw_endings(np.array(positions), stream_seeds)
        ):
            if search.position is not None:
                search.finish_sample(suffix)
    return searches


def _sample_chunk(
    chunk: pa.RecordBatch, model: Broadcast[bytes], k: int, alpha: float
) -> pa.RecordBatch:
    vocabulary = vocabulary_for(model.value)
    texts = to_python_strings(chunk["text"])
    lattice = Lattice(vocabulary, [vocabulary.normalise(text) for text in texts], alpha)
    searches = search_all(lattice, chunk["seed"].to_pylist(), k)
    row_indices, sample_indices, samples = zip(
        *(
            (row, index, sample)
            for row, search in enumerate(searches)
            for index, sample in enumerate(search.samples)
        )
    )
    ids = lattice.piece.astype(TOKEN_ID).take(
        np.concatenate([sample.edges for sample in samples])
    )
    offsets = arrays.lengths_to_offsets([len(sample.edges) for sample in samples])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(list(row_indices)),
            "sample": pa.array(sample_indices, pa.int32()),
            "n_pieces": np.diff(offsets),
            "log_prob": [sample.log_rest.item(0) for sample in samples],
            "perturbed_score": [sample.perturbed_score for sample in samples],
            "log_inclusion": [
                searches[row].log_inclusion(sample)
                for row, sample in zip(row_indices, samples)
            ],
            "round_trips": [
                decoded == texts[row]
                for row, decoded in zip(row_indices, vocabulary.decode(ids, offsets))
            ],
            "ids": arrays.to_binary(ids, offsets),
        }
    )


def _decode_batches(batches: tasks.Batches, model: Broadcast[bytes]) -> tasks.Batches:
    for batch in batches:
        texts = vocabulary_for(model.value).decode(
            *arrays.from_binary(batch["ids"], TOKEN_ID)
        )
        yield batch.drop_columns("ids").append_column(
            "text", pa.array(texts, pa.string())
        )
