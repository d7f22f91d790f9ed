"""Detect licences and licence notices in full documents using patience alignment.

A text and a template are aligned on the words that occur exactly once in each. The longest increasing
subsequence of these anchors determines their order, and the gaps between them are aligned recursively.
*Coverage* is the fraction of template words that are aligned, so a notice is still detected when it
is rewrapped, commented out, slightly reworded or has names filled in.

Words are rarely unique in a long text, so alignment runs on windows. Template word counts give an upper
bound on each window's coverage, and only windows that can reach the threshold are aligned.

A licence interrupted by longer passages does not fit in a single window. Its fragments are located by
the word n-grams they share with the template, and are aligned together regardless of distance.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    lit,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from riskweave.llm import arrays, frames, tasks
from riskweave.llm.license_templates import CATEGORIES, TEMPLATES, Template
from riskweave.llm.words import Characters, to_python_strings

# Scale factor and padding applied to a template's word count, so windows allow for inserted text.
STRETCH, EXTRA_WORDS = 1.3, 3
# Minimum consecutive template words that identify a fragment. Shorter runs occur by chance in long texts.
MIN_RUN = 4

_MATCH = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

Pairs = list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the most restrictive ``category`` and ``matches`` for each input row.

    Each match contains the ``license``, its ``category``, the ``coverage`` and the character offsets
    ``start`` and ``end`` (exclusive). Overlaps are resolved by preferring more aligned words, then higher
    coverage, then a single-window match, then the earlier template. A notice between the fragments of
    another licence is reported separately. Texts without a licence, including null and empty texts, get
    empty lists and a null category. Duplicate rows are preserved. No shuffle is required.
    """
    word_to_id: dict[str, int] = {}
    patterns = [
        _compile_template(template, word_to_id, min_coverage) for template in templates
    ]
    schema = f"doc_id long, matches array<{from_arrow_type(_MATCH).simpleString()}>"
    scanned = tasks.map_chunks(
        frames.select_texts(docs),
        partial(_scan, patterns=patterns, numbers=word_to_id),
        schema,
    )
    return scanned.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        try_element_at(
            array_intersect(lit(list(CATEGORIES)), "matches.category"), lit(-1)
        ).alias("category"),
        "matches",
    )


def patience_align(a: Sequence, b: Sequence) -> Pairs:
    """Align two sequences, returning increasing index pairs ``(i, j)`` with ``a[i] == b[j]``."""
    aligned, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        # Extend adjacent matches into the gap. The sequence boundaries have no match to extend.
        while 0 < a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            aligned.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while (
            a_start < a_end < len(a)
            and b_start < b_end
            and a[a_end - 1] == b[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        anchors = [
            (a_start + i, b_start + j)
            for i, j in _find_anchors(a[a_start:a_end], b[b_start:b_end])
        ]
        if anchors:
            aligned += anchors
            bounds = [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            gaps += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in zip(bounds, bounds[1:])
                if i + 1 < k and j + 1 < m
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return a longest subsequence with strictly increasing second values, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, value in pairs:
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1] = [value]
        pile_indices.append(pile)
    subsequence = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices)):
        if pile == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(a: Sequence, b: Sequence) -> Pairs:
    """Return ordered index pairs of words that occur exactly once in each sequence.

    If there are none, fall back to the first occurrence of the rarest shared word.
    """
    a_counts, b_counts = Counter(a), Counter(b)
    b_positions = {word: pos for pos, word in enumerate(b)}
    if unique := [
        (pos, b_positions[word])
        for pos, word in enumerate(a)
        if a_counts[word] == b_counts[word] == 1
    ]:
        return longest_increasing_subsequence(unique)
    rarest = sorted(
        (word for word in a_counts if word in b_counts),
        key=lambda w: a_counts[w] + b_counts[w],
    )[:1]
    return [(a.index(word), b.index(word)) for word in rarest]


class _Pattern(NamedTuple):
    template: Template
    words: list[int]
    phrases: list[range]
    n_needed: int


class _Match(NamedTuple):
    n_aligned: int
    coverage: float
    words: Sequence[int]
    template: Template
    is_chained: bool = False


def _compile_template(
    template: Template, numbers: dict[str, int], min_coverage: float
) -> _Pattern:
    """Encode the template as 1-based word ids, adding unseen words to ``numbers`` in place."""
    words, phrases = [], []
    for index, part in enumerate(re.split("[{}]", template.text.lower())):
        start = len(words)
        words += [
            numbers.setdefault(_normalise_word(word), len(numbers) + 1)
            for word in re.findall(r"[^\W_]+", part)
        ]
        if index % 2:
            phrases.append(range(start, len(words)))
    return _Pattern(
        template, words, phrases, max(1, math.ceil(min_coverage * len(words) - 1e-9))
    )


def _normalise_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _scan(
    chunk: pa.RecordBatch, patterns: list[_Pattern], numbers: dict[str, int]
) -> pa.RecordBatch:
    characters = Characters.of(to_python_strings(chunk["text"]))
    words = characters.words(str.isalnum)
    word_ids = np.array(
        [numbers.get(_normalise_word(word), 0) for word in words.vocabulary], np.intp
    )[words.codes]
    vocab_size = len(numbers) + 1
    counts = np.bincount(
        words.owners * vocab_size + word_ids, minlength=len(chunk) * vocab_size
    ).reshape(-1, vocab_size)

    candidates: list[list[_Match]] = [[] for _ in range(len(chunk))]
    for pattern in patterns:
        distinct_ids, pattern_counts = np.unique(pattern.words, return_counts=True)
        required_ids = [
            pattern.words[pos] for phrase in pattern.phrases for pos in phrase
        ]
        has_enough_words = (
            np.minimum(counts[:, distinct_ids], pattern_counts).sum(axis=1)
            >= pattern.n_needed
        )
        for row in np.flatnonzero(
            has_enough_words & counts[:, required_ids].all(axis=1)
        ):
            candidates[row] += _find_matches(
                word_ids[words.bounds[row] : words.bounds[row + 1]], pattern
            )

    def to_record(row: int, match: _Match) -> tuple:
        start = (
            words.starts[words.bounds[row] + match.words[0]] - characters.bounds[row]
        )
        end = words.ends[words.bounds[row] + match.words[-1]] - characters.bounds[row]
        return (
            match.template.license,
            match.template.category,
            match.coverage,
            start,
            end,
        )

    matches = [
        [to_record(row, match) for match in _remove_overlaps(hits)]
        for row, hits in enumerate(candidates)
    ]
    return pa.record_batch(
        {"doc_id": chunk["doc_id"], "matches": pa.array(matches, pa.list_(_MATCH))}
    )


def _find_matches(word_ids: np.ndarray, pattern: _Pattern) -> Iterator[_Match]:
    """Yield single-window matches, then chained matches that may add to or complete them."""
    remaining_ids = word_ids.copy()
    for match in _find_window_matches(word_ids, pattern):
        if match.coverage == 1:
            remaining_ids[match.words] = 0
        yield match
    yield from _find_chained_matches(remaining_ids, pattern)


def _find_window_matches(word_ids: np.ndarray, pattern: _Pattern) -> Iterator[_Match]:
    """Align the windows that contain enough pattern words, in descending order of hit count."""
    word_ids = word_ids.copy()
    width = _max_span_length(len(pattern.words))
    starts = np.flatnonzero(np.isin(word_ids, pattern.words))
    n_hits = starts.searchsorted(starts + width) - np.arange(len(starts))
    for required_id in {
        pattern.words[pos] for phrase in pattern.phrases for pos in phrase
    }:
        prefix_counts = arrays.lengths_to_offsets(word_ids == required_id)
        n_hits[
            prefix_counts.take(starts + width, mode="clip") == prefix_counts[starts]
        ] = 0
    pattern_counts = Counter(pattern.words)
    for start in starts[
        np.argsort(-n_hits, kind="stable")[
            : np.count_nonzero(n_hits >= pattern.n_needed)
        ]
    ]:
        window = word_ids[start : start + width].tolist()
        if (
            not window[0]
            or (pattern_counts & Counter(window)).total() < pattern.n_needed
        ):
            continue
        alignment = dict(patience_align(pattern.words, window))
        if _is_match(pattern, alignment):
            first = start + min(alignment.values())
            last = start + max(alignment.values())
            word_ids[first : last + 1] = 0
            yield _Match(
                len(alignment),
                len(alignment) / len(pattern.words),
                range(first, last + 1),
                pattern.template,
            )


def _find_chained_matches(word_ids: np.ndarray, pattern: _Pattern) -> Iterator[_Match]:
    """Align the text fragments that share n-grams with the pattern, skipping the passages between them."""
    positions = _find_shared_run_positions(word_ids, pattern.words)
    fragment_words = word_ids[positions]
    fragment_ids = positions - np.arange(len(positions))

    def align(start: int, end: int) -> Pairs:
        return [
            (i, start + j)
            for i, j in patience_align(
                pattern.words, fragment_words[start:end].tolist()
            )
        ]

    for start, end in _widening_windows(
        len(fragment_words), _max_span_length(len(pattern.words))
    ):
        if len(pairs := align(start, end)) < pattern.n_needed:
            continue
        # Realign with extended bounds, since the window may have truncated either end of the licence.
        (first_i, first_j), (last_i, last_j) = pairs[0], pairs[-1]
        extended = align(
            max(0, first_j - _max_span_length(first_i)),
            last_j + _max_span_length(len(pattern.words) - last_i),
        )
        pairs = max(pairs, extended, key=len)
        hits_per_fragment = Counter(fragment_ids[j] for _, j in pairs)
        alignment = {
            i: positions[j]
            for i, j in pairs
            if hits_per_fragment[fragment_ids[j]] >= MIN_RUN
        }
        if _is_match(pattern, alignment):
            matched = list(alignment.values())
            fragment_words[positions.searchsorted(matched)] = 0
            yield _Match(
                len(matched),
                len(matched) / len(pattern.words),
                matched,
                pattern.template,
                is_chained=True,
            )


def _find_shared_run_positions(
    word_ids: np.ndarray, pattern_ids: list[int]
) -> np.ndarray:
    """Return the positions in ``word_ids`` of n-grams shared with ``pattern_ids``, padded on both sides."""
    if min(len(word_ids), len(pattern_ids)) < MIN_RUN:
        return np.zeros(0, np.intp)
    radix_powers = (max(word_ids.max(), *pattern_ids) + 1) ** np.arange(MIN_RUN)
    text_ngrams, pattern_ngrams = (
        sliding_window_view(ids, MIN_RUN) @ radix_powers
        for ids in (word_ids, pattern_ids)
    )
    starts = np.flatnonzero(np.isin(text_ngrams, pattern_ngrams))
    return np.unique(
        np.clip(
            starts[:, None] + np.arange(-MIN_RUN, 2 * MIN_RUN), 0, len(word_ids) - 1
        )
    )


def _widening_windows(n_words: int, width: int) -> Iterator[tuple[int, int]]:
    """Yield overlapping windows, doubling ``width`` on each pass and ending with the full range."""
    while width < n_words:
        yield from ((start, start + width) for start in range(0, n_words, width // 4))
        width *= 2
    yield 0, n_words


def _max_span_length(n_words: int) -> int:
    return int(STRETCH * n_words) + EXTRA_WORDS


def _is_match(pattern: _Pattern, alignment: dict[int, int]) -> bool:
    return len(alignment) >= pattern.n_needed and all(
        _is_contiguous(phrase, alignment) for phrase in pattern.phrases
    )


def _is_contiguous(phrase: range, alignment: dict[int, int]) -> bool:
    return (
        all(pos in alignment for pos in phrase)
        and alignment[phrase[-1]] - alignment[phrase[0]] == len(phrase) - 1
    )


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    covered_positions: set[int] = set()
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.n_aligned, -match.coverage, match.is_chained)
    ):
        if covered_positions.isdisjoint(match.words):
            covered_positions.update(match.words)
            selected.append(match)
    return sorted(selected, key=lambda match: match.words[0])
