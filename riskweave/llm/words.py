"""Flat-array representations of the characters and words in a batch of texts.

Words are dictionary-encoded, so Python processes each distinct word once per batch and all
per-occurrence operations are vectorized.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from riskweave.llm import arrays

CODE_POINT = np.dtype("<u4")


def is_not_ascii_space(character: str) -> bool:
    return character not in " \t\n\x0b\x0c\r"


@cache
def character_table(classify: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table of ``classify`` results for all code points, cached per process."""
    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)


@dataclass(frozen=True)
class Characters:
    """Code points of a batch. Text ``i`` is ``points[bounds[i]:bounds[i + 1]]``, including an appended newline."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), CODE_POINT
        )
        return cls(
            code_points, arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        return character_table(classify).take(self.points)

    def words(self, is_word_char: Callable[[str], bool] = is_not_ascii_space) -> Words:
        """Tokenize the texts into maximal runs of characters that satisfy ``is_word_char``."""
        word_mask = self.classes(is_word_char).view(bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        encoded = arrays.to_binary(
            self.points[word_mask], arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        return Words(
            encoded.dictionary,
            codes,
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``.

    ``starts`` and ``ends`` are each word's offsets into the source ``Characters``.
    """

    utf32_vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def vocabulary(self) -> list[str]:
        code_points, offsets = arrays.from_binary(self.utf32_vocabulary, CODE_POINT)
        return (
            np.insert(code_points, offsets[1:], ord("\n"))
            .tobytes()
            .decode("utf-32-le")
            .split("\n")[:-1]
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.offsets_to_row_indices(self.bounds)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert Arrow strings to Python strings, decoding invalid UTF-8 as the replacement character."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


class WordCache:
    """Per-word cache of a batch function's results. All entries are evicted once it exceeds capacity."""

    CAPACITY_BYTES = 48 << 20
    BYTES_PER_ENTRY = 110

    def __init__(self, compute: Callable[[list], Sequence]):
        self._compute = compute
        self._known: dict = {}
        self._bytes = 0

    def __call__(self, words: Sequence[str]) -> list:
        if self._bytes > self.CAPACITY_BYTES:
            self._known, self._bytes = {}, 0
        cached = self._known
        if misses := list({word: None for word in words if word not in cached}):
            cached.update(zip(misses, self._compute(misses)))
            self._bytes += self.BYTES_PER_ENTRY * len(misses) + sum(map(len, misses))
        return [cached[word] for word in words]
