"""Encode text as token ids using a ``tokenizers`` vocabulary file.

In DataFrames, a token sequence is stored as one binary value of little-endian unsigned 32-bit integers.
Decode it with ``numpy.frombuffer(value, "<u4")``; ``concat`` and ``crc32`` work on it directly.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskweave.llm import arrays, tasks

TOKEN_ID = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 64 << 20
# Tokenizer call overhead exceeds the cost of encoding a word, so words are batched with a marker after each.
WORDS_PER_CALL = 256
MARKER = b" Zimbabwe"
MAX_CACHE_BYTES = 40 << 20
# Each chunk scans the entire word cache, so use larger chunks than the default.
CHUNK_BYTES = 4 << 20
# Per-word encoding is enabled only if it matches full-text encoding on this edge-case text.
PROBE_TEXT = " It's  a\ttest , isn't  it \n\n 'll 12 345 ΣΑΣ é ́x 東京 　 ... ?! of the.\nEnd, a-b_c (x) end  "
# Characters that can start a segment. Apostrophes are excluded because they may belong to the preceding word.
SEPARATORS = " \n" + string.punctuation.replace("'", "")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Read a vocabulary file on the driver and broadcast it to the executors."""
    content = Path(path).read_bytes()
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary file")
    return spark.sparkContext.broadcast(content)


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that is several times faster.

    Byte-level tokenizers never merge a space with a preceding visible character, or punctuation
    with a preceding letter. Texts are split into segments at these boundaries, so each distinct
    segment only needs to be encoded once.
    """

    def __init__(self, vocabulary: bytes):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._may_begin = bytes(
            chr(byte) in SEPARATORS and chr(byte) not in added_token_chars
            for byte in range(256)
        )
        self._marker = self._encode_whole(MARKER)
        self._by_word = (
            "ByteLevel" in repr(self._tokenizer.pre_tokenizer) and len(self._marker) > 0
        )
        self._by_word &= np.array_equal(
            self.encode(pa.array([PROBE_TEXT]))[0],
            self._encode_whole(PROBE_TEXT.encode()),
        )
        self._known, self._known_ids = self._known[:0], self._known_ids[:0]

    @property
    def n_ids(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text if provided."""
        content, text_offsets = arrays.from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(content, self._may_begin)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.to_binary(content, boundaries).dictionary_encode()
        encoded = self._ids_of(segments.dictionary).take(segments.indices)
        ids, segment_offsets = arrays.from_binary(encoded, TOKEN_ID)
        offsets = segment_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        """Look up each segment's token ids in the cache, encoding and caching any misses."""
        match_indices = (
            pc.index_in(self._known, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        new_ids = pa.array(
            self._encode_new(cache_misses.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._known, self._known_ids = unique_segments, ids
        return ids

    def _encode_new(self, segments: list[bytes]) -> list[bytes]:
        # Only segments with a boundary at both ends encode independently of their neighbours.
        batchable = [
            s
            for s in segments
            if self._may_begin[s[0]] and not s.decode(errors="replace")[-1].isspace()
        ]
        encoded = {}
        for start in range(0, len(batchable) if self._by_word else 0, WORDS_PER_CALL):
            batch = batchable[start : start + WORDS_PER_CALL]
            ids = self._encode_whole(MARKER.join([*batch, b""]))
            ends = (
                (np.flatnonzero(ids == self._marker[-1]) + 1) * ids.itemsize
            ).tolist()
            # The counts differ if a segment contains the marker; that batch is encoded one segment at a time.
            if len(ends) == len(batch):
                content, marker_size = ids.tobytes(), self._marker.nbytes
                encoded.update(
                    zip(
                        batch,
                        (
                            content[a : b - marker_size]
                            for a, b in zip([0, *ends], ends)
                        ),
                    )
                )
        return [
            encoded.get(segment) or self._encode_whole(segment).tobytes()
            for segment in segments
        ]

    def _encode_whole(self, text: bytes) -> np.ndarray:
        (result,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(result.ids, TOKEN_ID)


def get_encoder(vocabulary: Broadcast[bytes]) -> Encoder:
    """Return the current step's worker-local encoder, which reuses its word cache across tasks."""
    return tasks.get_step_state(lambda: Encoder(vocabulary.value))


def _find_word_boundaries(utf8: np.ndarray, separator_table: bytes) -> np.ndarray:
    """Return the byte offsets of spaces after a visible character and separators after an ASCII letter."""
    positions = np.flatnonzero(
        np.frombuffer(utf8.tobytes().translate(separator_table), bool)
    )
    prev1, prev2, prev3 = (utf8.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three bytes starting with E1 to E3.
    after_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return positions[after_letter | (after_visible & (utf8[positions] == ord(" ")))]
