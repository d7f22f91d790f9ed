"""Per-batch steps of the Jaccard similarity join: shingle sets, bitmap signatures and overlap counts.

A shingle is represented by a 64-bit hash of its words, and a set by a sorted array of those hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from riskweave.llm import arrays, tasks

BITS_PER_SHINGLE = 4
# Sentinel owner id for a shingle already known to occur in multiple distinct sets.
MULTIPLE_OWNERS = 0
POSTINGS_PER_FLUSH = 1_000_000


def shingle_set(text: bytes, n: int) -> np.ndarray:
    """Return the sorted, distinct word n-gram hashes. A text with fewer than ``n`` words forms one shingle.

    On bytes, ``lower`` and ``split`` only handle A-Z and ASCII whitespace.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - n, 0) + 1
    shingles = hashes[:n_shingles]
    for offset in range(1, min(n, len(words))):
        shingles = arrays.splitmix64(shingles) + hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return shingles[arrays.find_run_starts(shingles)]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. Its width is a power of two.

    Shared shingles cancel out in the XOR of two bitmaps, and each remaining shingle sets at most one
    bit. The popcount of the XOR is therefore a lower bound on the size of the symmetric difference.
    """
    width = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles % np.uint64(width)).astype(np.intp), minlength=width
    )
    return np.packbits(flip_counts & 1).tobytes()


def describe_sets(chunk: pa.RecordBatch, n: int) -> pa.RecordBatch:
    sets = _build_shingle_sets(chunk["text"], n)
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
    )
    with_digest = chunk.drop_columns("text").append_column("digest", digests)
    return with_digest.append_column("size", pa.array(map(len, sets), pa.int64()))


def spell_out_sets(chunk: pa.RecordBatch, n: int) -> pa.RecordBatch:
    sets = _build_shingle_sets(chunk["text"], n)
    shingles = pa.array(
        [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
    )
    return pa.record_batch(
        {"node": chunk["node"], "shingles": shingles, "bitmap": list(map(bitmap, sets))}
    )


def pack_postings(batches: tasks.Batches, n: int, n_buckets: int) -> tasks.Batches:
    """Hash-partition shingles into buckets, as arrays of 32-bit fingerprints (``marks``) and set ids (``owners``).

    Each shingle is emitted once per flush, however many documents contain it. Shingles shared within
    a flush are pre-aggregated by owner in ``sharers`` and ``counts``. A fingerprint collision only
    makes a shingle look shared, which adds work downstream but never drops a match.
    """
    buffer: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk in tasks.split_into_chunks(batch["text"]):
            buffer.update(
                (_compute_owner_id(shingles), shingles)
                for shingles in _build_shingle_sets(batch["text"][chunk], n)
            )
            if sum(map(len, buffer.values())) >= POSTINGS_PER_FLUSH:
                yield from _flush_postings(buffer, n_buckets)
                buffer = {}
    if buffer:
        yield from _flush_postings(buffer, n_buckets)


def count_shared(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Count each owner's fingerprints in a bucket that also occur in another set, including duplicates."""
    fingerprints = _unpack_column(postings["marks"], np.uint32)
    owners = _unpack_column(postings["owners"], np.int64)
    order, starts, has_single_owner = _find_single_owner_values(fingerprints, owners)
    sharing_owners = owners[
        order[np.repeat(~has_single_owner, np.diff(starts, append=len(order)))]
    ]
    sharing_owners = sharing_owners[sharing_owners != MULTIPLE_OWNERS]
    counts = np.append(
        np.ones(len(sharing_owners), np.uint32),
        _unpack_column(postings["counts"], np.uint32),
    )
    return pa.table(
        _pack_shared_counts(
            np.append(sharing_owners, _unpack_column(postings["sharers"], np.int64)),
            counts,
            n_buckets,
        )
    )


def total_credits(credits: pa.Table) -> pa.Table:
    owners, totals = _sum_by_owner(
        _unpack_column(credits["sharers"], np.int64),
        _unpack_column(credits["counts"], np.uint32),
    )
    return pa.table({"owner": owners, "n_shared": totals})


def bound_overlaps(
    cells: tasks.Batches, threshold: Fraction, partners: int | None
) -> tasks.Batches:
    """Yield each cell's (probe, candidate) pairs whose Jaccard upper bound meets ``threshold``.

    Probes are the sets flagged by ``asks``. Sets in the same component are not paired. Each probe
    keeps its top ``partners`` candidates by upper bound.
    """
    for batch in cells:
        candidate_pairs = [
            _bound_cell(cell.values, threshold, partners) for cell in batch["members"]
        ]
        if candidate_pairs:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidate_pairs))),
                ["node", "partner", "bound"],
            )


def intersect(pairs: tasks.Batches) -> tasks.Batches:
    """Compute each pair's exact intersection and union sizes by binary search on the sorted shingles."""
    for batch in pairs:
        overlaps, sizes = np.zeros((2, len(batch)), np.int64)
        for row, pair in enumerate(zip(batch["shingles"], batch["partner_shingles"])):
            left, right = (
                shingles.values.to_numpy().view(np.uint64) for shingles in pair
            )
            overlaps[row] = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
            sizes[row] = len(left) + len(right)
        counts = {"n_common": overlaps, "n_either": sizes - overlaps}
        yield pa.record_batch(
            {name: batch[name] for name in ("node", "partner", "place")} | counts
        )


def _build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    return [shingle_set(text, n) for text in texts.cast(pa.large_binary()).to_pylist()]


def _compute_owner_id(shingles: np.ndarray) -> int:
    """Return the first seven bytes of the set's digest as an integer id."""
    return xxhash.xxh3_128_intdigest(shingles) >> 72


def _find_single_owner_values(
    values: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order, the start of each run of equal values, and whether each run has a single owner."""
    order = np.argsort(values)
    starts = arrays.find_run_starts(values[order])
    owners = owners[order]
    return (
        order,
        starts,
        np.minimum.reduceat(owners, starts) == np.maximum.reduceat(owners, starts),
    )


def _flush_postings(sets: dict[int, np.ndarray], n_buckets: int) -> tasks.Batches:
    shingles = np.concatenate(list(sets.values()))
    owners = np.repeat(np.array(list(sets), np.int64), list(map(len, sets.values())))
    order, starts, has_single_owner = _find_single_owner_values(shingles, owners)
    is_shared = np.ones(len(shingles), bool)
    is_shared[order[starts[has_single_owner]]] = False
    # Preserve the posting order so that runs of the same owner compress well.
    unique_indices = np.sort(order[starts])
    postings = _pack_by_bucket(
        (shingles[unique_indices] % np.uint64(n_buckets)).astype(np.int64),
        marks=(shingles[unique_indices] >> np.uint64(32)).astype(np.uint32),
        owners=np.where(
            is_shared[unique_indices], MULTIPLE_OWNERS, owners[unique_indices]
        ),
    )
    for columns in (
        postings,
        _pack_shared_counts(
            owners[is_shared], np.ones(is_shared.sum(), np.uint32), n_buckets
        ),
    ):
        empty_column = pa.repeat(b"", len(columns["bucket"]))
        yield pa.record_batch(
            dict.fromkeys(
                ["bucket", "marks", "owners", "sharers", "counts"], empty_column
            )
            | columns
        )


def _sum_by_owner(
    owners: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(owners)
    starts = arrays.find_run_starts(owners[order])
    return owners[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _pack_shared_counts(
    owners: np.ndarray, counts: np.ndarray, n_buckets: int
) -> dict[str, pa.Array]:
    owners, totals = _sum_by_owner(owners, counts)
    return _pack_by_bucket(
        owners % n_buckets,
        sharers=owners,
        counts=np.minimum(totals, 2**32 - 1).astype(np.uint32),
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Return one row per bucket, with each column's values packed into a single binary value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = arrays.find_run_starts(buckets[order])
    packed = {
        name: arrays.to_binary(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return {"bucket": pa.array(buckets[order[starts]], pa.int32()), **packed}


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return arrays.from_binary(column.combine_chunks(), dtype)[0]


def _bound_cell(
    members: pa.StructArray, threshold: Fraction, partners: int | None
) -> tuple[np.ndarray, ...]:
    node, component, size, max_overlap, is_probe = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "component", "size", "room", "asks")
    )
    bitmap_words, offsets = arrays.from_binary(members.field("bitmap"), np.uint64)
    width = np.diff(offsets).min()
    # Reduce all bitmaps to the smallest width: XORing a bitmap's halves gives the half-width bitmap.
    bitmaps = np.stack(
        [
            np.bitwise_xor.reduce(signature.reshape(-1, width))
            for signature in np.split(bitmap_words, offsets[1:-1])
        ]
    )

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    candidate_pairs = [(node[:0], node[:0], np.empty(0))]
    for probe in np.flatnonzero(is_probe):
        is_feasible = meets_threshold(
            np.minimum(max_overlap, max_overlap[probe]), size + size[probe]
        )
        candidates = np.flatnonzero(
            is_feasible & ~is_probe & (component != component[probe])
        )
        size_sums = size[candidates] + size[probe]
        overlap = (
            size_sums
            - np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        passing = np.flatnonzero(meets_threshold(overlap, size_sums))
        similarity = overlap[passing] / (size_sums - overlap)[passing]
        top_indices = np.lexsort((node[candidates[passing]], -similarity))[:partners]
        candidate_pairs.append(
            (
                np.full(len(top_indices), node[probe]),
                node[candidates[passing[top_indices]]],
                similarity[top_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*candidate_pairs)))
