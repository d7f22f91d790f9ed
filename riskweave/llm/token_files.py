"""Binary token files with random access to individual documents.

Each document's token ids are serialised as little-endian integers and compressed as one zstandard
frame. All frames share a dictionary trained on sample token arrays, which improves compression for
documents too short to compress well on their own. Directory layout::

    manifest.json       dictionary SHA-256, vocabulary SHA-256, token id dtype, end token id
    dictionary.zdict    shared compression dictionary
    shards/*.tokens     MAGIC, dictionary SHA-256, then frames in ascending doc_id order
    index/              Parquet: doc_id, start, n_tokens, shard, offset, n_bytes

Shard names sort in ``doc_id`` order. Each task attempt writes uniquely named shards, and only those
referenced by the Spark-committed index are valid, so executor loss cannot corrupt the output.
Shards are written through ``pyarrow.fs``, which supports local and mounted paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from riskweave import filesystem, workspace
from riskweave.llm import arrays, frames, tasks, tokenizing
from riskweave.llm.tokenizing import TOKEN_ID
from riskweave.operators.ordering import RANGE, OrderedRanges, order_by

MAGIC = b"RWTOKZ01"
COMPRESSION_LEVEL = 3
SHORT_TEXT_BYTES = 8192
TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    dictionary_samples: int = 4096,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and publish the token files to ``path``.

    The dictionary is trained on about ``dictionary_samples`` random documents, excluding long ones.
    It only affects file size, and is empty if there is too little training data.
    Null text is treated as empty and produces only ``end_id``. Null document ids sort first, and rows
    with duplicate ids are all written, ordered by frame. Empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    texts_df = frames.select_texts(docs)
    vocabulary = tokenizing.broadcast_vocabulary(spark, tokenizer_path)
    encoder = tokenizing.Encoder(vocabulary.value)
    id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 2**16 else "<u4"
    ids, offsets = encoder.encode(
        _sample_short_texts(texts_df, dictionary_samples), end_id
    )
    dictionary = _train_dictionary(
        arrays.to_binary(ids.astype(id_type), offsets).to_pylist(), dictionary_bytes
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "vocabulary_sha256": hashlib.sha256(vocabulary.value).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
    }
    # Compress before repartitioning so that only compressed frames are shuffled.
    compressed_df = tasks.map_chunks(
        order_by(texts_df, [], "doc_id").rows,
        partial(
            _compress_chunk,
            vocabulary=vocabulary,
            dictionary=dictionary,
            id_type=id_type,
            end_id=end_id,
        ),
        f"{RANGE} int, doc_id long, n_tokens long, frame binary",
        tokenizing.CHUNK_BYTES,
    )
    sorted_df = compressed_df.repartition(RANGE).sortWithinPartitions(
        RANGE, "doc_id", "frame"
    )

    with workspace.scratch_scope(spark), filesystem.publishing(
        spark, path
    ) as staging_path:
        filesystem.write_bytes_atomically(
            spark, f"{staging_path}/dictionary.zdict", dictionary
        )
        filesystem.publish_json(spark, f"{staging_path}/manifest.json", manifest)
        write_partition = partial(
            _write_shards,
            folder=filesystem.qualify_path(spark, staging_path),
            header=_header(dictionary),
        )
        schema = f"{RANGE} int, doc_id long, n_tokens long, shard string, offset long, n_bytes long"
        entries_df = workspace.materialize(
            tasks.map_batches(sorted_df, write_partition, schema)
        )
        index_df = OrderedRanges(entries_df, [], "offset").running_totals(
            {"tokens": "n_tokens"}
        )
        columns = (
            "doc_id",
            "tokens_before AS start",
            "n_tokens",
            "shard",
            "offset",
            "n_bytes",
        )
        index_df.selectExpr(*columns).write.parquet(f"{staging_path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens``, ``n_bytes`` (compressed size) and ``ids``."""
    read_partition = partial(
        _read_documents, folder=filesystem.qualify_path(spark, path)
    )
    schema = "doc_id long, start long, n_tokens long, n_bytes long, ids binary"
    # Each index row expands to a full document, so use more partitions than the index size would suggest.
    index_df = spark.read.parquet(f"{path}/index")
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        len(filesystem.list_child_names(spark, f"{path}/shards")),
    )
    return tasks.map_batches(
        index_df.repartitionByRange(n_partitions, "start").sortWithinPartitions(
            "start"
        ),
        read_partition,
        schema,
    )


class TokenFiles:
    """Random-access document reader for data loaders. Verifies dictionary hashes and frame checksums."""

    def __init__(self, folder: str):
        self._system, self._root = pyarrow.fs.FileSystem.from_uri(folder)
        self.manifest = json.loads(self._read("manifest.json"))
        dictionary = self._read("dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {folder} does not match its manifest")
        self._header = _header(dictionary)
        self._decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching ``doc_id``, using one index lookup and one frame read."""
        matches = pq.read_table(
            f"{self._root}/index",
            filesystem=self._system,
            filters=[("doc_id", "=", doc_id)],
        )
        if not matches.num_rows:
            raise KeyError(doc_id)
        entry = matches.sort_by("start").to_pylist()[0]
        return self.frames(entry["shard"], [entry["offset"]], [entry["n_bytes"]])[0]

    def frames(
        self, shard: str, offsets: list[int], sizes: list[int]
    ) -> list[np.ndarray]:
        """Fetch adjacent frames from a shard in a single read and return their token ids."""
        with self._system.open_input_file(f"{self._root}/shards/{shard}") as file:
            if file.read(len(self._header)) != self._header:
                raise ValueError(f"{shard} was not written with this dictionary")
            content = file.read_at(offsets[-1] + sizes[-1] - offsets[0], offsets[0])
        frame_slices = (
            slice(offset - offsets[0], offset - offsets[0] + size)
            for offset, size in zip(offsets, sizes)
        )
        serialised = (
            self._decompressor.decompress(content[frame_slice])
            for frame_slice in frame_slices
        )
        return [
            np.frombuffer(ids, self.manifest["id_type"]).astype(TOKEN_ID)
            for ids in serialised
        ]

    def _read(self, name: str) -> bytes:
        with self._system.open_input_file(f"{self._root}/{name}") as file:
            return file.read()


def _sample_short_texts(texts_df: DataFrame, sample_size: int) -> pa.Array:
    sampled_df = texts_df.where(
        pmod(xxhash64("doc_id"), lit(max(texts_df.count(), 1))) < sample_size
    )
    short_texts_df = sampled_df.where(octet_length("text") <= SHORT_TEXT_BYTES).select(
        "text"
    )
    return (
        short_texts_df.orderBy(xxhash64("text"))
        .limit(sample_size)
        .toArrow()["text"]
        .combine_chunks()
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Dictionary training fails when there are too few samples.
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _compress_chunk(
    chunk: pa.RecordBatch,
    vocabulary: Broadcast[bytes],
    dictionary: bytes,
    id_type: str,
    end_id: int,
) -> pa.RecordBatch:
    ids, offsets = tokenizing.get_encoder(vocabulary).encode(chunk["text"], end_id)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        _load_dictionary(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    compressed = [
        compressor.compress(document)
        for document in np.split(ids.astype(id_type), offsets[1:-1])
    ]
    columns = {"n_tokens": np.diff(offsets), "frame": pa.array(compressed, pa.binary())}
    return pa.record_batch({RANGE: chunk[RANGE], "doc_id": chunk["doc_id"], **columns})


def _split_on_key_change(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of ``column`` changes."""
    for batch in batches:
        starts = arrays.find_run_starts(
            batch[column].to_numpy(zero_copy_only=False)
        ).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _write_shards(batches: tasks.Batches, folder: str, header: bytes) -> tasks.Batches:
    """Stream each ``doc_id`` range to a separate shard and yield the index entries."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    for range_id, range_batches in itertools.groupby(
        _split_on_key_change(batches, RANGE), key=lambda batch: batch[RANGE][0].as_py()
    ):
        shard = f"{range_id:06d}-{uuid.uuid4().hex}.tokens"
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/shards/{shard}") as file:
            bytes_written = file.write(header)
            for batch in range_batches:
                content, offsets = arrays.from_binary(batch["frame"], np.uint8)
                entries = {name: batch[name] for name in (RANGE, "doc_id", "n_tokens")}
                locations = {
                    "shard": [shard] * len(batch),
                    "offset": bytes_written + offsets[:-1],
                    "n_bytes": np.diff(offsets),
                }
                bytes_written += file.write(content)
                yield pa.record_batch(entries | locations)


def _read_documents(batches: tasks.Batches, folder: str) -> tasks.Batches:
    reader = TokenFiles(folder)
    for shard_batch in _split_on_key_change(batches, "shard"):
        with_block_ids = shard_batch.append_column(
            "block", pa.array(shard_batch["start"].to_numpy() // TOKENS_PER_READ)
        )
        for block in _split_on_key_change([with_block_ids], "block"):
            shard = block["shard"][0].as_py()
            documents = reader.frames(
                shard, block["offset"].to_pylist(), block["n_bytes"].to_pylist()
            )
            lengths = [len(ids) for ids in documents]
            if lengths != block["n_tokens"].to_pylist():
                raise ValueError(
                    f"{shard} does not hold the documents that the index lists"
                )
            ids = arrays.to_binary(
                np.concatenate(documents), arrays.lengths_to_offsets(lengths)
            )
            yield block.select(
                ["doc_id", "start", "n_tokens", "n_bytes"]
            ).append_column("ids", ids)
