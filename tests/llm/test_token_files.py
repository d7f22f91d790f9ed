from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from riskweave.llm import token_files
from riskweave.llm.tokenizing import Encoder, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"  \t\n\r'sa1.Σé\x7f\x1c\x85 ́  ’　東",
    "'ll",
    "<|endoftext|>",
    "İ",
    "|",
    " Zimbabwe",
]


@cache
def both_encoders(name):
    return Encoder(
        Path(resolve_vocabulary_path(name)).read_bytes()
    ), Tokenizer.from_file(resolve_vocabulary_path(name))


def get_reference_token_ids(text, name=WORD_BPE):
    return both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = both_encoders(name)[0].encode(pa.array(texts), end_id=7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        get_reference_token_ids(text, name) + [7] for text in texts
    ]


def test_vocabulary_with_multiword_tokens_encodes_whole_texts():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "new york": 1, "rome": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(",")
    assert Encoder(tokenizer.to_str().encode()).encode(pa.array(["new york,rome"]))[
        0
    ].tolist() == [1, 2]


def write(spark, rows, folder, **options):
    token_files.write_token_files(
        create_documents_df(spark, rows),
        str(folder),
        resolve_vocabulary_path(WORD_BPE),
        1,
        **options,
    )
    return sorted(
        token_files.read_token_files(spark, str(folder)).collect(),
        key=lambda row: row.start,
    )


@pytest.fixture(scope="module")
def short_rows():
    return [(1000 + 3 * i, generate_text(i, 30)) for i in range(1500)]


def test_token_files_contain_all_documents_in_id_order(spark, tmp_path, short_rows):
    rows = EDGE_CASE_ROWS + short_rows
    stored_rows = write(spark, rows, tmp_path / "tokens")
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, get_reference_token_ids(text) + [1]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        doc_id for doc_id, _ in sort_rows(rows)
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual),
    ][:-1]
    index = (
        spark.read.parquet(f"{tmp_path}/tokens/index")
        .orderBy("shard", "offset")
        .collect()
    )
    assert [entry.start for entry in index] == [row.start for row in stored_rows]

    reader = token_files.TokenFiles(f"{tmp_path}/tokens")
    assert reader.document(1300).tolist() == get_reference_token_ids(
        generate_text(100, 30)
    ) + [1]
    with pytest.raises(KeyError):
        reader.document(1301)


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path, short_rows
):
    with_dictionary = write(spark, short_rows, tmp_path / "shared")
    without_dictionary = write(
        spark, short_rows, tmp_path / "alone", dictionary_samples=0
    )
    assert [row.ids for row in with_dictionary] == [
        row.ids for row in without_dictionary
    ]
    assert sum(row.n_bytes for row in with_dictionary) < 0.8 * sum(
        row.n_bytes for row in without_dictionary
    )

    first_shard = min((tmp_path / "shared/shards").iterdir())
    first_shard.write_bytes(min((tmp_path / "alone/shards").iterdir()).read_bytes())
    with pytest.raises(ValueError, match="not written with this dictionary"):
        token_files.TokenFiles(f"{tmp_path}/shared").document(1000)
    (tmp_path / "shared/dictionary.zdict").write_bytes(b"made-up damage")
    with pytest.raises(ValueError, match="does not match its manifest"):
        token_files.TokenFiles(f"{tmp_path}/shared")


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "one null text"])
def test_handles_input_too_small_to_train_dictionary(spark, tmp_path, rows):
    assert [
        (row.doc_id, row.n_tokens) for row in write(spark, rows, tmp_path / "tokens")
    ] == [(1, 1)] * len(rows)
