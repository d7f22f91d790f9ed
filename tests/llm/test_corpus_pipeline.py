"""Tests for the corpus pipeline. All data is synthetic, including the insults and the email address."""

import zlib

import pytest

import corpus_pipeline
from riskweave.operators.joins import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

EMAIL_ADDRESS = "someone@mail.example.com"
CLEAN_ROWS = [(100 + i, generate_text(i, 80)) for i in range(150)]
TOXIC_ROWS = [
    (400 + i, f"{generate_text(-i - 1, 40)} idiot {generate_text(-i - 50, 40)}")
    for i in range(30)
]
EXACT_DUPLICATES = [
    (500 + i, CLEAN_ROWS[0][1].replace(" ", "  ", i)) for i in range(20)
]
NEAR_DUPLICATES = [
    (600 + i, f"{CLEAN_ROWS[1][1]} {generate_text(i, i + 1)}") for i in range(5)
]
PII_ROWS = [(700, f"{generate_text('private', 60)} {EMAIL_ADDRESS}")]


def run(spark, folder, rows):
    rows_with_length = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    create_documents_df(
        spark, rows_with_length, "doc_id long, text string, n_chars long"
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (row[0], int(row in TOXIC_ROWS))
        for row in rows
        if row in CLEAN_ROWS + TOXIC_ROWS
    ]
    create_local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(folder), f"{folder}/out").collect()


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    run(
        spark,
        folder,
        EDGE_CASE_ROWS
        + CLEAN_ROWS
        + TOXIC_ROWS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + PII_ROWS,
    )
    return {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def texts(df):
    return sort_rows(df.select("doc_id", "text").collect())


def test_each_stage_removes_only_expected_rows(stages):
    distinct_edge_cases = list(set(EDGE_CASE_ROWS) - {(2, "")})
    assert texts(stages["toxicity"]) == sort_rows(
        EDGE_CASE_ROWS + CLEAN_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES + PII_ROWS
    )
    assert texts(stages["exact_dedup"]) == sort_rows(
        distinct_edge_cases + CLEAN_ROWS + NEAR_DUPLICATES + PII_ROWS
    )
    assert texts(stages["near_dedup"]) == sort_rows(
        distinct_edge_cases + CLEAN_ROWS + PII_ROWS
    )
    assert (
        len(
            {
                tuple(stages[name].dtypes)
                for name in ("toxicity", "exact_dedup", "near_dedup", "pii")
            }
        )
        == 1
    )


def test_redacts_only_documents_with_pii(stages):
    ((doc_id, text),) = set(texts(stages["pii"])) - set(texts(stages["near_dedup"]))
    assert (
        doc_id == 700
        and EMAIL_ADDRESS not in text
        and stages["pii"].count() == stages["near_dedup"].count()
    )


def test_packs_all_retained_documents(stages):
    packed_rows = stages["packing"].collect()
    packed_doc_ids = [(row.doc_id,) for row in packed_rows if row.piece == 0]
    assert sort_rows(packed_doc_ids) == sort_rows(
        row[:1] for row in texts(stages["pii"])
    )
    assert all(
        row.offset + row.length <= 2048 and row.ids_crc32 == zlib.crc32(row.ids)
        for row in packed_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
