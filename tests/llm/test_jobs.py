"""End-to-end tests of the jobs with production parameters on a full documents table."""

import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from riskweave.llm import jobs, jobs_sql
from tests.brute_force import auc
from tests.compare import assert_matches_sql
from tests.llm import test_jaccard_join, test_quality
from tests.llm.test_token_files import get_reference_token_ids


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text.to_dict()
    )


def join_labels(result_df, folder):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id"
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_exact_duplicates_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.report_exact_duplicates(spark, data_dir),
        jobs_sql.EXACT_DUPLICATES_SQL,
        data_dir,
    )


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert sorted(
        jobs.report_near_duplicates(spark, data_dir).collect()
    ) == test_jaccard_join.brute_force_clusters(list(texts.items()))


def test_toxicity_on_held_out_labels(spark, large_dir):
    held_out = join_labels(jobs.score_toxicity(spark, large_dir), large_dir).query(
        "held_out"
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in held_out.doc_id)
    assert (
        auc(held_out.toxic, held_out.score) > 0.93
        and (held_out.predicted == held_out.toxic).mean() > 0.96
    )


def test_toxic_documents_are_detected_in_every_language(spark, large_dir):
    languages = pd.read_parquet(
        f"{large_dir}/documents.parquet", columns=["doc_id", "lang"]
    )
    held_out = (
        join_labels(jobs.score_toxicity(spark, large_dir), large_dir)
        .query("held_out")
        .merge(languages)
    )
    positive_rates = held_out.pivot_table("predicted", "lang", "toxic")
    assert (
        len(positive_rates) == 4
        and (positive_rates[1] > 0.8).all()
        and (positive_rates[0] < 0.05).all()
    ), positive_rates


def test_quality_results_match_labels(spark, data_dir, texts):
    results = join_labels(jobs.report_quality(spark, data_dir), data_dir)
    assert all(
        row[1:7] == test_quality.compute_base_metrics(texts[row.doc_id])
        for row in results.itertuples(index=False)
    )
    base_passed = results[~results.base_failed]
    assert (
        base_passed.kept == base_passed.quality
    ).mean() > 0.99 and not base_passed.kept.all()


def test_token_file_contents(spark, data_dir, texts):
    ids = [get_reference_token_ids(text) + [1] for text in texts.values()]
    expected = list(
        zip(texts, [0, *accumulate(map(len, ids))], map(len, ids), map(checksum, ids))
    )
    assert (
        sorted(
            row[:4]
            for row in jobs.write_and_checksum_token_files(spark, data_dir).collect()
        )
        == expected
    )


def test_packing_preserves_tokens_with_high_utilisation(spark, data_dir, texts):
    ids = {
        doc_id: get_reference_token_ids(text, jobs.SEQUENCE_VOCABULARY) + [0]
        for doc_id, text in texts.items()
    }
    pieces = jobs.pack_documents(spark, data_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert (
        sum(row.length for row in pieces)
        == n_tokens
        > 0.995 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_shards_are_complete_and_balanced(spark, data_dir, texts):
    rows = sorted(jobs.assign_stratified_shards(spark, data_dir).collect())
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert [row[:4] for row in rows] == expected
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_all_segmentations_round_trip(spark, data_dir, texts):
    samples_df = jobs.sample_document_segmentations(spark, data_dir).where(
        "round_trips"
    )
    assert samples_df.select("doc_id", "ids").distinct().count() == 4 * len(texts)


def test_detected_licenses_match_license_mentions(spark, data_dir, texts):
    detected_ids = {
        row.doc_id
        for row in jobs.report_licenses(spark, data_dir).collect()
        if row.licenses
    }
    assert detected_ids == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    }


def test_pii_is_replaced_and_other_texts_are_unchanged(spark, data_dir, texts):
    pseudonymised = {
        row.doc_id: row.text
        for row in jobs.pseudonymise_documents(spark, data_dir).collect()
    }
    for doc_id, text in texts.items():
        pii_values = re.findall(
            r"[\w.]+@[\w.]+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+|[0-9a-f]*\d[0-9a-f]{15,}",
            text,
        )
        assert not any(value in pseudonymised[doc_id] for value in pii_values)
        assert (pseudonymised[doc_id] == text) == (not pii_values)
