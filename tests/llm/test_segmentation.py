import math
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from riskweave.llm import segmentation
from riskweave.llm.piece_lattice import Lattice, vocabulary_for
from riskweave.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

MODEL = "piece_bpe_32k.model"
ALPHA = 0.2


@cache
def vocabulary():
    return vocabulary_for(Path(resolve_vocabulary_path(MODEL)).read_bytes())


def enumerate_segmentations(text):
    """Return the probability of every segmentation of a short text, computed by brute force."""
    processor = vocabulary().processor

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            head = [processor.piece_to_id(suffix[:length])]
            if head == [processor.unk_id()] and length == 1:
                head = [
                    processor.piece_to_id(f"<0x{byte:02X}>")
                    for byte in suffix[0].encode()
                ]
            if head != [processor.unk_id()]:
                yield from (
                    (*head, *tail) for tail in iter_segmentations(suffix[length:])
                )

    log_probs = vocabulary().log_probs
    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in iter_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sample_segmentations_by_seed(text, k, n_seeds):
    """Return a list of (token IDs, probability, inclusion probability) samples for each seed."""
    lattice = Lattice(vocabulary(), [vocabulary().normalise(text)] * n_seeds, ALPHA)

    def summarise_sample(search, sample):
        ids = tuple(lattice.piece[sample.edges].tolist())
        return ids, math.exp(sample.log_rest[0]), math.exp(search.log_inclusion(sample))

    searches = segmentation.search_all(lattice, list(range(n_seeds)), k)
    return [
        [summarise_sample(search, sample) for sample in search.samples]
        for search in searches
    ]


@pytest.mark.parametrize("text", ["the cat", "a  é\n", "\U0001f9ff東", "x"])
def test_large_k_returns_every_segmentation_once(text):
    expected = enumerate_segmentations(text)
    (samples,) = sample_segmentations_by_seed(text, len(expected) + 3, 1)
    assert len(samples) == len(expected)
    assert {ids: probability for ids, probability, _ in samples} == pytest.approx(
        expected
    )
    assert {inclusion for _, _, inclusion in samples} == {1.0}


def test_distribution_matches_sampling_without_replacement():
    p = enumerate_segmentations("to be")
    runs = sample_segmentations_by_seed("to be", 2, 6000)
    first_draw_counts, second_draw_counts = (
        Counter(run[i][0] for run in runs) for i in (0, 1)
    )
    for ids in p:
        second_draw_prob = sum(
            p[other] * p[ids] / (1 - p[other]) for other in p if other != ids
        )
        assert first_draw_counts[ids] / len(runs) == pytest.approx(p[ids], abs=0.02)
        assert second_draw_counts[ids] / len(runs) == pytest.approx(
            second_draw_prob, abs=0.02
        )


def test_inclusion_probabilities_give_unbiased_mean():
    expected = sum(
        len(ids) * probability
        for ids, probability in enumerate_segmentations("sampling").items()
    )
    estimates = [
        sum(len(ids) * p / q for ids, p, q in run)
        for run in sample_segmentations_by_seed("sampling", 4, 4000)
    ]
    assert np.mean(estimates) == pytest.approx(expected, rel=0.03)


def test_samples_are_distinct_lossless_and_seeded_by_row_key(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (6, 7)] + [
        (100 + n, generate_text(n // 2, 30)) for n in range(20)
    ]
    samples_df = segmentation.sample_segmentations(
        create_documents_df(spark, rows), resolve_vocabulary_path(MODEL), k=3
    ).cache()
    samples_by_doc = defaultdict(list)
    for row in sorted(samples_df.collect(), key=lambda row: row["sample"]):
        samples_by_doc[row.doc_id].append(row)
    for doc_id, text in rows:
        doc_samples = samples_by_doc[doc_id]
        assert (
            len({row.ids for row in doc_samples})
            == len(doc_samples)
            == (3 if (text or "").strip() else 2 if text else 1)
        )
        assert [row.perturbed_score for row in doc_samples] == sorted(
            (row.perturbed_score for row in doc_samples), reverse=True
        )
        for row in doc_samples:
            assert row.round_trips and -math.inf < row.log_inclusion <= 0
            assert vocabulary().processor.decode(
                np.frombuffer(row.ids, "<u4").tolist()
            ) == (text or "")
    assert samples_by_doc[100][0].ids != samples_by_doc[101][0].ids

    decoded_df = (
        segmentation.decode_segmentations(samples_df, resolve_vocabulary_path(MODEL))
        .select("doc_id", "text")
        .distinct()
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    samples_df.unpersist()

    def resample(seed):
        docs_df = create_documents_df(spark, rows[-3:] * 2, partitions=1)
        return sort_rows(
            segmentation.sample_segmentations(
                docs_df, resolve_vocabulary_path(MODEL), k=3, seed=seed
            ).collect()
        )

    assert (
        resample(0)
        == sort_rows(
            row for doc_id, _ in rows[-3:] * 2 for row in samples_by_doc[doc_id]
        )
        != resample(1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "one null text"])
def test_handles_empty_input_and_null_text(spark, rows):
    samples = segmentation.sample_segmentations(
        create_documents_df(spark, rows), resolve_vocabulary_path(MODEL)
    ).collect()
    assert [(row.n_pieces, row.log_prob, row.log_inclusion) for row in samples] == [
        (0, 0, 0)
    ] * len(rows)
