"""Tests for the toxicity classifier. Labelled texts are synthetic syllables with a few mild insults inserted."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskweave.llm import string_kernel, toxicity
from riskweave.llm.string_kernel import DECAY, LENGTH, MAX_SKIPS
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

INSULTS = ("idiot", "stupid", "worthless")
OBFUSCATED_INSULTS = "IDIOT!!,i.d.i.o.t,1d10t,i d i o t,idioot,stuxpid,s-t-u-p-i-d,worthlesss,wortxhless".split(
    ","
)


def labelled_text(number):
    rng = random.Random(number)
    sentences = [
        generate_text(f"{number}/{i}", rng.randint(3, 12))
        for i in range(rng.randint(1, 8))
    ]
    if is_toxic := number % 5 == 0:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
    return ". ".join(sentences), is_toxic


def fit(spark, rows, **options):
    return toxicity.fit_toxicity(
        create_documents_df(spark, rows, "text string, toxic boolean"), **options
    )


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            model.score(create_documents_df(spark, list(enumerate(texts)))).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [
            *map(labelled_text, range(600)),
            (None, False),
            ("", True),
            ("no label", None),
        ],
    )


def test_kernel_matches_brute_force():
    def compute_features(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), LENGTH):
            if (skips := indices[-1] - indices[0] + 1 - LENGTH) <= MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += DECAY**skips
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = [
        "idiot",
        "idioot",
        "toidi",
        "aaaaaaaaaa",
        "banana",
        "ab",
        "a",
        "",
        "дурак",
        "дураак",
    ]
    expected = [
        [
            sum(
                w * compute_features(b).get(key, 0)
                for key, w in compute_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    actual = string_kernel.kernel(
        words, string_kernel.SubsequenceFeatures.of(words), len(words)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_held_out_texts_are_classified_correctly(spark, model):
    texts, labels = zip(*map(labelled_text, range(1000, 1300)))
    assert [score >= 0.3 for score in scores(spark, model, texts)] == list(labels)


def test_learns_rare_insult_alongside_common_insults(spark):
    rare_rows = [(f"{generate_text(f'rare/{i}', 8)} dummkopf", True) for i in range(2)]
    model = fit(spark, [*map(labelled_text, range(600)), *rare_rows])
    clean_score, toxic_score = scores(
        spark, model, [generate_text(1, 10), f"{generate_text(1, 10)} dummkopf"]
    )
    assert clean_score < 0.3 < toxic_score


def test_detects_obfuscations_unseen_in_training(spark, model):
    texts = [
        f"{generate_text(1, 10)} {insult} {generate_text(2, 10)}"
        for insult in OBFUSCATED_INSULTS
    ]
    assert [
        insult
        for insult, score in zip(OBFUSCATED_INSULTS, scores(spark, model, texts))
        if score < 0.3
    ] == []


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean_score, toxic_score = scores(spark, model, [LONG_TEXT, f"{LONG_TEXT} idiot"])
    assert clean_score < 0.3 < toxic_score


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (7, "you idiot")])
    assert all(0 <= row.score <= 1 for row in model.score(docs_df).collect())
    filtered_df = model.drop_toxic(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_rows", [0, 30], ids=["no labels", "one class"])
def test_scores_are_low_without_toxic_training_examples(spark, n_rows):
    model = fit(spark, [(generate_text(i, 9), False) for i in range(n_rows)])
    assert (
        max(scores(spark, model, ["you idiot", "", generate_text(1, 9)])) <= 0.1 + 1e-9
    )


def test_training_sample_respects_max_rows_and_skips_null_labels(spark):
    docs_df = create_documents_df(spark, [(doc_id, "text") for doc_id in range(50)])
    labels_df = spark.range(50).selectExpr(
        "id AS doc_id", "IF(id < 20, id % 2, NULL) AS flag"
    )
    assert toxicity.sample_labelled(docs_df, labels_df, "flag").count() == 20
    assert toxicity.sample_labelled(docs_df, labels_df, "flag", max_rows=7).count() == 7
