import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
STOPWORDS = {
    "en": "the of and to in is that it".split(),
    "de": "der die und in den von zu das".split(),
}


def generate_article(lang, seed, n_words=300):
    """Generate synthetic prose in which about half the words are stopwords of ``lang``."""
    rng = random.Random(seed)
    words = [
        rng.choice(STOPWORDS[lang]) if rng.random() < 0.5 else word
        for word in generate_text(seed, n_words).split()
    ]
    return " ".join(
        f"{' '.join(words[start : start + 12]).capitalize()}."
        for start in range(0, n_words, 12)
    )


def compute_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, generate_article(lang, i), lang) for lang in STOPWORDS for i in range(60)
    ]
    boilerplate = [(1000, generate_text("banner", 400).upper(), "en")] * 100
    edge_cases = [
        (*row, lang)
        for row, lang in zip(EDGE_CASE_ROWS, [None, "rare"] * len(EDGE_CASE_ROWS))
    ]
    return quality.fit_language_profiles(
        create_documents_df(spark, rows + boilerplate + edge_cases, SCHEMA)
    )


def collect_quality_results(spark, references, rows):
    docs_df = create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    return sorted(quality.evaluate_quality(docs_df, references).collect())


def test_jensen_shannon_matches_known_values():
    actual = quality.jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), [0.5, 0.5, 0]
    )
    assert actual == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_profiles_exclude_boilerplate_and_rare_languages(references):
    assert [profile.lang for profile in references] == ["de", "en"]
    for profile in references:
        assert set(profile.common_words[:8]) == set(STOPWORDS[profile.lang])
        assert (sum(profile.class_shares), sum(profile.word_shares)) == pytest.approx(
            (1, 1)
        )
        assert profile.class_shares[quality.CHARACTER_CLASSES.index("upper")] < 0.03


def test_base_metrics_match_reference_implementation(spark, references):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("ab#<é \n\r\x0b ", k=rng.randrange(400)))
        for _ in range(150)
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*noise, "a a a a", "x y z\nx y z\n\n\n"], 100)
    )
    actual = quality.evaluate_quality(
        create_documents_df(spark, [(*row, "en") for row in rows], SCHEMA), references
    ).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        (doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_prose_of_varying_length_passes_filter(spark, references):
    rows = [
        (generate_article("en", f"new {n}", n), "en")
        for n in (*range(50, 90), 200, 2000)
    ]
    assert [row.reason for row in collect_quality_results(spark, references, rows)] == [
        None
    ] * len(rows)


def test_low_quality_text_is_rejected_with_expected_reason(spark, references):
    text = generate_article("en", "junk")
    reason_by_text = {
        text.upper(): "characters",
        text.replace(" ", "### "): "characters",
        " ".join(str(i * 7919) for i in range(300)): "characters",
        " ".join(f"{word}ful" for word in generate_text(5, 300).split()): "words",
        generate_article("de", "junk"): "words",
        "buy it now " * 100: "repetitive",
        "too short": "short",
    }
    assert [
        row.reason
        for row in collect_quality_results(
            spark, references, [(text, "en") for text in reason_by_text]
        )
    ] == list(reason_by_text.values())


def test_unknown_language_falls_back_to_nearest_profile(spark, references):
    rows = [
        (generate_article("de", 1), None),
        (generate_article("en", 1), "rare"),
        (None, None),
    ]
    actual = [
        (row.reference_lang, row.kept)
        for row in collect_quality_results(spark, references, rows)
    ]
    assert actual == [("de", True), ("en", True), (None, False)]
    assert [
        (row.char_distance, row.kept)
        for row in collect_quality_results(spark, [], rows[:1])
    ] == [(None, True)]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [], SCHEMA)
    assert (
        quality.fit_language_profiles(docs_df)
        == []
        == quality.evaluate_quality(docs_df, []).collect()
    )
