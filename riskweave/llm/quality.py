"""Quality rules that compare a document's character and word distributions with a language profile.

Prose has a stable distribution of lowercase, uppercase, spaces and punctuation, and of its language's
most common words. Menus, all-caps text, symbol noise and keyword lists do not. A document is rejected
when the Jensen-Shannon distance between either histogram and the reference profile exceeds a
threshold. Short texts give noisy histograms, so the check corrects for expected sampling noise and
is skipped below a minimum length.

Words are split on ASCII whitespace. A null or empty text has no words and fails the base rules.
Documents whose language is null or has no profile are compared with the nearest profile; if there
are no profiles, only the base rules apply. Each row is evaluated in full and independently, and
empty input produces empty output.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from riskweave import workspace
from riskweave.llm import arrays, frames, tasks
from riskweave.llm.words import Characters, Words, to_python_strings

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SENTENCE_PUNCTUATION = ".,;:!?\"'()«»“”„‘’¿¡。、，"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "line end",
    "stop",
    "symbol",
    "mark",
    "other",
)
MAX_COMMON_WORD_LENGTH = 30
# A text is boilerplate if its duplicates exceed both this fraction of the corpus and this count.
BOILERPLATE_SHARE, BOILERPLATE_COPIES = 0.005, 20

RESULT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double, "
    "reason string"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    lang: str
    class_shares: tuple[float, ...]
    common_words: tuple[str, ...]
    word_shares: tuple[float, ...]


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed distances (0 to 1) and the minimum text length at which each check applies."""

    char_distance: float = 0.25
    word_distance: float = 0.3
    min_chars: int = 200
    min_words: int = MIN_WORDS


def fit_language_profiles(
    docs: DataFrame,
    n_common_words: int = 32,
    min_documents: int = 10,
    max_languages: int = 512,
) -> list[LanguageProfile]:
    """Fit a reference profile for each ``lang`` from all documents that pass the base rules.

    Character class proportions are computed per document and aggregated by median, which is robust
    to outliers. Boilerplate is excluded because it would dominate its language's profile. Only the
    ``max_languages`` largest languages with at least ``min_documents`` documents get a profile.
    """
    spark = docs.sparkSession
    with workspace.scratch_scope(spark):
        texts = (
            _select_text_and_language(docs)
            .where("lang IS NOT NULL")
            .withColumn("digest", xxhash64("text"))
        )
        digests = workspace.materialize(texts.select("digest"))
        heavy_hitters = frames.find_heavy_hitters(
            digests, "digest", support=BOILERPLATE_SHARE
        )
        non_boilerplate = texts.join(
            broadcast(heavy_hitters.where(col("n_rows") > BOILERPLATE_COPIES)),
            "digest",
            "left_anti",
        )
        schema = "lang string, class int, item string, n long"
        partial_counts = tasks.map_chunks(
            non_boilerplate.select("lang", "text"), _count_language_stats, schema
        )
        counts = workspace.materialize(
            partial_counts.groupBy("lang", "class", "item").agg(F.sum("n").alias("n"))
        )

        doc_counts = (
            counts.where("class = 0")
            .groupBy("lang")
            .agg(F.sum("n").alias("n_documents"))
        )
        eligible_langs = doc_counts.where(col("n_documents") >= min_documents).orderBy(
            desc("n_documents"), "lang"
        )
        counts = counts.join(
            broadcast(eligible_langs.limit(max_languages)), "lang", "left_semi"
        )
        by_class = counts.where("class IS NOT NULL").groupBy("lang", "class")
        medians = by_class.agg(expr("percentile(int(item), 0.5, n)"))
        word_counts = counts.where("class IS NULL")
        word_totals = dict(word_counts.groupBy("lang").agg(F.sum("n")).collect())
        rank_expr = (
            "row_number() OVER (PARTITION BY lang ORDER BY n DESC, item) AS place"
        )
        ranked = word_counts.where("item != ''").selectExpr(
            "lang", rank_expr, "item", "n"
        )
        top_words = ranked.where(col("place") <= n_common_words)

        class_medians = defaultdict(list)
        word_shares = defaultdict(dict)
        for lang, _, median in sorted(medians.collect()):
            class_medians[lang].append(median + 1e-3)
        for lang, _, word, count in sorted(top_words.collect()):
            word_shares[lang][word] = count / word_totals[lang]
    return [
        LanguageProfile(
            lang,
            tuple(share / sum(shares) for share in shares),
            tuple(word_shares[lang]),
            (*word_shares[lang].values(), max(1 - sum(word_shares[lang].values()), 0)),
        )
        for lang, shares in class_medians.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the base counts, both distances, ``kept`` and any rejection ``reason`` for each input row.

    ``word_chars`` counts the characters in words and ``n_symbols`` counts occurrences of ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words in any repeated trigram. ``base_failed`` means the text has fewer than
    ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` percent of them are repeated.
    """
    evaluate = partial(
        _evaluate_chunk,
        references=docs.sparkSession.sparkContext.broadcast(list(references)),
        limits=limits,
    )
    return tasks.map_chunks(_select_text_and_language(docs), evaluate, RESULT_SCHEMA)


def jensen_shannon(counts: np.ndarray, reference_probs: Sequence[float]) -> np.ndarray:
    """Return the divergence (squared distance), in bits, of each row of ``counts`` from ``reference_probs``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    reference = np.array(reference_probs)
    return np.clip(
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2,
        0,
        1,
    )


def character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        name = {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "caseless")
    elif character.isspace():
        name = "line end" if character in "\r\n" else "space"
    elif character in SYMBOLS:
        name = "symbol"
    elif character in ".,。、，":
        name = "stop"
    else:
        name = {"N": "digit", "P": "mark"}.get(category[0], "other")
    return CHARACTER_CLASSES.index(name)


def _select_text_and_language(docs: DataFrame) -> DataFrame:
    lang = col("lang") if "lang" in docs.columns else lit("all")
    columns = col("doc_id").cast("long"), lang.cast("string"), frames.text_or_empty()
    return docs.select(*columns).toDF("doc_id", "lang", "text")


class _TextStats:
    """Per-text statistics for a chunk, shared by profile fitting and quality evaluation."""

    def __init__(self, chunk: pa.RecordBatch):
        self.texts = to_python_strings(chunk["text"])
        characters = Characters.of(self.texts)
        self.words = characters.words()
        self.terms = pc.utf8_trim(
            pc.utf8_lower(pa.array(self.words.vocabulary, pa.string())),
            SENTENCE_PUNCTUATION,
        )
        self.class_counts = self.histograms(
            arrays.offsets_to_row_indices(characters.bounds),
            characters.classes(character_class),
            len(CHARACTER_CLASSES),
        )
        self.class_counts[:, character_class("\n")] -= 1
        self.n_words = np.diff(self.words.bounds)
        self.n_repeat_words = np.bincount(
            self.words.owners[_is_repeated(self.words)], minlength=len(self.texts)
        )
        self.base_failed = (self.n_words < MIN_WORDS) | (
            100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        )

    def histograms(
        self, row_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * n_bins + bins, minlength=len(self.texts) * n_bins
        ).reshape(-1, n_bins)

    def word_counts(self, profile: LanguageProfile) -> np.ndarray:
        n_common = len(profile.common_words)
        bins = pc.index_in(
            self.terms, pa.array(profile.common_words, pa.string())
        ).fill_null(n_common)
        return self.histograms(
            self.words.owners, bins.to_numpy()[self.words.codes], n_common + 1
        )


def _is_repeated(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    vocab_size = len(words.utf32_vocabulary)
    # Dictionary-encode the bigram prefixes so the trigram keys fit in 64 bits without collisions.
    prefixes = pa.array(
        (words.owners[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    keys = (
        prefixes.dictionary_encode().indices.to_numpy().astype(np.int64) * vocab_size
        + words.codes[starts + 2]
    )
    trigram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _count_language_stats(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Emit partial counts by language: occurrences of each word, and texts by character class and per-mille share."""
    stats = _TextStats(chunk)
    langs = chunk["lang"].dictionary_encode()
    lang_codes = langs.indices.to_numpy().astype(np.int64)
    valid_rows = np.flatnonzero(~stats.base_failed)
    counts = stats.class_counts[valid_rows]
    n_classes = len(CHARACTER_CLASSES)
    per_mille = np.rint(1000 * counts / counts.sum(axis=1, keepdims=True)).astype(
        np.int64
    )

    terms = pc.if_else(
        pc.greater(pc.utf8_length(stats.terms), MAX_COMMON_WORD_LENGTH), "", stats.terms
    )
    terms = terms.dictionary_encode()
    words = stats.words
    keys = lang_codes[words.owners] << 32 | terms.indices.to_numpy()[words.codes]
    keys, occurrences = np.unique(
        keys[~stats.base_failed[words.owners]], return_counts=True
    )
    classes = pa.array(np.tile(np.arange(n_classes, dtype=np.int32), len(valid_rows)))
    shares = pa.array(per_mille.ravel()).cast(pa.string())
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(
                np.append(np.repeat(lang_codes[valid_rows], n_classes), keys >> 32)
            ),
            "class": pa.concat_arrays([classes, pa.nulls(len(keys), pa.int32())]),
            "item": pa.concat_arrays([shares, terms.dictionary.take(keys % 2**32)]),
            "n": np.append(np.ones(per_mille.size, np.int64), occurrences),
        }
    )


def _evaluate_chunk(
    chunk: pa.RecordBatch,
    references: Broadcast[list[LanguageProfile]],
    limits: QualityThresholds,
) -> pa.RecordBatch:
    stats = _TextStats(chunk)
    langs = np.array(chunk["lang"].to_pylist(), object)
    lengths = np.stack([stats.class_counts.sum(axis=1), stats.n_words])
    known_langs = {profile.lang for profile in references.value}
    is_unknown = np.array([lang not in known_langs for lang in langs])

    nearest_lang = np.full(len(langs), None, object)
    divergences = np.full(lengths.shape, np.inf)
    sampling_noise = np.zeros(lengths.shape)
    for profile in references.value:
        is_applicable = (is_unknown | (langs == profile.lang)) & (stats.n_words > 0)
        if not is_applicable.any():
            continue
        profile_divergences = np.stack(
            [
                jensen_shannon(stats.class_counts, profile.class_shares),
                jensen_shannon(stats.word_counts(profile), profile.word_shares),
            ]
        )
        is_closer = is_applicable & (
            profile_divergences.sum(axis=0) < divergences.sum(axis=0)
        )
        nearest_lang[is_closer], divergences[:, is_closer] = (
            profile.lang,
            profile_divergences[:, is_closer],
        )
        # A sample of size n drawn from the profile itself has an expected divergence of (bins - 1) / (8 n ln 2).
        degrees_of_freedom = np.array(
            [[len(profile.class_shares) - 1], [len(profile.common_words)]]
        )
        sampling_noise[:, is_closer] = degrees_of_freedom / (
            8 * math.log(2) * lengths[:, is_closer]
        )

    has_profile = np.isfinite(divergences)
    should_check = has_profile & (lengths >= [[limits.min_chars], [limits.min_words]])
    exceeds_limit = should_check & (
        divergences - sampling_noise
        > np.square([[limits.char_distance], [limits.word_distance]])
    )
    failures = [stats.n_words < MIN_WORDS, stats.base_failed, *exceeds_limit]
    reason = np.select(failures, ["short", "repetitive", "characters", "words"], "")
    word_lengths = stats.words.ends - stats.words.starts
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": stats.n_words,
            "word_chars": np.diff(
                arrays.lengths_to_offsets(word_lengths)[stats.words.bounds]
            ),
            "n_symbols": stats.class_counts[:, CHARACTER_CLASSES.index("symbol")],
            "n_dup_lines": pa.array(
                map(_count_duplicate_lines, stats.texts), pa.int64()
            ),
            "n_repeat_words": stats.n_repeat_words,
            "base_failed": stats.base_failed,
            "kept": reason == "",
            "reference_lang": pa.array(nearest_lang, pa.string()),
            "char_distance": pa.array(np.sqrt(divergences[0]), mask=~has_profile[0]),
            "word_distance": pa.array(np.sqrt(divergences[1]), mask=~has_profile[1]),
            "reason": pa.array(reason.tolist(), pa.string(), mask=reason == ""),
        }
    )
