"""Full-text toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM is trained on labelled sentences as bags of words: every word in a non-toxic sentence is
non-toxic, and a toxic sentence contains at least one toxic word. For document-level labels, the
sentences that explain the label are selected first, so the rest are not learned as toxic. Every toxic
training text with at least one word contributes examples, weighted by how well the labels support them.

The kernel tolerates inserted, repeated and deleted letters. Normalisation strips punctuation within
words (``i.d.i.o.t``), decodes leetspeak and merges spaced-out letters (``i d i o t``). The score is a
logistic function of a text's highest word margins and its length, so a single insult affects the
score in a text of any length.

Text that is null, empty or has no words is scored as having no toxic words. Each row is scored
independently from its own text, and empty input produces empty output.
"""

from __future__ import annotations

import math
import random
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    struct,
    xxhash64,
    zeroifnull,
)

from riskweave import workspace
from riskweave.llm import arrays, frames, tasks
from riskweave.llm.string_kernel import KernelMachine
from riskweave.llm.words import Characters, WordCache, Words, to_python_strings
from riskweave.operators.joins import broadcast_if_small

# Maps leetspeak characters in obfuscated words to the letters they represent.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
MIN_SPACED_LETTERS = 4
SENTENCE_END = r"[.!?]+\s|\n"
SENTENCES_PER_TEXT = 5
# A term much weaker than its text's top term is treated as incidental, e.g. a rare word in duplicated toxic texts.
MIN_SHARE_OF_BEST = 0.35
# Prefix lengths used as stems, so inflected forms of a toxic word share counts.
STEM_LENGTHS = (4, 5, 6, 7)
# Number of highest-weighted toxic words to augment with misspellings. All toxic words are still used for training.
MAX_MISSPELT_WORDS = 2000
MAX_NON_TOXIC_WORDS = 20_000
MAX_TRAINING_WORD_LENGTH = 100
N_TOP_MARGINS = 3

_NON_LETTERS = re.compile(r"[\W\d_]+")
_OUTER_PUNCTUATION = re.compile(r"^\W+|(?<=\w)\W+$")


@dataclass(frozen=True)
class ToxicityModel:
    machine: KernelMachine
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic."""
        return docs.select("doc_id", self._score(docs).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score below ``threshold``, without a shuffle."""
        return docs.where(self._score(docs) < threshold)

    def _score(self, docs: DataFrame) -> Column:
        step_id = uuid.uuid4().hex

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tasks.begin_task(step_id)
            scorer = _make_cached_scorer(self.machine)
            for texts in batches:
                yield pa.array(
                    _sigmoid(_compute_features(texts, scorer) @ self.calibration)
                )

        tasks.prepare_workers(docs.sparkSession)
        return arrow_udf(score_batches, "double")(frames.text_or_empty())


def sample_labelled(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int = 20_000
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ``doc_id`` hash, returning ``text`` and ``toxic``.

    Null labels are ignored. A document with multiple labels is toxic if any label is positive.
    """
    doc_labels_df = (
        labels_df.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col) == 1).alias("toxic"))
    )
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)
    return (
        frames.select_texts(docs)
        .join(broadcast(sampled_df), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    n_landmarks: int = 512,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train a model on ``text`` (sentences or full documents) and the boolean label ``toxic``.

    Up to ``max_rows`` distinct texts are sampled by hash. With fewer than two classes, the model
    predicts roughly the training set's toxic rate for every text, or 0.1 if the training set is empty.
    """
    spark = labelled_df.sparkSession
    with workspace.scratch_scope(spark):
        texts_df = workspace.materialize(
            labelled_df.where(col("toxic").isNotNull())
            .select(frames.text_or_empty().alias("text"), col("toxic").cast("boolean"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"), xxhash64("text").alias("key"))
            .repartition(spark.sparkContext.defaultParallelism)
        )
        (max_key,) = (
            texts_df.select("key")
            .orderBy("key")
            .limit(max_rows)
            .agg(F.max("key"))
            .first()
        )
        texts_df = texts_df.where(col("key") <= lit(max_key))
        partial_counts_df = tasks.map_chunks(
            texts_df, _count_terms, "cue string, n_toxic long, n_texts long"
        )
        term_counts_df = workspace.materialize(
            partial_counts_df.groupBy("cue").sum().toDF(*partial_counts_df.columns)
        )
        non_toxic_words_df = term_counts_df.where(
            "endswith(cue, '>') AND n_texts > n_toxic"
        ).selectExpr("left(cue, length(cue) - 1) AS word", "n_texts - n_toxic AS count")
        machine = _fit_kernel_machine(
            _select_toxic_sentences(texts_df, term_counts_df),
            non_toxic_words_df,
            n_landmarks,
            cost,
        )

        featurise = partial(_featurise_batches, machine=machine)
        rows = tasks.map_batches(
            texts_df, featurise, "key long, toxic boolean, evidence array<double>"
        ).collect()
    rows.sort()
    features = np.array([row.evidence for row in rows]).reshape(-1, N_TOP_MARGINS + 2)
    return ToxicityModel(
        machine, _fit_logistic(features, np.array([row.toxic for row in rows], float))
    )


def plain_spelling(word: str) -> str:
    """Normalise ``word`` to lowercase letters, reversing obfuscation such as leetspeak."""
    word = word.lower().rstrip(".,")
    if not word.isascii():
        word = unicodedata.normalize("NFKC", word).lower()
    if word.isalpha():
        return word
    stripped = _OUTER_PUNCTUATION.sub("", word)
    # Avoid decoding plain numbers as leetspeak.
    has_letters = sum(map(str.isalpha, stripped)) >= 2
    return _NON_LETTERS.sub(
        "", stripped.translate(LEETSPEAK_TABLE) if has_letters else stripped
    )


def _normalise_training_word(word: str) -> str:
    return plain_spelling(word) if len(word) <= MAX_TRAINING_WORD_LENGTH else ""


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words with an end-of-word marker, followed by their stems for each of ``STEM_LENGTHS``."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return pa.concat_arrays([pc.binary_join_element_wise(words, ">", ""), *stems])


def _count_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each term's document frequency, overall and among toxic texts."""
    words = Characters.of(to_python_strings(chunk["text"])).words()
    normalised_words = pa.array(
        map(_normalise_training_word, words.vocabulary), pa.string()
    )
    terms = _extract_terms(normalised_words).dictionary_encode()
    is_non_empty = pc.binary_length(normalised_words).to_numpy()[words.codes] > 0
    term_ids_by_word = (
        terms.indices.to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, len(normalised_words))
        .astype(np.int64)
    )
    pair_keys = np.sort(
        term_ids_by_word[:, words.codes[is_non_empty]] * len(chunk)
        + words.owners[is_non_empty],
        axis=None,
    )
    term_ids, text_indices = np.divmod(
        pair_keys[arrays.find_run_starts(pair_keys)], len(chunk)
    )
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
    n_terms = len(terms.dictionary)
    counts = {
        "n_toxic": np.bincount(term_ids[is_toxic[text_indices]], None, n_terms),
        "n_texts": np.bincount(term_ids, None, n_terms),
    }
    return pa.record_batch({"cue": terms.dictionary, **counts}).filter(
        counts["n_texts"] > 0
    )


def _extract_sentence_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    rows = [
        (key, sentence_index, word)
        for key, text in zip(chunk["key"].to_pylist(), to_python_strings(chunk["text"]))
        for sentence_index, sentence in enumerate(re.split(SENTENCE_END, text))
        for word in set(map(_normalise_training_word, sentence.split()))
    ]
    words = pa.array(
        rows,
        pa.struct({"key": pa.int64(), "sentence": pa.int64(), "word": pa.string()}),
    )
    repeated = pa.RecordBatch.from_struct_array(
        pa.concat_arrays([words] * (len(STEM_LENGTHS) + 1))
    )
    return repeated.append_column("cue", _extract_terms(words.field("word")))


def _select_toxic_sentences(
    texts_df: DataFrame, term_counts_df: DataFrame
) -> DataFrame:
    """Select the sentences that best explain each toxic label, with their most toxic ``word`` and its ``weight``.

    A word's score is the maximum strength of its terms (``cue``): the word itself and its stems.
    Term strength is ln(1 + r), where r is the likelihood ratio of texts with that term being mostly toxic
    versus toxic at the base rate. A weak term lowers the weight but never excludes a text.
    """
    n_toxic, n_texts = texts_df.agg(count_if("toxic"), count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_texts + 1)
    observed_rate = col("n_toxic") / col("n_texts")
    min_toxic_rate = lit((1 + base_rate) / 2)
    toxic_rate = greatest(observed_rate, min_toxic_rate)
    n_non_toxic = col("n_texts") - col("n_toxic")
    log_ratio = col("n_toxic") * ln(toxic_rate / base_rate) + zeroifnull(
        n_non_toxic * ln((1 - toxic_rate) / (1 - base_rate))
    )
    # Numerically stable softplus that neither overflows nor underflows to zero.
    strength = greatest(log_ratio, lit(1e-9)) + log1p(exp(-F.abs(log_ratio)))
    candidates_df = term_counts_df.where("n_toxic > 0").withColumn("strength", strength)
    # Correct for multiple comparisons: among n terms, a strength of about ln(n) occurs by chance.
    (full_weight_strength,) = candidates_df.select(
        least(
            ln(count_if(observed_rate >= min_toxic_rate)) + 2, 0.7 * F.max("strength")
        )
    ).first()
    return (
        tasks.map_chunks(
            texts_df.where("toxic"),
            _extract_sentence_terms,
            "key long, sentence long, word string, cue string",
        )
        .join(broadcast_if_small(candidates_df.select("cue", "strength")), "cue")
        .groupBy("key", "sentence")
        .agg(F.max(struct("strength", "word")).alias("best"))
        .selectExpr(
            "key",
            "sentence",
            "best.word",
            "best.strength",
            "dense_rank() OVER (PARTITION BY key ORDER BY best DESC) AS place",
            "best.strength / max(best.strength) OVER (PARTITION BY key) AS share_of_best",
        )
        .where(
            (col("place") <= SENTENCES_PER_TEXT)
            & (col("share_of_best") >= MIN_SHARE_OF_BEST)
        )
        # An example's cost scales with sqrt(weight), so squaring makes the cost linear in strength.
        .withColumn(
            "weight", least(col("strength") / lit(full_weight_strength), lit(1.0)) ** 2
        )
    )


def _fit_kernel_machine(
    toxic_sentences_df: DataFrame,
    non_toxic_words_df: DataFrame,
    n_landmarks: int,
    cost: float,
) -> KernelMachine:
    """Fit with the most frequent non-toxic words as negatives, then refit after hard negative mining."""

    def collect_top_words(
        words_df: DataFrame, order_col: str, limit: int
    ) -> dict[str, int]:
        return dict(
            words_df.orderBy(desc(order_col), "word")
            .limit(limit)
            .select("word", "count")
            .collect()
        )

    def fit(negatives: dict[str, int], hard_negatives: Sequence[str]) -> KernelMachine:
        landmarks = list(
            dict.fromkeys([*list(toxic_weights)[: n_landmarks // 2], *hard_negatives])
        )[:n_landmarks]
        examples = [
            *(Counter(toxic_weights) + _generate_misspellings(toxic_weights)).items(),
            *negatives.items(),
        ]
        labels = np.repeat(
            [1.0, -1.0], [len(examples) - len(negatives), len(negatives)]
        )
        costs = cost * np.sqrt([weight for _, weight in examples])
        return KernelMachine.fit(
            [word for word, _ in examples], labels, costs, landmarks
        )

    word_weights_df = toxic_sentences_df.groupBy("word").agg(
        (count_distinct("key") * F.max("weight")).alias("weight")
    )
    toxic_weights = dict(
        sorted(word_weights_df.collect(), key=lambda row: (-row.weight, row.word))
    )
    frequent_negatives = collect_top_words(
        non_toxic_words_df, "count", MAX_NON_TOXIC_WORDS // 2
    )
    add_margins = partial(_with_margins, machine=fit(frequent_negatives, []))
    scored_df = tasks.map_batches(
        non_toxic_words_df, add_margins, "word string, count long, margin float"
    )
    hard_negatives = collect_top_words(scored_df, "margin", MAX_NON_TOXIC_WORDS // 2)
    return fit(frequent_negatives | hard_negatives, list(hard_negatives))


def _generate_misspellings(toxic_weights: dict[str, float]) -> Counter[str]:
    """Generate synthetic examples with one inserted letter, so similar obfuscations are classified as toxic."""
    variants: Counter[str] = Counter()
    for word, weight in list(toxic_weights.items())[:MAX_MISSPELT_WORDS]:
        rng = random.Random(word)
        for position in rng.sample(range(1, len(word)), min(4, len(word) - 1)):
            variants[word[:position] + rng.choice("jkqxz") + word[position:]] += (
                weight / 100
            )
    return variants


def _with_margins(batches: tasks.Batches, machine: KernelMachine) -> tasks.Batches:
    for batch in batches:
        yield batch.append_column(
            "margin", pa.array(machine.margins(to_python_strings(batch["word"])))
        )


def _make_cached_scorer(
    machine: KernelMachine,
) -> Callable[[Sequence[str]], list[float]]:
    """Return a function that computes margins for raw words, caching results by normalised spelling."""
    cache = tasks.get_step_state(
        lambda: WordCache(lambda words: machine.margins(words).tolist())
    )
    return lambda words: cache(list(map(plain_spelling, words)))


def _featurise_batches(batches: tasks.Batches, machine: KernelMachine) -> tasks.Batches:
    scorer = _make_cached_scorer(machine)
    for batch in batches:
        features = pa.array(
            list(_compute_features(batch["text"], scorer)), pa.list_(pa.float64())
        )
        yield batch.select(["key", "toxic"]).append_column("evidence", features)


def _compute_features(
    texts: pa.Array, scorer: Callable[[Sequence[str]], list[float]]
) -> np.ndarray:
    """Return one feature vector per text: top word margins scaled to [0, 1], log length and an intercept term."""
    features = np.zeros((len(texts), N_TOP_MARGINS + 2))
    for chunk in tasks.split_into_chunks(texts):
        words = Characters.of(to_python_strings(texts[chunk])).words()
        merged_words, merged_text_indices = _merge_spaced_letters(words)
        margins = np.append(
            np.array(scorer(words.vocabulary))[words.codes], scorer(merged_words)
        )
        candidates = np.flatnonzero(margins > -1)
        text_indices = np.append(words.owners, merged_text_indices)[candidates]
        order = np.lexsort((-margins[candidates], text_indices))
        text_indices = text_indices[order]
        scaled_margins = np.minimum(margins[candidates[order]] + 1, 2) / 2
        ranks = np.arange(len(text_indices)) - text_indices.searchsorted(text_indices)
        is_top = ranks < N_TOP_MARGINS
        features[chunk][text_indices[is_top], ranks[is_top]] = scaled_margins[is_top]
        features[chunk, -2] = np.log1p(np.diff(words.bounds) / 1000)
    features[:, -1] = 1
    return features


def _merge_spaced_letters(words: Words) -> tuple[list[str], np.ndarray]:
    """Merge runs of single-character words, returning the merged words and their source text indices."""
    single_char_indices = np.flatnonzero(words.ends - words.starts == 1)
    starts = arrays.find_run_starts(
        single_char_indices
        - np.arange(len(single_char_indices))
        + words.owners[single_char_indices]
    )
    ends = np.append(starts[1:], len(single_char_indices))[: len(starts)]
    is_long_run = ends - starts >= MIN_SPACED_LETTERS
    runs = (
        words.codes[single_char_indices[start:end]]
        for start, end in zip(starts[is_long_run], ends[is_long_run])
    )
    return [
        "".join(words.vocabulary[code] for code in run) for run in runs
    ], words.owners[single_char_indices[starts[is_long_run]]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a weak Gaussian prior centred on a 10% toxic rate."""
    prior = np.append(np.zeros(features.shape[1] - 1), math.log(1 / 9))
    precision = np.diag([0.02, *[0.5] * (features.shape[1] - 2), 0.02])
    weights = np.zeros(len(prior))
    for _ in range(50):
        p = _sigmoid(features @ weights)
        gradient = features.T @ (p - labels) + precision @ (weights - prior)
        weights -= np.linalg.solve(
            (features.T * (p * (1 - p))) @ features + precision, gradient
        )
    return weights
