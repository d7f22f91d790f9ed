"""Replace personal data and secrets with realistic surrogates, using only DataFrame functions.

Names, e-mail and IP addresses, phone, card, account and national id numbers, and credentials are
detected by the patterns in ``pii_patterns``. Each is replaced with a keyed surrogate of the same type:

- **Coreference.** An entity maps to one surrogate across the corpus, regardless of formatting. When a
  text names a person, standalone mentions of their given name or surname in that text are also replaced.
- **Uniqueness.** Candidates are checked against each other and against the real values in the corpus.
  Collisions are resampled, so two entities never share a surrogate.

Only documents with a mention are materialized and shuffled. Entity frequencies may be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from riskweave import workspace
from riskweave.llm import frames, surrogates
from riskweave.llm.frames import ROW_COLUMN
from riskweave.llm.pii_patterns import (
    FEMALE_TITLE,
    IDENTIFIER,
    IDENTIFIER_PREFILTER,
    PII_PATTERNS,
    NAME_WORD,
    OTHER_TITLE,
    PERSON,
    WORD_START,
)
from riskweave.llm.surrogates import GIVEN_NAME, SURNAME
from riskweave.operators.joins import union_all

MAX_DRAWS = 12
# From this attempt on, a surrogate may equal another entity's real value, since real values can exhaust a format.
ATTEMPTS_AVOIDING_REAL_VALUES = 64
ENTITY_KEYS = ["kind", "entity"]


@dataclass(frozen=True)
class PseudonymisationResult:
    """Pseudonymised documents and their replacement report, each with one row per input row.

    ``docs`` has the input columns. ``report`` has ``doc_id``, the rewritten ``text``, and ``spans``: the
    ``start``, ``end`` and ``kind`` of every surrogate in that text.
    """

    docs: DataFrame
    report: DataFrame


def pseudonymise(
    docs: DataFrame, key: str, length_column: str | None = None
) -> PseudonymisationResult:
    """Replace every PII mention in each full text. Surrogates are deterministic for a given ``key`` and corpus.

    Texts without a mention, including null and empty texts, are unchanged. Rows with a null or duplicate
    id are all processed and returned, and empty input gives empty output. If ``docs`` contains
    ``length_column``, it is updated to the new character count for rewritten rows.
    """
    spark = docs.sparkSession
    has_mention = has_personal_data(frames.text_or_empty())
    output_path = workspace.new_scratch_path(spark)
    # Tables that map real values to surrogates are deleted when the scope exits.
    with workspace.scratch_scope(spark):
        row_id = monotonically_increasing_id().alias("number")
        indexed_docs = docs.where(has_mention).select(frames.row_struct(docs), row_id)
        persons = regexp_extract_all(f"{ROW_COLUMN}.text", lit(PERSON), 0)
        pii_docs = workspace.materialize(indexed_docs.withColumn("persons", persons))
        mentions = workspace.materialize(_extract_mentions(pii_docs))
        entities = workspace.materialize(
            mentions.where("kind IS NOT NULL")
            .groupBy("label", *ENTITY_KEYS)
            .agg(count("*").alias("n_rows"), F.min("gender").alias("gender"))
        )
        surrogate_lookup = _assign_surrogates(entities, key).select(
            "label", "n_rows", "surrogate"
        )
        replacements = frames.skew_join(
            mentions.where("kind IS NOT NULL"), surrogate_lookup, "label"
        )
        row = col(ROW_COLUMN).withField("text", col("text"))
        if length_column in docs.columns:
            row = row.withField(
                length_column, length("text").cast(docs.schema[length_column].dataType)
            )
        with_new_text = pii_docs.join(_rebuild_texts(pii_docs, replacements), "number")
        rewritten = workspace.materialize(
            with_new_text.select(row.alias(ROW_COLUMN), "spans"), output_path
        )

    unchanged = docs.where(~has_mention).select(
        frames.row_struct(docs), array().alias("spans")
    )
    all_docs = unchanged.unionByName(rewritten)
    return PseudonymisationResult(
        all_docs.select(f"{ROW_COLUMN}.*"),
        all_docs.select(f"{ROW_COLUMN}.doc_id", f"{ROW_COLUMN}.text", "spans"),
    )


def has_personal_data(text: Column) -> Column:
    """Return whether ``pseudonymise`` would change the text.

    The full identifier patterns only run on texts that pass a prefilter.
    """
    return (
        text.rlike(IDENTIFIER_PREFILTER) & text.rlike(f"{WORD_START}{IDENTIFIER}")
    ) | text.rlike(PERSON)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(f"{WORD_START}(?:{pattern})"), 0)


def _split_on_pattern(text: Column, pattern: str) -> Column:
    return split(text, f"{WORD_START}(?:{pattern})")


def _segment_text(func: Callable[[Column, str], Column]) -> Column:
    """Use ``func`` to split on or extract identifiers, plus capitalised words if the text names a person."""
    text = col(f"{ROW_COLUMN}.text")
    return when(size("persons") > 0, func(text, f"{IDENTIFIER}|{NAME_WORD}")).otherwise(
        func(text, IDENTIFIER)
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per match, keyed by document ``number`` and match index ``place``.

    Capitalised words that are not names have a null ``kind``.
    """
    name_without_title = regexp_replace(
        "person", f"^(?:{FEMALE_TITLE}|{OTHER_TITLE}) ", ""
    )
    name_words = (
        pii_docs.select("number", explode(array_distinct("persons")).alias("person"))
        .withColumn("words", _extract_matches(name_without_title, NAME_WORD))
        .select("*", posexplode("words").alias("position", "mention"))
        .groupBy("number", "mention")
        .agg(
            F.min(
                when(col("position") + 1 < size("words"), GIVEN_NAME).otherwise(SURNAME)
            ).alias("role"),
            F.min(when(col("person").rlike(f"^(?:{FEMALE_TITLE}) "), "female")).alias(
                "gender"
            ),
        )
    )
    mention = col("mention")

    def to_struct(kind: Column | str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    anchored = {
        name: f"^(?:{kind.lead})({kind.value})\\z"
        for name, kind in PII_PATTERNS.items()
    }
    parsed = coalesce(
        *(
            when(
                mention.rlike(regex), to_struct(name, regexp_extract(mention, regex, 1))
            )
            for name, regex in anchored.items()
        ),
        # Identifiers that can only be classified in context are still replaced, as secrets.
        when(~mention.rlike(f"^{NAME_WORD}$"), to_struct("secret", mention)),
        to_struct(col("role"), mention),
    )
    return (
        pii_docs.select(
            "number",
            posexplode(_segment_text(_extract_matches)).alias("place", "mention"),
        )
        .join(name_words, ["number", "mention"], "left")
        .select("number", "place", "mention", "gender", inline(array(parsed)))
        .withColumn("entity", surrogates.canonicalise(col("kind"), col("value")))
        .withColumn("label", concat_ws(":", *ENTITY_KEYS))
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a ``surrogate`` that collides with no other surrogate or real value of its kind.

    Each entity proposes its first available candidate, and ties go to the smallest label. Unassigned
    entities retry with four times as many candidates each round, up to 256. Given names come from short
    lists that real names exhaust, so their surrogates need only be unique and differ from the original.
    """
    originals = entities.where(col("kind") != GIVEN_NAME).selectExpr(
        "kind", "entity AS surrogate", "true AS is_real"
    )
    candidate = surrogates.generate_surrogate(
        col("kind"), col("entity"), col("gender"), col("attempt"), key
    )
    assigned = []
    unassigned = entities
    first_attempt = 0
    for round_index in range(MAX_DRAWS):
        attempts = sequence(
            lit(first_attempt), lit(first_attempt + min(4**round_index, 256) - 1)
        )
        first_attempt += min(4**round_index, 256)
        entity_attempts = unassigned.withColumn("attempt", explode(attempts))
        candidates = workspace.materialize(
            entity_attempts.withColumn("surrogate", candidate)
        )
        available = candidates.join(originals, ["kind", "surrogate"], "left").where(
            f"surrogate != entity AND (is_real IS NULL OR attempt >= {ATTEMPTS_AVOIDING_REAL_VALUES})"
        )
        if assigned:
            available = available.join(
                union_all(assigned), ["kind", "surrogate"], "left_anti"
            )
        proposals = available.groupBy("label", "kind", "n_rows").agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted = proposals.groupBy("kind", "surrogate").agg(
            F.min(struct("label", "n_rows")).alias("winner")
        )
        assigned.append(
            workspace.materialize(accepted.select("kind", "surrogate", "winner.*"))
        )
        unassigned = workspace.materialize(
            unassigned.join(assigned[-1], "label", "left_anti")
        )
        if not unassigned.count():
            return union_all(assigned)
    raise RuntimeError(
        f"{unassigned.count()} entities found no free surrogate in their format"
    )


def _rebuild_texts(pii_docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply the replacements and return each document's new ``text`` and the ``spans`` of its surrogates."""
    prefix = left(col("mention"), length("mention") - length("value"))
    formatted = surrogates.apply_original_format(
        col("kind"), col("value"), col("surrogate")
    )
    edits = replacements.select(
        "number", "place", "kind", prefix.alias("lead"), formatted.alias("shown")
    )

    # Pair each match with the preceding text. The text after the last match is paired with null.
    pairs = arrays_zip(
        _segment_text(_split_on_pattern).alias("gap"),
        _segment_text(_extract_matches).alias("match"),
    )
    segments = pii_docs.select("number", posexplode(pairs).alias("place", "part"))
    span_expr = (
        "IF(kind IS NULL, NULL, struct(end - length(shown) AS start, end, kind))"
    )
    return (
        segments.join(edits, ["number", "place"], "left")
        .selectExpr(
            "*",
            "concat(part.gap, coalesce(concat(lead, shown), part.match, '')) AS piece",
        )
        .selectExpr(
            "*",
            "sum(length(piece)) OVER (PARTITION BY number ORDER BY place ROWS UNBOUNDED PRECEDING) AS end",
        )
        .groupBy("number")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(place, piece))).piece, '') AS text"
            ),
            expr(f"sort_array(collect_list({span_expr})) AS spans"),
        )
    )
