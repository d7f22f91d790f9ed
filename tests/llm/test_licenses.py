import re
import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import licenses
from riskweave.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
MIT_NOTICE = "Released under the MIT License"


def run_license_scan(spark, texts, **options):
    rows = licenses.scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def insert_passage(passage, before="THE SOFTWARE IS PROVIDED", text=MIT):
    # The modified licenses are synthetic test data.
    return text.replace(before, f"{passage} {before}").strip(".\n")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=9, unique=True))
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequence = [
        value
        for _, value in licenses.longest_increasing_subsequence(list(enumerate(values)))
    ]
    all_increasing = [
        list(c)
        for n in range(len(values) + 1)
        for c in combinations(values, n)
        if list(c) == sorted(c)
    ]
    assert subsequence in all_increasing and len(subsequence) == len(all_increasing[-1])


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(a, b):
    aligned = licenses.patience_align(a, b)
    assert all(a[i] == b[j] for i, j in aligned) and all(
        i < k and j < m for (i, j), (k, m) in pairwise(aligned)
    )
    assert bool(aligned) == bool(set(a) & set(b))
    assert len(licenses.patience_align(a, f"xyz{a}zyx")) == len(a)


def test_repeated_words_are_aligned_between_anchors():
    template = "the cat and the dog and the bird".split()
    text = "the big cat x and the dog x the x bird".split()
    assert [
        template[i] for i, _ in licenses.patience_align(template, text)
    ] == "the cat and the dog the bird".split()


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 80)}\n{re.sub('[{}]', '', template.text)}\n{generate_text(2, 80)}"
        for template in TEMPLATES
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, texts)):
        assert (row.licenses, row.category) == ([template.license], template.category)
        assert [match.coverage for match in row.matches] == [1.0]


def test_detects_edited_repeated_and_embedded_notices(spark):
    edited = MIT.replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "ÉXAMPLE WIDGETS AND FRIENDS"
    ).replace('"', "“")
    texts = [
        textwrap.indent(textwrap.fill(edited, 50), " * "),
        f"東京 \U0001f600 {LONG_TEXT} the License. {MIT_NOTICE}. {LONG_TEXT} the",
        f"{MIT_NOTICE}. " * 5,
        MIT * 2,
        "Released under the terms of the MIT licence. All rights reserved.",
    ]
    rewrapped, embedded, repeated, duplicated, mixed = run_license_scan(spark, texts)
    assert rewrapped.licenses == ["MIT"] and 0.95 < rewrapped.matches[0].coverage < 1
    assert [texts[1][match.start : match.end] for match in embedded.matches] == [
        MIT_NOTICE
    ]
    assert [texts[2][match.start : match.end] for match in repeated.matches] == [
        MIT_NOTICE
    ] * 5
    assert [match.coverage for match in duplicated.matches] == [1.0, 1.0]
    assert (mixed.licenses, mixed.category) == (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    )


def test_license_match_spans_insertions_of_any_length(spark):
    conditions = (
        "No copies of the Software may be sold without the above copyright notice. "
    )
    bodies = [
        insert_passage(passage)
        for passage in (
            generate_text(1, 60),
            generate_text(1, 84),
            LONG_TEXT,
            conditions * 40,
        )
    ]
    bodies.append(insert_passage(generate_text(2, 500), "OUT OF OR IN", bodies[1]))
    texts = [f"{generate_text(3, 50)} {body} {generate_text(4, 50)}" for body in bodies]
    for body, text, row in zip(bodies, texts, run_license_scan(spark, texts)):
        start = text.index(body)
        assert row.matches == [("MIT", "permissive", 1.0, start, start + len(body))]


def test_license_with_insertion_does_not_mask_other_matches(spark):
    split_license = insert_passage(generate_text(1, 200))
    texts = [
        insert_passage(
            f"{generate_text(1, 90)} All rights reserved. {generate_text(2, 90)}"
        ),
        f"{split_license} {MIT} {split_license} {split_license}",
    ]
    nested, consecutive = run_license_scan(spark, texts)
    assert (nested.licenses, nested.category) == (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    )
    assert [match.coverage for match in consecutive.matches] == [1.0] * 4
    assert all(
        match.end < next_match.start
        for match, next_match in pairwise(consecutive.matches)
    )


def test_scattered_words_and_reordered_sections_do_not_match(spark):
    # Synthetic texts that contain a license's words but do not state the license.
    grant, disclaimer = MIT.split("THE SOFTWARE IS PROVIDED")
    parts = [
        MIT.split(),
        ["released under the", "the MIT License"],
        [disclaimer, grant],
    ]
    assert [
        row.licenses
        for row in run_license_scan(
            spark, map(f" {generate_text(1, 100)} ".join, parts)
        )
    ] == [[]] * 3


def test_fragments_and_shuffled_words_do_not_match(spark):
    texts = [
        MIT[:300],
        " ".join(sorted(MIT.split())),
        "MIT released the License under duress",
        "reserved all rights",
    ]
    assert [row.licenses for row in run_license_scan(spark, texts)] == [[]] * 4


def test_templates_and_min_coverage_are_configurable(spark):
    custom_templates = [
        Template(
            "House", "proprietary", "for use inside {our house} only and nowhere else"
        )
    ]
    assert (
        run_license_scan(spark, ["For use in our house."], templates=custom_templates)[
            0
        ].licenses
        == []
    )
    assert run_license_scan(
        spark, ["For use in our house."], templates=custom_templates, min_coverage=0.4
    )[0].licenses == ["House"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rows_without_license_have_no_matches(spark, rows):
    actual = licenses.scan_licenses(create_documents_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows((doc_id, [], None, []) for doc_id, _ in rows)
