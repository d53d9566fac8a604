import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logrove.llm import plans
from logrove.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from logrove.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import records

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14).map(
    lambda items: np.array(items, np.uint64)
)

# Synthetic license text of realistic length.
LICENSE_TEXT = generate_text(1, 400)


def scan(spark, texts, *args):
    matches_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), *args), "matches"
    )
    return [
        [
            (match["license"], match["coverage"], text[match["start"] : match["end"]])
            for match in matches_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def reference_alignment_score(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal_score = scores[row, column] + (2 if template_word == word else -1)
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                scores[row, column + 1] - 1,
                scores[row + 1, column] - 1,
            )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_finds_optimal_local_alignment(template, words):
    alignment = align(template, words, 0, 15)
    assert alignment.score == reference_alignment_score(template, words)
    assert (
        not alignment.score
        or reference_alignment_score(template, words[alignment.first : alignment.end])
        == alignment.score
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
def test_winnowing_selects_min_hash_of_every_window(hashes):
    selected_positions = set(winnow(np.array(hashes), 4))
    for start in range(len(hashes) - 3):
        assert min(
            hashes[i] for i in selected_positions & {*range(start, start + 4)}
        ) == min(hashes[start : start + 4])


def test_each_notice_matches_only_its_own_license(spark):
    matches = scan(
        spark,
        [
            f"Größe 😀 {generate_text(1, 9)}.\n{template.text.upper()}. {generate_text(2, 9)}"
            for template in LICENSE_TEMPLATES
        ],
    )
    assert matches == [
        [(template.license, 1.0, template.text.upper())]
        for template in LICENSE_TEMPLATES
    ]


def test_reports_coverage_and_span_of_reworded_license(spark):
    words = LICENSE_TEXT.split()
    reworded = " ".join(
        [
            *words[:50],
            "two",
            "more",
            *words[50:200],
            *words[220:300],
            "changed",
            *words[301:],
        ]
    )
    texts = [
        f"{generate_text(2, 50_000)} {reworded} {generate_text(3, 30)}",
        " ".join(words[:200]),
        replace_words(LICENSE_TEXT, 1, 200),
    ]
    assert scan(spark, texts, [LicenseTemplate("Terms", LICENSE_TEXT)]) == [
        [("Terms", 379 / 400, reworded)],
        [],
        [],
    ]
    assert scan(spark, texts[1:2], [LicenseTemplate("Terms", LICENSE_TEXT)], 0.5) == [
        [("Terms", 0.5, texts[1])]
    ]


def test_reports_every_occurrence_in_order(spark):
    text = "All rights reserved. All rights reserved. Released under the MIT License"
    assert [span for _, _, span in scan(spark, [text])[0]] == text.split(". ")


def test_unknown_license_or_version_does_not_match(spark):
    texts = [
        "Released under the Acme License",
        "Licensed under the Apache License, Version 1.0",
        "all rights",
    ]
    assert scan(spark, texts) == [[], [], []]


def test_breaks_ties_by_license_name(spark):
    assert scan(
        spark,
        [LICENSE_TEXT],
        [LicenseTemplate("B", LICENSE_TEXT), LicenseTemplate("A", LICENSE_TEXT)],
    ) == [[("A", 1.0, LICENSE_TEXT)]]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    assert scan(spark, [None, "", "...", "..."]) == [[]] * 4
    assert scan(spark, []) == [] and scan(spark, ["All rights reserved"], []) == [[]]
    assert_clashing_columns_survive(
        scan_licenses(with_clashing_columns(make_documents_df(spark, ["text"])))
    )


def test_rejects_template_too_short_to_index():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("Short", "two words")])


def test_plan_full_coverage_matches_equal_substring_search(spark, data_dir):
    texts = collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
    expected = {
        (doc_id, template.license)
        for doc_id, text in texts.items()
        for template in LICENSE_TEMPLATES
        if template.text in text
    }
    rows = records(plans.license_scan(spark, data_dir))
    assert {row["doc_id"] for row in rows} == set(texts)
    assert (
        expected
        and {(row["doc_id"], row["license"]) for row in rows if row["coverage"] == 1}
        == expected
    )
