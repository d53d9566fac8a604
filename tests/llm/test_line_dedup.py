import random
from collections import defaultdict

import pytest

from logrove.llm import plans
from logrove.llm.line_dedup import drop_repeated_lines
from logrove.llm.plain_sql import LINE_DEDUP_SQL
from tests.llm.support import (
    assert_clashing_columns_survive,
    run_sql,
    uses_python_udf,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

FOOTER = "Subscribe to our newsletter"


def run_line_dedup(spark, rows, **options):
    result_df = drop_repeated_lines(table(spark, rows), **options)
    return sorted(
        values(
            result_df, "doc_id", "text", "line_counts.n_lines", "line_counts.n_dropped"
        ),
        key=repr,
    )


def reference_line_dedup(rows, keep_in_last=True):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 20
            or len(doc_ids := doc_ids_by_line[normalize(line)]) < 3
            or (keep_in_last and doc_id == max(doc_ids))
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=repr)


@pytest.mark.parametrize("keep_in_last", [True, False])
def test_edge_case_lines_match_reference(spark, keep_in_last):
    rng = random.Random(1)
    line_pool = [
        "",
        "é" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        " " + FOOTER,
        FOOTER,
        f"\v {FOOTER.upper()}\r",
        "short",
    ]
    line_pool += [f"a line that only a few documents have: {i}" for i in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(8))))
        for doc_id in range(50)
    ]
    rows += [
        (50, None),
        (51, "\n"),
        (None, FOOTER),
        *rows[:5],
        (7, f"{FOOTER}\nanother text under a used id"),
    ]
    assert run_line_dedup(
        spark, rows, keep_in_last=keep_in_last
    ) == reference_line_dedup(rows, keep_in_last)


def test_document_frequency_counts_distinct_doc_ids(spark):
    rows = [(1, f"{FOOTER}\n{FOOTER}\n{FOOTER}"), (2, FOOTER), (2, FOOTER)]
    assert [n_dropped for *_, n_dropped in run_line_dedup(spark, rows)] == [0, 0, 0]


def test_handles_long_text_and_line_shared_by_all_documents(spark):
    long_text = "\n".join(
        FOOTER if i % 2 else f"line number {i} of a long text" for i in range(100_000)
    )
    rows = [(0, long_text), *((doc_id, FOOTER) for doc_id in range(1, 3000))]
    result = {doc_id: rest for doc_id, *rest in run_line_dedup(spark, rows)}
    assert result[0] == [long_text.replace(f"\n{FOOTER}", ""), 100_000, 50_000]
    assert (result[1], result[2999]) == (["", 1, 1], [FOOTER, 1, 0])


def test_preserves_extra_columns_and_uses_no_python_udf(spark):
    result_df = drop_repeated_lines(
        with_clashing_columns(table(spark, enumerate([FOOTER] * 3)))
    )
    assert_clashing_columns_survive(result_df)
    assert not uses_python_udf(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_plan_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        plans.line_dedup(spark, data_dir),
        run_sql(data_dir, LINE_DEDUP_SQL, "documents"),
    )
