"""The corpus is synthetic test data, and its toxic words are invented."""

import pytest

import corpus_pipeline
from logrove.sources.workspace import materialize
from tests.llm.support import (
    assert_clashing_columns_survive,
    replace_words,
    ids,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our newsletter today"
QUESTION = generate_text(900, 25)


@pytest.fixture(scope="module")
def folder_with_cases(spark, tmp_path_factory):
    texts = {i: generate_text(i, 120) for i in range(60)}
    texts |= {
        100 + i: f"{generate_text(100 + i, 60)} you grobl, you snarf" for i in range(20)
    }
    texts |= {
        200: f"{generate_text(200, 50)}\n{FOOTER}",
        201: FOOTER,
        202: f"{FOOTER}\n{generate_text(202, 50)}",
    }
    texts |= {
        300: texts[1],
        301: replace_words(texts[2], 0, 1),
        400: f"{generate_text(400, 80)} {QUESTION}",
    }
    texts |= {500: None, 501: "", 502: generate_text(502, 30_000), None: "no id"}
    rows = [
        (doc_id, text, None, (None, "a", "b")[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(40), *range(100, 115)]]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    with_clashing_columns(
        table(spark, [*rows, rows[5]], DOCUMENT_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_removes_only_expected_documents(spark, folder_with_cases):
    docs_df = spark.read.parquet(f"{folder_with_cases}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder_with_cases), name)
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name], docs_df = (
            sorted(set(ids(docs_df)) - set(ids(filtered_df))),
            filtered_df,
        )
    assert removed_ids == {
        "toxicity": list(range(100, 120)),
        "line_dedup": [201],
        "jaccard_join": [300, 301],
        "decontamination": [400],
    }
    rows = records(docs_df)
    assert [row["doc_id"] for row in rows if FOOTER in (row["text"] or "")] == [202]
    assert all(row["n_chars"] == len(row["text"] or "") for row in rows)

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder_with_cases)
    word_counts = {row["doc_id"]: len((row["text"] or "").split()) for row in rows}
    assert sum(len(row["text"].split()) for row in records(mixed_df)) == pytest.approx(
        sum(word_counts.values()), rel=0.01
    )
    assert_clashing_columns_survive(mixed_df)


def test_every_stage_handles_empty_input(spark, folder_with_cases):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, table(spark, [], DOCUMENT_SCHEMA), folder_with_cases
        ).isEmpty()


def test_pipeline_output_excludes_documents_labelled_toxic(spark, small_data_dir):
    mixed_df = corpus_pipeline.run(spark, small_data_dir)
    toxic_df = spark.read.parquet(f"{small_data_dir}/labels.parquet").filter(
        "toxic = 1"
    )
    assert mixed_df.columns[-2:] == ["shard", "epoch"] and mixed_df.count() > 100
    assert not set(ids(mixed_df)) & set(ids(toxic_df))
