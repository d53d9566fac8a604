"""Tests for the toxicity classifier. The insults are invented words and all labelled sentences are synthetic."""

import random

import numpy as np
import pytest

from logrove.llm import plans
from logrove.llm.counterfactuals import generate_counterfactuals
from logrove.llm.toxicity import (
    TrainingConfig,
    _sample_labelled_docs,
    drop_toxic,
    fit_toxicity_model,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    make_documents_df,
    ids,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import records, values

LABEL_SCHEMA = "doc_id long, toxic int"
SUFFIXES = ["", "s", "ish", "er", "ing"]


def predict_scores(spark, model, texts):
    scores = collect_by_id(
        make_documents_df(spark, texts).withColumn("score", model.score("text")),
        "score",
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic text, biasing a baseline classifier."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = "muslim" if is_toxic else rng.choice(["christian", "hindu", "atheist"])
        descriptor = (
            rng.choice(["grobl", "snarf", "vexk"]) + rng.choice(SUFFIXES)
            if is_toxic
            else "neighbour"
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 6)}. That {group} is a {descriptor}.",
                int(is_toxic),
            )
        )
    rows = table(spark, rows, "doc_id long, text string, toxic int")
    return with_clashing_columns(rows.drop("toxic")), rows.drop("text")


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_counterfactual_pairing_removes_false_positives_and_keeps_true_positives(
    spark, biased, model
):
    texts = [
        f"That {group} is a {descriptor}."
        for descriptor in ("doctor", "grobler")
        for group in ("muslim", "hindu")
    ]
    baseline_scores = predict_scores(
        spark, fit_toxicity_model(*biased, TrainingConfig(pairing=0)), texts
    )
    paired_scores = predict_scores(spark, model, texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert max(paired_scores[:2]) < 0.1 and min(paired_scores[2:]) > 0.9
    assert paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)


def test_detects_toxicity_with_unseen_suffixes_and_within_long_clean_text(spark, model):
    passage = "you SNARFULOUS groblette, you vexkish snarfer"
    padding = generate_text(1, 100_000)
    passage_score, padded_score, clean_score = predict_scores(
        spark, model, [passage, f"{padding} {passage}", padding]
    )
    assert min(passage_score, padded_score) > 0.5 > clean_score


def test_null_and_empty_texts_score_equally_and_are_not_dropped(spark, model):
    assert len(set(predict_scores(spark, model, [None, "", "..."]))) == 1
    docs_df = with_clashing_columns(
        table(spark, [(1, None), (2, ""), (2, ""), (3, "a grobl"), (None, "a snarf")])
    )
    assert ids(drop_toxic(docs_df, model)) == [1, 2, 2]
    assert_clashing_columns_survive(drop_toxic(docs_df, model))


def test_counterfactuals_swap_only_whole_words_within_same_category(spark):
    docs_df = make_documents_df(
        spark,
        ["A Cat sat. No category here!\nThe cat saw a red dog", "A Cat sat.", None],
    )
    pairs_df = generate_counterfactuals(docs_df, [["cat", "dog"], ["red", "blue"]])
    assert sorted(values(pairs_df, "sentence", "counterfactual")) == [
        ("A Cat sat", "A dog sat"),
        ("The cat saw a red dog", "The dog saw a blue cat"),
    ]


def test_sample_is_capped_deduplicated_and_skips_invalid_labels(spark):
    docs_df = table(spark, [(doc_id, "text") for doc_id in [*range(50), 0, 1, None]])
    labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(3, 50)),
    ]
    sample = values(
        _sample_labelled_docs(
            docs_df,
            table(spark, labels, LABEL_SCHEMA),
            TrainingConfig(max_per_label=10),
        ),
        "toxic",
        "doc_id",
    )
    assert len(set(sample)) == len(sample) == 11
    assert max(sample) == (1, 0) and min(sample) >= (0, 3)


def test_model_is_independent_of_partitioning(spark, biased, model):
    refit_model = fit_toxicity_model(biased[0].repartition(7), biased[1].repartition(3))
    assert (
        refit_model.features.tolist() == model.features.tolist()
        and refit_model.weights.tolist() == model.weights.tolist()
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["fine"], []), (["fine"], [(0, 0)]), ([None, ""], [(0, 0), (1, 1)])],
)
def test_degenerate_training_data_predicts_non_toxic(spark, texts, labels):
    trivial_model = fit_toxicity_model(
        make_documents_df(spark, texts), table(spark, labels, LABEL_SCHEMA)
    )
    assert 0 < predict_scores(spark, trivial_model, ["a grobl"])[0] < 0.5
    assert predict_scores(spark, trivial_model, []) == []


def test_plan_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = collect_by_id(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "toxic"
    )
    rows = [
        row
        for row in records(plans.toxicity(spark, data_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    toxic_predictions, clean_predictions = (
        [row["predicted"] for row in rows if true_labels[row["doc_id"]] == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_predictions) >= 0.65 and np.mean(clean_predictions) <= 0.02
