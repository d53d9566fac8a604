import random
from itertools import combinations

import numpy as np
import pytest

from logrove.llm import plans
from logrove.llm.language_id import generate_codewords, fit_language_model
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    table,
    with_clashing_columns,
)
from tests.support import records

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = [f"l{i}" for i in range(9)]


def generate_language_text(language, seed, num_words=40):
    """Generate text in a synthetic language. Languages share an alphabet, but each has its own syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("aeioubdgklmnrstäжø", k=3)) for _ in range(40)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


def predict_languages(spark, model, texts):
    predictions = collect_by_id(
        make_documents_df(spark, texts).withColumn("found", model.predict("text")),
        "found",
    )
    return [predictions[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in LANGUAGES
        for seed in range(200 if lang == "l0" else 12)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("silent", None),
        ("silent", ""),
        ("silent", "12 + 3"),
        rows[0],
    ]
    return fit_language_model(
        with_clashing_columns(table(spark, rows + edge_case_rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 40])
def test_codewords_have_min_hamming_distance_and_no_constant_bits(count):
    codewords = generate_codewords(count)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.3
    assert (abs(codewords.sum(axis=0)) < count).all()


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    assert model.languages == LANGUAGES
    predictions = predict_languages(
        spark,
        model,
        [generate_language_text(lang, 1000, 12).upper() for lang in LANGUAGES],
    )
    assert [row["lang"] for row in predictions] == LANGUAGES
    assert all(0.5 < row["score"] <= 1 and not row["ambiguous"] for row in predictions)


def test_decoding_corrects_bit_errors(model):
    margins = model.code * model.usual_margins
    margins[:, :4] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(LANGUAGES)))


def test_decoding_weights_bits_by_reliability(model):
    differing_bits = np.flatnonzero(model.code[0] != model.code[1])
    flipped_bits = differing_bits[: len(differing_bits) * 2 // 3]
    margins = model.code[:1] * model.usual_margins
    margins[:, flipped_bits] *= -1
    masked_weights = model.trust.copy()
    masked_weights[:, flipped_bits] = 0
    assert model.decode(margins)[0, 1] > model.decode(margins)[0, 0]
    assert (
        type(model)(**vars(model) | {"trust": masked_weights}).decode(margins).argmax()
        == 0
    )


def test_even_language_mix_is_ambiguous_and_long_text_is_not_truncated(spark, model):
    texts = [
        f"{generate_language_text('l1', 1, 300)} {generate_language_text('l2', 1, 300)}",
        f"{generate_language_text('l1', 1, 20_000)} {generate_language_text('l2', 1, 150_000)}",
    ]
    mixed_prediction, long_prediction = predict_languages(spark, model, texts)
    assert mixed_prediction["ambiguous"] and {
        mixed_prediction["lang"],
        mixed_prediction["runner_up"],
    } == {"l1", "l2"}
    assert long_prediction["lang"] == "l2"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", " 12, 3! €", "語"])
    assert [
        (row["lang"], row["score"], row["ambiguous"]) for row in predictions[:3]
    ] == [("und", 0.0, True)] * 3
    assert predictions[3]["lang"] in LANGUAGES


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            text
            for seed in range(20)
            for text in ("badu kel", generate_language_text("l3", seed, 900))
        ],
    )
    assert all(row == predictions[0] for row in predictions[::2])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("only", "one language")], ("only", 1.0))],
)
def test_model_with_zero_or_one_language(spark, rows, expected):
    trivial_model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert [
        (row["lang"], row["score"])
        for row in predict_languages(spark, trivial_model, ["words"])
    ] == [expected]
    assert predict_languages(spark, trivial_model, []) == []


def test_plan_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet").drop("text"), "lang"
    )
    rows = records(plans.language_id(spark, data_dir))
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
