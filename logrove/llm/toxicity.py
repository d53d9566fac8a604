"""A toxicity classifier trained to be insensitive to which identity groups a text mentions.

Features are words and word prefixes, so inflected forms share evidence in any language. A feature's value is its
maximum density over the text's passages, so a toxic passage is not diluted by a long clean document.
Training swaps the identity terms in labelled sentences and penalises any resulting change in score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.llm.batches import (
    chunk_slices,
    to_list_array,
    to_struct_array,
    make_chunked_text_udf,
)
from logrove.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactuals
from logrove.llm.frames import text_version_hash
from logrove.llm.hashing import HashIndex, hash_prefixes, run_bounds
from logrove.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from logrove.llm.words import TokenizedTexts
from logrove.operators.ranking import first_per_group
from logrove.sources.workspace import materialize

_STEM_BYTES = range(3, 9)
# Texts are split into equal passages of at least _PASSAGE_WORDS words. Very short texts count as _MIN_WORDS long.
_PASSAGE_WORDS, _MIN_WORDS = 256, 25
# One occurrence in a 100-word passage has value 1. Values are clipped to limit the effect of repeating a word.
_MAX_FEATURE_VALUE = 3.0
# Share of the total sample weight given to toxic examples, regardless of class imbalance.
_TOXIC_SHARE = 1 / 3

_SPARSE_VECTOR_TYPE = pa.list_(
    pa.struct([("column", pa.int32()), ("value", pa.float32())])
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: at most ``max_per_label`` texts per label, sampled by ``seed``, and ``max_pairs`` pairs.

    Only values of the top ``features`` features are collected to the driver. ``pairing`` is the strength of the
    counterfactual penalty on the sentence pairs; 0 disables it.
    """

    max_per_label: int = 10_000
    max_pairs: int = 20_000
    features: int = 512
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = tuple(IDENTITY_TERMS)
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per hashed feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1; higher is more likely toxic. Null and empty texts get the model's minimum."""
        index = HashIndex(self.features)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_vectorize_texts(texts, index).times(self.weights) + self.bias)
            )

        return make_chunked_text_udf(score_batch, pa.float64())(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with the schema unchanged."""
    return docs.filter(model.score("text") < threshold)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and null ids are ignored. Documents are deduplicated and count as toxic if any of their labels is 1.
    Unless both classes are present, the model returns a constant score, which is below 0.5 if nothing was toxic.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, config), "toxicity-sample")
    num_toxic, num_clean = sample.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not (num_toxic and num_clean):
        return ToxicityModel(
            np.empty(0, np.uint64),
            np.empty(0),
            log((num_toxic + 0.5) / (num_clean + 1)),
        )
    features = _select_top_features(
        sample, num_toxic / (num_toxic + num_clean), config.features
    )
    index = HashIndex(features)

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        rows, columns, values, _ = _vectorize_texts(texts, index)
        return to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            to_struct_array(column=columns, value=values),
        )

    def to_sparse_matrix(vectors: pa.ChunkedArray) -> SparseRows:
        vectors = vectors.combine_chunks()
        columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
        return SparseRows(
            vectors.value_parent_indices().to_numpy(),
            columns,
            values,
            (len(vectors), len(features)),
        )

    vectorize_udf = make_chunked_text_udf(vectorize_batch, _SPARSE_VECTOR_TYPE)
    examples = (
        sample.select("doc_id", "toxic", vectorize_udf("text").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    pairs = generate_counterfactuals(sample, config.identity_terms).withColumn(
        "draw", F.xxhash64("sentence")
    )
    pairs = pairs.select(
        "draw",
        vectorize_udf("sentence").alias("before"),
        vectorize_udf("counterfactual").alias("after"),
    )
    pairs = pairs.orderBy("draw").limit(config.max_pairs).toArrow()
    is_toxic = examples["toxic"].to_numpy()
    sample_weights = len(is_toxic) * np.where(
        is_toxic, _TOXIC_SHARE / num_toxic, (1 - _TOXIC_SHARE) / num_clean
    )
    pair_diffs = to_sparse_matrix(pairs["before"]).minus(
        to_sparse_matrix(pairs["after"])
    )
    weights, bias = fit_paired_logistic(
        to_sparse_matrix(examples["vector"]),
        is_toxic,
        sample_weights,
        pair_diffs,
        config.pairing,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample documents per label. Ids are sampled first and broadcast, so the label join does not shuffle the texts."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    by_label = (doc_labels.filter(F.col("toxic") == label) for label in (0, 1))
    clean_ids, toxic_ids = (
        df.orderBy(sample_key, "doc_id").limit(config.max_per_label) for df in by_label
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean_ids.union(toxic_ids)), "doc_id"
    )
    return first_per_group(texts, ["doc_id"], [text_version_hash()])


def _select_top_features(
    sample: DataFrame, toxic_rate: float, num_features: int
) -> np.ndarray:
    """Return the hashes of the sample's features that are most positively associated with the toxic label."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][chunk])
                positions, hashes = (
                    np.concatenate(parts) for parts in zip(*_hash_word_features(words))
                )
                features, columns = np.unique(hashes, return_inverse=True)
                vectors = _max_feature_densities(
                    words, positions, columns, len(features)
                )
                residual_sums = vectors.transposed_times(
                    batch["toxic"][chunk].to_numpy() - toxic_rate
                ).astype(float)
                sum_squares = np.bincount(vectors.columns, vectors.values**2).astype(
                    float
                )
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "lift": residual_sums,
                        "spread": sum_squares,
                    }
                )

    partial_sums = sample.select("toxic", "text").mapInArrow(
        compute_partial_sums, "feature long, lift double, spread double"
    )
    # Univariate score test. The smoothing constant down-weights features seen only once or twice.
    test_statistic = F.round(F.sum("lift") / F.sqrt(F.sum("spread") + 4), 6).alias(
        "evidence"
    )
    top_features = (
        partial_sums.groupBy("feature")
        .agg(test_statistic)
        .orderBy(F.desc("evidence"), "feature")
        .limit(num_features)
    )
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _hash_word_features(
    words: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and feature hashes, first for whole words and then for each prefix length."""
    yield np.arange(len(words.hashes)), words.hashes
    yield from hash_prefixes(words.data, words.starts, words.ends, _STEM_BYTES)


def _vectorize_texts(texts: pa.Array, index: HashIndex) -> SparseRows:
    words = TokenizedTexts(texts)
    positions = []
    columns = []
    for candidates, hashes in _hash_word_features(words):
        hits, feature_indices = index.find(hashes)
        positions.append(candidates[hits])
        columns.append(feature_indices)
    return _max_feature_densities(
        words, np.concatenate(positions), np.concatenate(columns), len(index)
    )


def _max_feature_densities(
    words: TokenizedTexts, positions: np.ndarray, columns: np.ndarray, num_features: int
) -> SparseRows:
    """Return each feature's maximum count per passage in each text, normalised by the square root of passage length."""
    text_indices = words.text_of(positions)
    num_passages = np.maximum(words.counts // _PASSAGE_WORDS, 1)
    passage_indices = (
        (positions - words.bounds[text_indices])
        * num_passages[text_indices]
        // words.counts[text_indices]
    )
    keys, counts = np.unique(
        (text_indices * num_features + columns) * num_passages.max() + passage_indices,
        return_counts=True,
    )
    keys //= num_passages.max()
    run_starts = run_bounds(keys)[:-1]
    text_indices, columns = np.divmod(keys[run_starts], num_features)
    values = (
        10
        * np.maximum.reduceat(counts, run_starts)
        / np.sqrt(np.maximum(words.counts / num_passages, _MIN_WORDS))[text_indices]
    )
    return SparseRows(
        text_indices,
        columns,
        np.minimum(values, _MAX_FEATURE_VALUE),
        (len(words.counts), num_features),
    )
