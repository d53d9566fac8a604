"""Language identification with error-correcting output codes.

Each language has a codeword. Each bit splits the languages into two classes and is predicted by a naive Bayes
classifier on hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) then finds the nearest
codeword, weighting each bit by its training accuracy for that language. Codewords differ in many bits, so a few
misclassified bits do not change the prediction.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.llm.batches import chunk_slices, to_struct_array, make_chunked_text_udf
from logrove.llm.hashing import run_bounds
from logrove.llm.words import PUNCTUATION_TRANSLATION, normalize_to_bytes

UNDETERMINED = "und"
# Model size depends only on the number of languages, so this bounds the data that is collected and broadcast.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_LETTER_TRANSLATION = PUNCTUATION_TRANSLATION.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
_LETTER_PATTERN = r"\p{L}"
_SMOOTHING = 0.5
# Weights are fixed-point so that sums do not depend on batch boundaries. The sum over one step fits in 32 bits.
_WEIGHT_UNIT = 256
_MAX_WEIGHT = 20
_STEP = 1 << 15
# Pseudo-count added to a text's letter count when averaging margins, which lowers confidence for very short texts.
_SHRINKAGE_LETTERS = 10
# The log-odds assigned to a margin of typical magnitude.
_TYPICAL_LOG_ODDS = 6.0

_PREDICTION_TYPE = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("runner_up", pa.string()),
        ("ambiguous", pa.bool_()),
    ]
)


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a -1/1 codeword per language: an exhaustive code for few languages, else the best of 64 random codes."""
    if num_languages <= 6:
        return (
            np.arange(1, 1 << max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
            & 1
        ) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, ceil(10 * log2(num_languages))
    )
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(64)
    )
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``code`` and ``trust`` (the decoding weights) have shape (languages, bits); ``weights`` has shape (buckets, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    usual_margins: np.ndarray
    trust: np.ndarray

    def predict(self, text: Column | str, min_score_gap: float = 0.6) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` (0 to 1), the ``runner_up`` and an ``ambiguous`` flag.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. The result is
        ``und``, ambiguous, with a score of 0 if the text is null or has no letters, or the model had no training data.
        """
        valid_text = F.when(F.regexp_like(text, F.lit(_LETTER_PATTERN)), F.concat(text))
        return make_chunked_text_udf(
            lambda texts: self._predict(texts, min_score_gap), _PREDICTION_TYPE
        )(valid_text)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins into per-language scores. Nearer codewords score higher."""
        log_odds = _TYPICAL_LOG_ODDS * margins / self.usual_margins
        losses = sum(
            np.logaddexp(0, -sign * log_odds) @ (self.trust * (self.code == sign)).T
            for sign in (-1, 1)
        )
        # Two codewords differ in about half of their bits, so twice the gap in mean loss is the log-odds between them.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _predict(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        scores = self.decode(_compute_margins(texts, self.weights)).round(9)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)[:, None]
        # Pad with two columns so that every text has a top prediction and a runner-up, even with fewer than two scores.
        scores = np.pad(np.where(is_valid, scores, -1), ((0, 0), (0, 2)))
        best, runner_up = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        rows = np.arange(len(texts))
        labels = pa.array([*self.languages, UNDETERMINED, UNDETERMINED])
        score_gap = scores[rows, best] - scores[rows, runner_up]
        return to_struct_array(
            lang=labels.take(best),
            score=scores[rows, best],
            runner_up=labels.take(runner_up),
            ambiguous=score_gap < min_score_gap,
        )


def fit_language_model(training_df: DataFrame) -> LanguageModel:
    """Fit a model on all rows with a ``lang`` and a ``text`` containing a letter, in two passes that shuffle no text.

    The first pass counts n-grams to train the classifiers, and the second evaluates them. Rows are not deduplicated.
    """
    training_df = training_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    languages = sorted(
        row.lang
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    code = generate_codewords(len(languages))
    weights = _compute_bit_weights(
        _sum_by_language(training_df, languages, _count_ngrams, 1 << _BUCKET_BITS), code
    )

    def summarize_margins(texts: pa.Array) -> np.ndarray:
        margins = _compute_margins(texts, weights)
        return np.concatenate(
            [margins > 0, margins <= 0, abs(margins).astype(np.int64)], axis=1
        ).sum(axis=0)

    n_pos, n_neg, abs_sums = np.split(
        _sum_by_language(training_df, languages, summarize_margins, 3 * code.shape[1]),
        3,
        axis=1,
    )
    accuracy = (np.where(code > 0, n_pos, n_neg) + 1) / (n_pos + n_neg + 2)
    mean_abs_margins = (abs_sums.sum(axis=0) + 1) / (n_pos + n_neg).sum(axis=0)
    return LanguageModel(
        languages,
        code,
        weights,
        mean_abs_margins,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def _sum_by_language(
    training_df: DataFrame,
    languages: list[str],
    compute_stats: Callable[[pa.Array], np.ndarray],
    num_stats: int,
) -> np.ndarray:
    """Sum ``compute_stats`` over the texts into one row per language, pre-aggregating each partition before the shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), num_stats), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_slices(texts):
                    totals[languages.index(language.as_py())] += compute_stats(
                        texts[chunk]
                    )
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.ravel()[indices]})

    partial_sums = training_df.mapInArrow(aggregate_partition, "place long, total long")
    indices, sums = partial_sums.groupBy("place").sum("total").toArrow().columns
    totals = np.zeros(len(languages) * num_stats)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals.reshape(len(languages), num_stats)


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio between the two classes of each bit, weighting languages equally."""
    totals = counts.sum(axis=1, keepdims=True)
    rates = counts / totals + _SMOOTHING / totals.min(initial=np.inf)
    pos_rates, neg_rates = (
        rates.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.rint(
        np.log(pos_rates / neg_rates).clip(-_MAX_WEIGHT, _MAX_WEIGHT) * _WEIGHT_UNIT
    ).astype(np.int32)


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield, in chunks, each letter byte's text index and the hash buckets of the 2-, 3- and 4-gram around it.

    An n-gram may include word boundaries, but never extends into the next word.
    """
    data, bounds = normalize_to_bytes(pc.utf8_lower(texts), _LETTER_TRANSLATION)
    windows = np.ndarray(len(data), "<u4", b" " + data + b"  ", strides=(1,))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    for start in range(0, len(data), _STEP):
        fourgrams = windows[start : start + _STEP].copy()
        letter_offsets = np.flatnonzero(fourgrams & 0xFF00 != 0x2000)
        fourgrams = fourgrams[letter_offsets]
        trigrams = fourgrams & 0xFFFFFF
        ngrams = (
            fourgrams & 0xFFFF,
            trigrams,
            np.where(trigrams >> 16 == 0x20, trigrams | 0x20000000, fourgrams),
        )
        yield text_indices[start + letter_offsets], [
            ngram * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS) for ngram in ngrams
        ]


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    return sum(
        np.bincount(np.concatenate(buckets), minlength=1 << _BUCKET_BITS)
        for _, buckets in _iter_ngram_buckets(texts)
    )


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the smoothed mean weight per letter for each text and classifier."""
    sums = np.zeros((len(texts), weights.shape[1]))
    letter_counts = np.zeros(len(texts))
    for text_indices, buckets in _iter_ngram_buckets(texts):
        bounds = run_bounds(text_indices)
        letter_weights = sum(weights.take(bucket_ids, axis=0) for bucket_ids in buckets)
        sums[text_indices[bounds[:-1]]] += np.add.reduceat(
            letter_weights, bounds[:-1], dtype=np.int32
        )
        letter_counts[text_indices[bounds[:-1]]] += np.diff(bounds)
    return sums / (letter_counts[:, None] + _SHRINKAGE_LETTERS)
