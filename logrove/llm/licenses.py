"""Detect license texts and notices in documents, including reworded ones, in one pass without a shuffle.

The word trigrams of the templates are winnowed (Schleimer, Wilkerson and Aiken, SIGMOD 2003) into an inverted
index. Index hits in a document give candidate templates and start positions. A banded local alignment around
each position then measures template coverage. Case, punctuation and line breaks are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from logrove.llm.batches import BroadcastObject, make_chunked_text_udf
from logrove.llm.hashing import HashIndex
from logrove.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from logrove.llm.words import TokenizedTexts

MAX_TEMPLATE_BYTES = 16 << 20

_NGRAM_WORDS = 3
# Maximum winnowing window, in trigrams. Short templates use a smaller window.
_MAX_WINDOW = 4
# Minimum fraction of a template's fingerprints that must vote for a position before it is aligned.
_MIN_VOTE_SHARE = 0.15
_MAX_BAND = 64

# Each alignment cell packs the score, matched word count and start position into one integer, in that order.
# The maximum cell therefore fully describes the best alignment, and no traceback is needed.
_FIELD_BITS = 21
_SCORE_UNIT = 1 << 2 * _FIELD_BITS
_MATCH_SCORE = 2 * _SCORE_UNIT + (1 << _FIELD_BITS)

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("coverage", pa.float64()),
            ("start", pa.int32()),
            ("end", pa.int32()),
        ]
    )
)


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the document's word range [``first``, ``end``)."""

    score: int
    matched: int
    first: int
    end: int


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding ``window``, taking the rightmost on ties."""
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(offsets_from_right)) + window - 1 - offsets_from_right
    )


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Find the best local alignment with template word ``i`` within ``band`` of document word ``diagonal + i``.

    A match scores 2, and a substitution, deletion or insertion scores -1.
    """
    width, origin = 2 * band + 1, diagonal - band
    positions = origin + np.arange(len(template) + width - 1)
    band_words = np.where(
        (positions >= 0) & (positions < len(words)),
        words.take(positions, mode="clip"),
        0,
    )
    match_scores = np.where(
        sliding_window_view(band_words, width) == template[:, None],
        _MATCH_SCORE,
        -_SCORE_UNIT,
    )
    columns = np.arange(width)
    cells = np.zeros(width + 1, np.int64)
    best = (0, 0)
    for row, row_scores in enumerate(match_scores):
        predecessors = np.where(cells[:-1] >= _SCORE_UNIT, cells[:-1], row + columns)
        candidates = np.maximum(predecessors + row_scores, cells[1:] - _SCORE_UNIT)
        cells[:-1] = (
            np.maximum.accumulate(candidates + columns * _SCORE_UNIT)
            - columns * _SCORE_UNIT
        )
        best = max(best, (int(cells.max()), -row - int(cells.argmax())))
    score, remainder = divmod(best[0], _SCORE_UNIT)
    matched, start = divmod(remainder, 1 << _FIELD_BITS)
    return Alignment(score, matched, origin + start, origin - best[1] + 1)


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprints to (template, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        words = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        required = TokenizedTexts(
            pa.array([template.required for template in templates], pa.string())
        )
        if len(words.data) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"templates of more than {MAX_TEMPLATE_BYTES} bytes must be scanned for in several calls"
            )
        if (
            (words.counts < _NGRAM_WORDS) | (words.counts >= 1 << _FIELD_BITS - 2)
        ).any():
            raise ValueError(
                f"a template has at least {_NGRAM_WORDS} words and fewer than {1 << _FIELD_BITS - 2}"
            )
        self._licenses = [template.license for template in templates]
        self._words, self._required = (
            np.split(tokens.hashes, tokens.bounds[1:-1]) for tokens in (words, required)
        )
        self._postings, self._min_votes = [], []
        starts = words.windows(_NGRAM_WORDS)
        ngrams = np.split(
            words.hash_runs(starts, _NGRAM_WORDS),
            np.searchsorted(starts, words.bounds[1:]),
        )
        for template_id in range(len(templates)):
            positions = winnow(
                ngrams[template_id], min(len(ngrams[template_id]) // 8 + 1, _MAX_WINDOW)
            ).tolist()
            self._postings += [(template_id, position) for position in positions]
            self._min_votes.append(_MIN_VOTE_SHARE * len(positions))
        self._index = HashIndex(
            np.array(
                [
                    ngrams[template_id][position]
                    for template_id, position in self._postings
                ],
                np.uint64,
            )
        )

    def scan(self, texts: pa.Array, min_coverage: float) -> pa.Array:
        """Return the license matches in each text, ordered by start position."""
        words = TokenizedTexts(texts)
        results = [[] for _ in texts]
        for row, votes in self._votes(words).items():
            hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            matches = [
                m
                for template_id in votes
                for m in self._matches(
                    template_id, hashes, votes[template_id], min_coverage
                )
            ]
            (starts, ends), covered = words.code_points(row), np.zeros(
                len(hashes), bool
            )
            for (_, _, start, end), coverage, license_id in sorted(
                matches, key=lambda x: (-x[0].score, -x[1], x[2])
            ):
                if not covered[start:end].any():
                    covered[start:end] = True
                    results[row].append(
                        (license_id, coverage, starts[start], ends[end - 1])
                    )
            results[row].sort(key=lambda match: match[2])
        return pa.array(results, _MATCHES_TYPE)

    def _votes(self, words: TokenizedTexts) -> dict[int, dict[int, list[int]]]:
        """Return the template start position implied by each fingerprint hit, grouped by text and template."""
        starts = words.windows(_NGRAM_WORDS)
        ngrams = words.hash_runs(starts, _NGRAM_WORDS)
        hits, _ = self._index.find(ngrams)
        rows = words.text_of(starts[hits])
        votes = defaultdict(lambda: defaultdict(list))
        for row, text_position, ngram in zip(
            rows.tolist(), (starts[hits] - words.bounds[rows]).tolist(), ngrams[hits]
        ):
            for posting in self._index.places(ngram):
                template_id, template_position = self._postings[posting]
                votes[row][template_id].append(text_position - template_position)
        return votes

    def _matches(
        self, template_id: int, words: np.ndarray, votes: list[int], min_coverage: float
    ) -> Iterator[tuple[Alignment, float, str]]:
        template = self._words[template_id]
        votes = np.sort(votes)
        band = min(len(template) // 5 + 2, _MAX_BAND)
        diagonals = np.unique(votes)
        support = votes.searchsorted(diagonals + band, "right") - votes.searchsorted(
            diagonals - band
        )
        for diagonal in diagonals[support >= self._min_votes[template_id]].tolist():
            alignment = align(template, words, diagonal, band)
            coverage = alignment.matched / len(template)
            if (
                coverage >= min_coverage
                and np.isin(
                    self._required[template_id], words[alignment.first : alignment.end]
                ).all()
            ):
                yield alignment, coverage, self._licenses[template_id]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
    output_col: str = "matches",
) -> DataFrame:
    """Add an array column of each text's matches: ``license``, ``coverage`` and the span [``start``, ``end``).

    Coverage is the fraction of the template's words that the alignment matches. Spans are zero-based code point
    offsets. When matches overlap, the best one is kept, with ties broken by license name. A null or empty text
    yields an empty array, and each row is scanned independently.
    """
    index = BroadcastObject(docs.sparkSession, TemplateIndex(templates))
    return docs.withColumn(
        output_col,
        make_chunked_text_udf(
            lambda texts: index.value.scan(texts, min_coverage), _MATCHES_TYPE
        )("text"),
    )
