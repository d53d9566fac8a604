import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logrove.llm.hashing import HashIndex
from logrove.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
)

TEXTS = st.lists(st.none() | st.text("aAbé😀 .\n\x00 ", max_size=40), max_size=6)
PATTERNS = {
    PUNCTUATION_TRANSLATION: r"[0-9A-Za-z\x80-\U0010ffff]+",
    WHITESPACE_TRANSLATION: r"[^ \t-\r]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_token_offsets_match_regex_spans(texts, translation):
    tokenized = TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], translation
    )
    for i, text in enumerate(texts):
        assert list(zip(*tokenized.code_points(i))) == [
            m.span() for m in re.finditer(PATTERNS[translation], text or "")
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_texts_are_equal(texts, shingle_size):
    tokenized = TokenizedTexts(pa.array(texts * 2, pa.string()))
    starts, lengths = tokenized.shingles(shingle_size)
    shingle_texts = [tokenized.spelling(*span) for span in zip(starts, lengths)]
    hashes = tokenized.hash_runs(starts, lengths).tolist()
    assert (
        len(set(shingle_texts))
        == len(set(hashes))
        == len(set(zip(shingle_texts, hashes)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(TokenizedTexts(pa.array([" ".join(variants)])).hashes)) == len(
        variants
    )


def test_hash_index_returns_all_and_only_matching_positions():
    index = HashIndex(np.array([7, 2**63, 7], np.uint64))
    hits, positions = index.find(np.array([8, 7, 2**63 + 1, 2**63], np.uint64))
    assert (hits.tolist(), positions.tolist()) == ([1, 3], [0, 1])
    assert index.places(np.uint64(7)).tolist() == [0, 2]
    assert HashIndex(np.empty(0, np.uint64)).find(np.array([1], np.uint64))[0].size == 0
