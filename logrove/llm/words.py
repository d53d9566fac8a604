"""Vectorized word tokenization on Arrow's UTF-8 buffer, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logrove.llm.hashing import GOLDEN_GAMMA, hash_slices, mix64, concat_ranges

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def _make_translation_table(separators: bytes) -> bytes:
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Translation tables for word splitting. Both lowercase A-Z and treat all non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def normalize_to_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[bytes, np.ndarray]:
    """Return the normalized texts as one buffer, each followed by a space, and their byte offsets.

    Separators are replaced with spaces, and nulls are treated as empty strings.
    """
    empty, space = pa.array(["", " "], pa.large_string())
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, space
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    return (
        padded.buffers()[2][: offsets[-1]].to_pybytes().translate(translation_table),
        offsets,
    )


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch: text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = PUNCTUATION_TRANSLATION
    ) -> None:
        self.data, self._text_bytes = normalize_to_bytes(texts, translation_table)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self._text_bytes)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_slices(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that does not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's start index and length. A non-empty text under ``size`` words is a single shingle."""
        lengths = np.minimum(self.counts, size)
        shingle_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return concat_ranges(self.bounds[:-1], shingle_counts), np.repeat(
            lengths, shingle_counts
        )

    def hash_runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a rolling hash of each n-gram, at a cost independent of its length."""
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE))[start_indices]
        )

    def spelling(self, start_index: int, length: int) -> bytes:
        """Return the normalized text of an n-gram, with words separated by single spaces."""
        return b" ".join(
            self.data[
                self.starts[start_index] : self.ends[start_index + length - 1]
            ].split()
        )

    def code_points(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within one text, in code points."""
        byte_start, byte_end = self._text_bytes[text_index : text_index + 2]
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8, byte_end - byte_start, byte_start) & 0xC0
            == 0x80
        )
        word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        starts = self.starts[word_slice] - byte_start
        ends = self.ends[word_slice] - byte_start
        return starts - np.searchsorted(continuations, starts), ends - np.searchsorted(
            continuations, ends
        )
