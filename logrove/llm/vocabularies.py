"""Vocabularies that tokenize a text in a single pass and return each token's offsets.

Both classes share one interface. ``special`` maps each special token to its id, ``encode`` returns token ids and
their (start, end) offsets in code points, and ``decode`` converts ids back to text. The vocabulary file is read on
the driver and serialized with the tasks.
"""

from base64 import b64decode
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"

# Standard pre-tokenization pattern for byte-level BPE. Whitespace is matched in bounded chunks, which gives the same
# splits as the usual \s+(?!\S) but does not overflow the regex engine's stack on a run of a million characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s+"


class TiktokenVocabulary:
    """Byte-level BPE from a ``.tiktoken`` file. ``END_OF_TEXT`` and ``special_tokens`` get ids after the last rank.

    The tokens reproduce the text byte for byte, so offsets can be computed as a cumulative sum. That makes this
    several times as fast as a ``HuggingFaceVocabulary`` with the same vocabulary.
    """

    def __init__(
        self, path: str, special_tokens: Sequence[str], pattern: str = SPLIT_PATTERN
    ) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        all_special_tokens = dict.fromkeys((END_OF_TEXT, *special_tokens))
        self.special = {
            token: token_id
            for token_id, token in enumerate(
                all_special_tokens, max(ranks.values()) + 1
            )
        }
        self._encoding = Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special
        )
        # Per token id: how many characters start in the token, and whether it starts with a UTF-8 continuation byte.
        self._characters, self._continues = np.zeros(
            (2, self._encoding.n_vocab), np.int32
        )
        for token, token_id in (
            ranks | {text.encode(): token_id for text, token_id in self.special.items()}
        ).items():
            self._characters[token_id] = sum(byte & 0xC0 != 0x80 for byte in token)
            self._continues[token_id] = b"\x80" <= token[:1] < b"\xc0"

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets. If a character is split across tokens, each token's span includes it."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._characters[ids]
        ends = np.cumsum(char_counts)
        return ids, np.column_stack([ends - char_counts - self._continues[ids], ends])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(ids.tolist())


class HuggingFaceVocabulary:
    """A vocabulary from a Hugging Face ``tokenizers`` file, extended with the given ``special_tokens``."""

    def __init__(self, path: str, special_tokens: Sequence[str]) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens(list(special_tokens))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the post-processor, which may add tokens and trim whitespace from the offsets.
        tokenizer.post_processor = None
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(
            -1, 2
        )
        return np.array(encoding.ids, np.int32), offsets

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def load_vocabulary(
    path: str, special_tokens: Sequence[str], pattern: str = SPLIT_PATTERN
) -> TiktokenVocabulary | HuggingFaceVocabulary:
    """Load a vocabulary by file extension. Only ``.tiktoken`` files need ``pattern``, since they do not store one."""
    return (
        TiktokenVocabulary(path, special_tokens, pattern)
        if path.endswith(".tiktoken")
        else HuggingFaceVocabulary(path, special_tokens)
    )
