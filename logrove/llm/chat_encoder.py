"""Encode one conversation as token ids and an offset-aligned loss mask.

A conversation is rendered in full and tokenised once, with offsets. Binary search then intersects the spans of the
assistant's messages with the token offsets. The template's markers are special tokens, so no token crosses a
message boundary and the mask covers exactly the assistant's content.
"""

import os
from dataclasses import replace

import numpy as np

from logrove.llm.chat_template import ChatTemplate
from logrove.llm.vocabularies import SPLIT_PATTERN, load_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def span_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted arrays of (start, end) rows."""
    mask = np.zeros(len(offsets), bool)
    starts = offsets[:, 1].searchsorted(spans[:, 0], "right")
    ends = offsets[:, 0].searchsorted(spans[:, 1])
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


class ChatEncoder:
    """Encodes conversations using a chat template and a vocabulary.

    The vocabulary is a ``.tiktoken`` or ``tokenizers`` file, by default loaded from ``TOKENIZER_DIR``. With
    ``learn_turn_end`` the mask also covers the end-of-turn marker of each ``loss_roles`` message, which teaches a
    model to stop. ``split_pattern`` is the pre-tokenisation regex that a ``.tiktoken`` file was trained with.
    """

    def __init__(
        self,
        vocabulary_path: str | None = None,
        template: ChatTemplate = ChatTemplate(),
        loss_roles: tuple[str, ...] = ("assistant",),
        learn_turn_end: bool = False,
        split_pattern: str = SPLIT_PATTERN,
    ) -> None:
        if not (vocabulary_path or os.environ.get("TOKENIZER_DIR")):
            raise ValueError("pass vocabulary_path or set TOKENIZER_DIR")
        path = vocabulary_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
        )
        self.vocabulary = load_vocabulary(path, template.markers, split_pattern)
        special_tokens = [
            token for token in self.vocabulary.special if token not in template.markers
        ]
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )
        self._loss_roles = loss_roles
        self._overhang = len(template.turn_end) * learn_turn_end

    def encode(
        self, turns: list[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, token ids and loss mask for a list of (role, text) turns."""
        text, spans = self.template.render(turns)
        input_ids, offsets = self.vocabulary.encode(text)
        loss_spans = np.array(
            [span for span, (role, _) in zip(spans, turns) if role in self._loss_roles],
            np.int64,
        )
        return (
            text,
            input_ids,
            span_mask(offsets, loss_spans.reshape(-1, 2) + [0, self._overhang]),
        )

    def learned_text(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by ``loss_mask``."""
        return self.template.unescape(self.vocabulary.decode(input_ids[loss_mask]))
