"""A chat template that renders conversations as text and parses them back losslessly."""

import re
from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text, ``turn_end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every marker
    and ``reserved`` string. This prevents message content from ending a turn or impersonating another role.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        control_strings = (*self.markers, *self.reserved)
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        if any(
            marker[0] in control[1:]
            for marker in self.markers
            for control in control_strings
        ):
            raise ValueError(
                "the first character of a marker may not occur later in any control string"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters that structure a rendered conversation."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no control strings."""
        text = text.replace("\\", "\\\\")
        for control in (*self.markers, *self.reserved):
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the result with the span of each turn's text, in code points."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.turn_start}{self.escape(role)}{self.text_start}"
            body = self.escape(text)
            rendered_turns.append(f"{header}{body}{self.turn_end}\n")
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into (role, text) turns."""
        bodies = (
            turn.removesuffix(f"{self.turn_end}\n")
            for turn in rendered.split(self.turn_start)[1:]
        )
        return [
            tuple(map(self.unescape, body.split(self.text_start))) for body in bodies
        ]
