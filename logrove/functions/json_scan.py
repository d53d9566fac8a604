"""Strict parser for the top level of a JSON document, with no limit on nesting depth, length or numeric digits."""

import json
import re

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
)
_TOKEN_RE = re.compile(
    rf"(?P<string>{_STRING_PATTERN})|(?P<scalar>{_SCALAR_PATTERN})|[^ \t\n\r]"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def parse_raw_members(text: str) -> dict[str, str] | None:
    """Return an object's members as compact JSON strings, or None for a non-object. Raise ValueError if malformed."""
    members = {}
    bracket_stack = []
    expected = "value"
    just_opened = False
    member_tokens = []
    for match in _TOKEN_RE.finditer(text):
        token, depth = match[0], len(bracket_stack)
        if depth > 1 or (depth == 1 and expected == "value"):
            member_tokens.append(token)
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or just_opened)
        ):
            expected = ","
            bracket_stack.pop()
        elif expected == "value" and token in _CLOSING_BRACKETS:
            expected = "key" if token == "{" else "value"
            bracket_stack.append(_CLOSING_BRACKETS[token])
        elif expected == "value" and match.lastgroup:
            expected = ","
        elif expected == "key" and match.lastgroup == "string":
            expected = ":"
            if depth == 1:
                member_tokens = members[json.loads(token)] = []
        elif bracket_stack and token == expected:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
        else:
            raise ValueError(f"unexpected character at {match.start()}")
        just_opened = token in _CLOSING_BRACKETS
    if bracket_stack or expected != ",":
        raise ValueError("the text ends too early")
    return (
        {key: "".join(tokens) for key, tokens in members.items()}
        if token == "}"
        else None
    )


def decode_member(raw: str) -> str | None:
    """Decode a raw member to a column value: strings are unquoted, null becomes None, and the rest is unchanged."""
    if raw.startswith('"'):
        return json.loads(raw).encode(errors="replace").decode()
    return None if raw == "null" else raw
