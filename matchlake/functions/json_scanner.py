"""An exact JSON scanner with no limit on document size, nesting depth or number length.

It is much slower than Spark's parser and is only a fallback for the few documents Spark rejects.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SPACE = r"[ \t\r\n]*+"
_NAME = re.compile(rf"{_SPACE}({_STRING}){_SPACE}:")
_VALUE = re.compile(rf"{_SPACE}([\[{{]|{_STRING}|{_NUMBER}|true|false|null)")
_PUNCTUATION = re.compile(rf"{_SPACE}([,\]}}]?)")
_CLOSERS = {"[": "]", "{": "}"}
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# These limits are well within Spark's parser limits and far exceed any field the library reads.
_MAX_DEPTH = 32
_MAX_KEY_LENGTH = 10_000
_MAX_VALUE_LENGTHS = {"number": 500, "string": 10_000_000}


class JsonValue(NamedTuple):
    """The path, type and character offsets of a value in a JSON document."""

    path: list[str | None]
    """Keys from the root, with None for an array element. Mutated in place as the scan advances."""
    json_type: str
    start: int
    stop: int


def values(text: str) -> Iterator[JsonValue]:
    """Yield all values in post-order. Raise ValueError unless ``text`` is a single JSON value."""
    path, open_offsets, pos = [], [], 0
    while True:
        if open_offsets and text[open_offsets[-1]] == "{":
            key_match = _expect(_NAME, text, pos)
            path[-1], pos = json.loads(key_match[1]), key_match.end()
        start, pos = _expect(_VALUE, text, pos).span(1)
        delimiter = _PUNCTUATION.match(text, pos)
        if text[start] in _CLOSERS:
            open_offsets.append(start)
            path.append(None)
            if delimiter[1] != _CLOSERS[text[start]]:
                continue
        else:
            yield JsonValue(path, _TYPES.get(text[start], "number"), start, pos)

        while open_offsets and delimiter[1] == _CLOSERS[text[open_offsets[-1]]]:
            path.pop()
            yield JsonValue(
                path,
                _TYPES[text[open_offsets[-1]]],
                open_offsets.pop(),
                delimiter.end(),
            )
            delimiter = _PUNCTUATION.match(text, delimiter.end())
        if not open_offsets and delimiter.start(1) == len(text):
            return
        if not open_offsets or delimiter[1] != ",":
            raise ValueError(f"Malformed JSON at character {delimiter.start(1)}")
        pos = delimiter.end()


def _expect(pattern: re.Pattern, text: str, pos: int) -> re.Match:
    if match := pattern.match(text, pos):
        return match
    raise ValueError(f"Malformed JSON at character {pos}")


def extract_array_elements(text: str, array_key: str | None = None) -> list[str] | None:
    """Return the raw elements of the array at the root or ``array_key``; None if not an array."""
    array_path = [array_key] if array_key else []
    elements = None
    pending = []
    for path, json_type, start, stop in values(text):
        if path == array_path:
            elements = pending if json_type == "array" else None
            pending = []
        elif path == [*array_path, None]:
            pending.append(text[start:stop])
    return elements


def tamed(text: str) -> str:
    """Sanitize well-formed JSON by nulling values too deeply nested or too long for Spark."""
    parts: list[list[str]] = [[] for _ in range(_MAX_DEPTH + 2)]
    for path, json_type, start, stop in values(text):
        if (depth := len(path)) > _MAX_DEPTH:
            continue
        if depth == _MAX_DEPTH or stop - start > _MAX_VALUE_LENGTHS.get(
            json_type, stop
        ):
            part = "null"
        elif text[start] in _CLOSERS:
            part, parts[depth + 1] = (
                text[start] + ",".join(parts[depth + 1]) + text[stop - 1],
                [],
            )
        else:
            part = text[start:stop]
        is_object_member = path and path[-1] is not None
        parts[depth].append(
            f"{json.dumps(path[-1][:_MAX_KEY_LENGTH])}:{part}"
            if is_object_member
            else part
        )
    return parts[0][0]
