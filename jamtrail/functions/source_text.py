"""Reads the jams of a snapshot with every value's text as the document has it.

Spark's JSON functions write numbers anew (``1.50`` becomes ``1.5``), and need to
know the keys.  Here the standard decoder only finds where each value ends.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_SPACE = re.compile(r"[ \t\n\r]*")
_SPACE_OUTSIDE_STRINGS = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+')


def _constant(name: str) -> str:
    if name != "NaN":
        raise ValueError(f"{name} is no JSON value")
    return name


_DECODER = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_constant)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _items(text: str, at: int) -> Iterator[tuple[str | None, object, int, int]]:
    """Key (None in an array), decoded value, first and last-plus-one place of each item of the object or array at ``at``."""
    keyed, close = text[at] == "{", {"{": "}", "[": "]"}[text[at]]
    at = _skip(text, at + 1)
    while text[at] != close:
        key = None
        if keyed:
            if text[at] != '"':
                raise ValueError("a key is missing")
            key, at = _DECODER.raw_decode(text, at)
            at = _skip(text, at)
            if text[at] != ":":
                raise ValueError("a value is missing")
            at = _skip(text, at + 1)
        value, end = _DECODER.raw_decode(text, at)
        yield key, value, at, end
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)
            if text[at] == close:
                raise ValueError("an item is missing")
        elif text[at] != close:
            raise ValueError("a comma is missing")


def jam_texts(document: str) -> list[dict[str, str | None] | None]:
    """The keys and value texts of each element of the document's ``jams``; None for an element that is no object.

    A string gives its text unchanged, null is None, and any other value is its
    source text without white space outside strings.  Of a repeated key the last
    value counts.  Raises a ValueError if the document isn't one JSON object, in
    which a bare NaN may stand for a number.
    """
    try:
        whole, end = _DECODER.raw_decode(document, start := _skip(document, 0))
    except RecursionError as error:
        raise ValueError("the document is nested too deeply") from error
    if _skip(document, end) != len(document) or not isinstance(whole, dict):
        raise ValueError("the document is no JSON object")
    if not isinstance(whole.get("jams"), list) or not whole["jams"]:
        return []
    at = [place for key, _, place, _ in _items(document, start) if key == "jams"][-1]
    jams = []
    for _, jam, place, _ in _items(document, at):
        jams.append({key: _text(document, value, a, b) for key, value, a, b in _items(document, place)} if isinstance(jam, dict) else None)
    return jams


def _text(document: str, value: object, start: int, end: int) -> str | None:
    if value is None or document[start] == '"':
        return value
    return _SPACE_OUTSIDE_STRINGS.sub(lambda m: m[1] or "", document[start:end])
