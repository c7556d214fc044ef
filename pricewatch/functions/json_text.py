"""Exact JSON rules Spark's JSON functions do not offer, as small per-value helpers.

Spark's Variant reader is lenient (it accepts text after a complete value)
and normalises numbers (``2.50`` becomes ``2.5``); it also has no way to find
a key "first in document order", because Variant objects keep keys sorted.
These plain-Python helpers implement the strict rules on one text at a time;
:mod:`pricewatch.functions.json` wraps them in Arrow-batched pandas UDFs and
sends them only the rows that need them.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

_HALF = re.compile("[\ud800-\udfff]")


_STRING_OR_EXPONENT = re.compile(r'"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+', re.DOTALL)
_LONGEST = 60  # a number with more digits is out of any range that is read


def plain_numbers(text: str) -> str:
    """A JSON text with numbers like ``1.5e3`` written out; strings stay as they are."""
    def plain(match: re.Match) -> str:
        found = match[0]
        if found[0] == '"' or len(found) > _LONGEST or abs(Decimal(found).adjusted()) > _LONGEST:
            return found
        return format(Decimal(found), "f")
    return _STRING_OR_EXPONENT.sub(plain, text)


class RawNumber(str):
    """A JSON number kept exactly as written in the source."""


class Pairs(list):
    """A JSON object as its (key, value) pairs in document order, repeats kept."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    """Strict parse: one complete value, blanks around it only; NaN/Infinity rejected."""
    return json.loads(text, parse_int=RawNumber, parse_float=RawNumber,
                      parse_constant=_reject_constant, object_pairs_hook=Pairs)


def _string(s: str) -> str:
    # Escapes only the quote, the backslash and control characters
    # (\n \r \t \b \f, else \u00xx in lower case); everything else stays as is.
    return lone_halves_escaped(json.dumps(s, ensure_ascii=False))


def lone_halves_escaped(s: str) -> str:
    """Half of an escaped character pair is no text of its own: keep it as the escape it was."""
    return _HALF.sub(lambda m: f"\\u{ord(m[0]):04x}", s)


def canonical(value) -> str:
    """Compact JSON: keys sorted by code point at every depth, the last of
    repeated keys kept, array order kept, numbers as written in the source."""
    if isinstance(value, Pairs):
        last = dict(value)
        return "{" + ",".join(_string(k) + ":" + canonical(last[k]) for k in sorted(last)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical(v) for v in value) + "]"
    if isinstance(value, RawNumber):
        return str.__str__(value)
    if isinstance(value, str):
        return _string(value)
    return json.dumps(value)


def canonical_request(text: str | None) -> str | None:
    """Canonical form of a JSON object or array; any other text unchanged."""
    if text is None:
        return None
    try:
        value = loads(text)
    except (ValueError, RecursionError):
        return text
    if isinstance(value, list):
        return canonical(value)
    return text


_MISSING = object()


def top_level(value, name: str):
    """Value of key ``name`` in a top-level object (the last if repeated)."""
    if not isinstance(value, Pairs):
        return _MISSING
    found = _MISSING
    for k, v in value:
        if k == name:
            found = v
    return found


def first_in_document(value, name: str):
    """Value of the first key ``name`` met depth-first in document order."""
    stack = [(None, value)]
    while stack:
        key, node = stack.pop()
        if key == name:
            return node
        # what a value holds comes before the key after it
        if isinstance(node, Pairs):
            stack.extend(reversed(node))
        elif isinstance(node, list):
            stack.extend((None, v) for v in reversed(node))
    return _MISSING


def find_key(value, name: str):
    """(value, at_top): the top-level key wins, else the first in document order."""
    v = top_level(value, name)
    if v is not _MISSING:
        return v, True
    v = first_in_document(value, name)
    return v, False


def describe_request_file(text: str | None) -> dict:
    """Facts about a saved-search file that decide its status and its request.

    Returns ``parsed`` (one complete JSON value), ``is_object``, ``active``
    (top-level ``isActive`` is JSON true), ``chat_json``/``chat_at_top``
    (the chosen ``chatId`` in canonical form), ``chat_id`` (its text if a JSON
    string), ``has_body`` and ``request`` (canonical body, else the chosen
    ``url`` if it is a JSON string).
    """
    out = {"parsed": False, "is_object": False, "active": False, "chat_json": None,
           "chat_at_top": None, "chat_id": None, "has_body": False, "request": None}
    if text is None:
        return out
    try:
        value = loads(text)
    except (ValueError, RecursionError):
        return out
    out["parsed"] = True
    out["is_object"] = isinstance(value, Pairs)
    out["active"] = top_level(value, "isActive") is True
    chat, at_top = find_key(value, "chatId")
    if chat is not _MISSING:
        out["chat_json"] = canonical(chat)
        out["chat_at_top"] = at_top
        if isinstance(chat, str) and not isinstance(chat, RawNumber):
            out["chat_id"] = lone_halves_escaped(chat)
    body, _ = find_key(value, "body")
    if body is not _MISSING:
        out["has_body"] = True
        out["request"] = canonical(body)
    else:
        url, _ = find_key(value, "url")
        if isinstance(url, str) and not isinstance(url, RawNumber):
            out["request"] = lone_halves_escaped(url)
    return out
