"""Find credentials in texts, also those that only their neighbours give away.

Assigned secrets, access identifiers and long hexadecimal keys are reported
wherever they stand.  Weaker candidates (a short access identifier, a token of
mixed characters, an endpoint) are common in clean text.  They are reported only
where an identifier and a token lie within ``SCOPE`` characters of each other and
do not overlap; an endpoint is added if it is near both, or holds them.

Positions count code points, ends are exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame

from pricewatch.llm.tables import map_arrow, with_fields

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "token", "endpoint")
SCOPE = 200
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"\b(?:AKIA[A-Z0-9]{8,15}|(?:user|username|login|client_id)\x20*[:=]\x20*[A-Za-z0-9_.@-]{3,})(?![A-Za-z0-9])", re.ASCII)
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", re.ASCII)
ENDPOINT = re.compile(r"\b(?:https?|ftp|postgres|mysql|mongodb|redis|s3)://[^\s\"'<>]{4,}", re.ASCII)

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _near(parts: list[Span], others: list[Span], apart: bool = True) -> list[bool]:
    """For each span whether one of ``others`` lies within SCOPE (both sorted by start), without overlap if ``apart``."""
    starts = [s for s, _, _ in others]
    longest = max((e - s for s, _, e in others), default=0)
    found = []
    for start, _, end in parts:
        i = bisect_left(starts, start - SCOPE - longest)
        while i < len(others) and others[i][0] <= end + SCOPE and (
                others[i][2] < start - SCOPE or apart and others[i][0] < end and start < others[i][2]):
            i += 1
        found.append(i < len(others) and others[i][0] <= end + SCOPE)
    return found


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by start and kind."""
    sure = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    sure += access
    sure += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    weak = [(m.start(), 4, m.end()) for m in TOKEN.finditer(text)]
    if weak:
        names = [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
        anchors = sorted(names + access)
        linked = [t for t, near in zip(weak, _near(weak, anchors), strict=True) if near]
        names = [x for x, near in zip(names, _near(names, weak), strict=True) if near]
        hosts = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if linked else []
        hosts = [h for h, a, b in zip(hosts, _near(hosts, anchors, False), _near(hosts, linked, False), strict=True) if a and b]
        sure += linked + names + hosts
    return sorted(set(sure))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns of ``docs`` with ``secrets``: kind, start and end of each span, in order.

    A column of that name is replaced.
    """
    docs = docs.drop("secrets")
    schema = with_fields(docs, "secrets array<struct<kind:string,start:int,end:int>>")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batch):
        found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(t.as_py() or "")] for t in batch[text_col]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return map_arrow(docs, scan, schema)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind; other texts stay as they are."""
    def scan(batch):
        texts = []
        for t in batch[text_col].to_pylist():
            spans = find_spans(t) if t else []
            texts.append(masked(t, spans) if spans else t)
        i = batch.schema.get_field_index(text_col)
        yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return map_arrow(docs, scan, docs.schema)
