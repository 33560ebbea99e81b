"""PII detection and masking by anchor expansion.

One Aho-Corasick pass over a text finds every anchor: at-signs, digits, plus signs, URL schemes and
keywords. Parsers run only at those anchors to find the boundaries of a value and validate it. The
work is per row, linear in the text length, and needs no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careroster.llm import pii_parsers as parsers
from careroster.llm.workers import map_text_batches

# Parser and anchors for each PII kind. Entry order determines the order of results.
PII_KINDS: dict[str, tuple[parsers.Parser, Iterable[str]]] = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, string.digits),
    "card": (parsers.card, string.digits),
    "phone": (parsers.phone, ["+"]),
    "unusual_email": (parsers.unusual_email, ["@", "[at]", "(at)"]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax"],
    ),
    "address": (
        parsers.address,
        [
            " street",
            " st.",
            " avenue",
            " ave",
            " road",
            " rd",
            " boulevard",
            " blvd",
            " lane",
        ],
    ),
    "iban": (parsers.iban, ["iban"]),
    "ssn": (parsers.ssn, ["ssn", "social security"]),
    "account": (
        parsers.account,
        ["account", "acct", "mrn", "medical record", "policy", "passport"],
    ),
    "login": (parsers.login, ["://"]),
    "password": (
        parsers.password,
        ["password", "passwd", "secret", "api_key", "apikey", "token"],
    ),
    "access_key": (parsers.access_key, ["akia", "ghp_"]),
}

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def with_personal_data(docs_df: DataFrame) -> DataFrame:
    """Add `spans`, an array of (`kind`, `start`, `end`) sorted in `PII_KINDS` order, then by start.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans of one kind are
    leftmost matches and never overlap; spans of different kinds may. A null or empty text has no
    spans. Each row is processed independently, regardless of its other columns.
    """
    result_type = "array<struct<kind: string, start: long, end: long>>"
    return docs_df.withColumn(
        "spans", map_text_batches(docs_df.sparkSession, _find_spans_batch, result_type)
    )


def mask_personal_data(docs_df: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. A null text becomes empty.
    """
    return docs_df.withColumn(
        "text", map_text_batches(docs_df.sparkSession, _mask_texts, "string")
    )


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind_index, (parser, anchors) in enumerate(PII_KINDS.values()):
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind_index, parser))
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def find_spans(lowered: str) -> list[Span]:
    """Return the PII spans in a text, which must already be ASCII-lowercased."""
    kind_names = list(PII_KINDS)
    last_match_ends = [0] * len(PII_KINDS)
    spans = []
    for last_index, (anchor_length, anchor_parsers) in _build_anchor_automaton().iter(
        lowered
    ):
        start = last_index + 1 - anchor_length
        for kind_index, parser in anchor_parsers:
            floor = last_match_ends[kind_index]
            if start >= floor and (
                match := parser(lowered, start, last_index + 1, floor)
            ):
                last_match_ends[kind_index] = match.end
                if match.is_valid:
                    spans.append((kind_index, match.start, match.end))
    return [
        (kind_names[kind_index], start, end) for kind_index, start, end in sorted(spans)
    ]


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(find_spans, pc.ascii_lower(texts).to_pylist()), _SPANS_TYPE)


def _mask_texts(texts: pa.Array) -> pa.Array:
    spans = map(find_spans, pc.ascii_lower(texts).to_pylist())
    return pa.array(map(_mask_text, texts.to_pylist(), spans), pa.string())


def _mask_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
