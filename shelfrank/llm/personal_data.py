"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, even if obfuscated."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.deobfuscation import OBFUSCATION_PATTERN, DeobfuscatedText
from shelfrank.llm.words import to_valid_text

PII_KINDS = ("email", "ip", "card", "phone")
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimisation: a match that fails at a number's first digit also fails at the rest.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _is_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass its validation."""
    # Scan backwards from each email domain to keep matching linear-time, even on a very long word.
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, cursor
        else:
            cursor = start
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_spans(text: str, may_be_obfuscated: bool = True) -> list[Span]:
    """Return the PII spans in a single text; see ``detect_pii``."""
    obfuscated_by_span = {
        (kind, start, end): False for kind, start, end in _find_identifiers(text)
    }
    if may_be_obfuscated:
        deobfuscated = DeobfuscatedText(text)
        for kind, start, end in _find_identifiers(deobfuscated.text):
            obfuscated_by_span.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
    spans = [
        Span(*key, is_obfuscated) for key, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _iter_text_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    for text, may_be_obfuscated in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, OBFUSCATION_PATTERN).to_pylist(),
    ):
        yield text, find_spans(text, may_be_obfuscated)


def detect_pii(text_col: str = "text") -> Column:
    """Return all PII spans in the text as ``(kind, start, end, disguised)``, sorted by kind and start.

    Detection runs on the original text and again after deobfuscation. Spans found only by the second
    pass are flagged ``disguised``; they may overlap an unobfuscated span but never replace one. Offsets
    are code points in the original text, with an exclusive end. Null or empty text has no spans. Only
    ``text_col`` is read, so duplicate rows get identical spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _iter_text_spans(texts)], pa.list_(_SPAN_TYPE)
        )

    schema = (
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    )
    return F.arrow_udf(detect_batch, schema)(to_valid_text(text_col))


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])


def redact_pii(text_col: str = "text") -> Column:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first one's kind. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(text, spans) for text, spans in _iter_text_spans(texts)],
            pa.string(),
        )

    return F.arrow_udf(redact_batch, "string")(to_valid_text(text_col))
