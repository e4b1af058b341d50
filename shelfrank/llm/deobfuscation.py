"""Rewrite rules that undo common identifier obfuscations while tracking offsets into the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from itertools import chain

# Cyrillic and Greek letters and some punctuation, mapped to their ASCII lookalikes.
_HOMOGLYPHS = {
    "АВЕКМНОРСТХЅІЈ": "ABEKMHOPCTXSIJ",
    "аеорсухѕіјһԁԛԝ": "aeopcyxsijhdqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "‐‑‒–—−。": "------.",
}
# Unicode blocks containing non-Latin digits and fullwidth, circled or mathematical variants of ASCII.
_VARIANT_BLOCKS = (range(0xA0, 0x3001), range(0xFE50, 0xFF66), range(0x1D400, 0x1D800))
# Spelled-out digits and their repeat prefixes.
_DIGIT_NAMES = dict(
    zip("oh zero one two three four five six seven eight nine".split(), "00123456789")
)
_REPEAT_COUNTS = {"": 1, "double": 2, "triple": 3}
# Soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
_INVISIBLE_CHARS = "".join(map(chr, [0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF]))

_HTML_ENTITY = r"&(?:#[0-9]{2,3}|#x[0-9a-f]{2}|commat|period);"
_SPELLED_DIGIT = f"(?:(double|triple)[ -])?({'|'.join(_DIGIT_NAMES)})"
_SPELLED_DIGITS = rf"\b{_SPELLED_DIGIT}(?:(?:, |[ -]){_SPELLED_DIGIT})*\b"
# A number with the letters O, I or l substituted for some of its digits.
_LOOKALIKE_NUMBER = r"(?-i:\b(?=[0-9]*+[OoIl])(?=[OoIl]*+[0-9])[0-9OoIl]++\b)"
_PLUS = r"\bplus ?"
_OPTIONAL_WHITESPACE = r"[ \t\r\n]{0,3}"
_OPEN = _OPTIONAL_WHITESPACE + r"[\[({<]" + _OPTIONAL_WHITESPACE
_CLOSE = _OPTIONAL_WHITESPACE + r"[\])}>]" + _OPTIONAL_WHITESPACE
# Inside brackets, also match the Spanish, French and German words.
_AT = rf"{_OPEN}(?:at|@|arroba|arobase|ät){_CLOSE}| @ |%40|(?-i: AT )"
_DOT = rf"{_OPEN}(?:dot|\.|punto|point|punkt){_CLOSE}| dot |_dot_|-dot-"
_DOMAIN_LABEL = r"[a-z0-9-]{1,63}"

# RE2 prefilter that matches every text that deobfuscation would change.
OBFUSCATION_PATTERN = (
    r"[^\x00-\x7F\xC0-\x{17E}]|[0-9][OoIl]|[OoIl][0-9]"
    f"|(?i:{_HTML_ENTITY}|{_SPELLED_DIGITS}|{_PLUS}[0-9]|{_AT}|{_DOT})"
)


def _build_translation_table() -> dict[int, str]:
    table = {}
    for code_point in chain(*_VARIANT_BLOCKS):
        normalized = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code_point] = normalized
    for glyphs, ascii_chars in _HOMOGLYPHS.items():
        table.update(zip(map(ord, glyphs), ascii_chars, strict=True))
    return table


def _decode_spelled_digits(names: str) -> str:
    return "".join(
        _REPEAT_COUNTS[prefix] * _DIGIT_NAMES[name]
        for prefix, name in re.findall(_SPELLED_DIGIT, names.lower())
    )


_TRANSLATION_TABLE = _build_translation_table()
# Applied in order. A bare "at" is a common word, so it is only rewritten before an obfuscated domain.
_REWRITE_RULES: list[tuple[re.Pattern, Callable[[str], str]]] = [
    (re.compile(pattern, re.ASCII | re.IGNORECASE), rewrite)
    for pattern, rewrite in [
        (_HTML_ENTITY, html.unescape),
        (f"[{_INVISIBLE_CHARS}]+", lambda _: ""),
        (_SPELLED_DIGITS, _decode_spelled_digits),
        (
            _LOOKALIKE_NUMBER,
            lambda number: number.translate(str.maketrans("OoIl", "0011")),
        ),
        (f"{_PLUS}(?=[0-9])", lambda _: "+"),
        (
            rf"{_AT}|[ _-]at[ _-](?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}(?:{_DOT}))",
            lambda _: "@",
        ),
        (_DOT, lambda _: "."),
    ]
]


class DeobfuscatedText:
    """Text with homoglyphs, escapes, invisible characters, spelled-out digits, "at" and "dot" normalized."""

    def __init__(self, source: str):
        self.text = source.translate(_TRANSLATION_TABLE)
        # One list of edits per rule, each as (output_start, output_end, input_start, input_end).
        self._edits = [
            self._transduce(pattern, rewrite) for pattern, rewrite in _REWRITE_RULES
        ]

    def _transduce(
        self, pattern: re.Pattern, rewrite: Callable[[str], str]
    ) -> list[tuple[int, ...]]:
        edits = [(0, 0, 0, 0)]

        def replace_match(match: re.Match) -> str:
            replacement = rewrite(match[0])
            start = match.start() + edits[-1][1] - edits[-1][3]
            edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace_match, self.text)
        return edits

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the source text."""
        for edits in reversed(self._edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[tuple[int, ...]], offset: int) -> tuple[int, int]:
    """Return the input span that produced the character at ``offset`` in a rule's output."""
    _, output_end, input_start, input_end = edits[
        bisect_right(edits, offset, key=lambda edit: edit[0]) - 1
    ]
    return (
        (input_start, input_end)
        if offset < output_end
        else (input_end + offset - output_end, input_end + offset - output_end + 1)
    )
