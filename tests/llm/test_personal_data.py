import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.deobfuscation import OBFUSCATION_PATTERN, DeobfuscatedText
from shelfrank.llm.personal_data import PII_KINDS, find_spans, detect_pii, redact_pii
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, data_dir, run_sql

# All addresses and numbers are synthetic.
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo.ann at mail.example dot org"),
    ("email", "jo(AT)example.com"),
    ("email", "j\N{CYRILLIC SMALL LETTER O}\N{ZERO WIDTH SPACE}e＠example．com"),
    ("email", "&#106;o&#x40;example&period;co&#109;"),
    ("email", "jo%40example.com"),
    ("email", "jo\n[at]  example  [ dot ]  com"),
    ("email", "jo [arroba] example (Punkt) org"),
    ("ip", "one nine two dot zero dot two dot 7"),
    ("ip", "192[.]0[.]2[.]７"),
    ("card", "four one one one 1111 1111 one-one-one-ONE"),
    ("card", "four triple one, one one one one, double one double one 1l1l"),
    ("phone", "+1 555 O1OO 123"),
    ("phone", "+one triple-five oh one double oh one two"),
    ("phone", "plus1 555 0100 123"),
    ("phone", "plus one 555 zero one ٠٠ 123"),
]
CUE_WORDS = "at AT ät dot Dot one oh double plus &#64; %4 0"
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def brute_force(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in zip(PII_KINDS, PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                int(char)
                for n, digit in enumerate(digits)
                for char in str(digit * (1 + n % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (é01",
                "a@b.c",
                "1.2.3",
                "256",
                "0007",
                "4111111111111111",
                "+1 555",
            ]
        )
    )
)
def test_unobfuscated_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_spans(text) if not span.disguised] == brute_force(
        text
    )


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = (
        f"🦜 one [dot] \N{SOFT HYPHEN}two, see {disguise}\N{ZERO WIDTH SPACE}, or not"
    )
    assert [(span.kind, text[span.start : span.end]) for span in find_spans(text)] == [
        (kind, disguise)
    ]


def test_no_false_positives_in_ordinary_prose():
    assert not find_spans(
        "Meet at noon. We are at example.com, one or two of us, plus 3 on the dot. Привет!"
    )


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*" \n_-[]()@.1aOléſı＠", *CUE_WORDS.split()])).map(
        "".join
    )
)
def test_deobfuscation_is_noop_when_pattern_does_not_match(text):
    assert (
        pc.match_substring_regex(pa.scalar(text), OBFUSCATION_PATTERN).as_py()
        or DeobfuscatedText(text).text == text
    )


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_prefix = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 "
    rows = [
        (1, None),
        (2, ""),
        (None, "+4111111111111111@example.com!"),
        (3, f"{long_prefix}x at y dot z"),
    ] * 2
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "[EMAIL]!", 2),
        (3, f"{long_prefix}[EMAIL]", 1),
    ] * 2
    actual = make_documents_df(spark, rows).select(
        "doc_id", redact_pii().alias("text"), detect_pii().alias("spans")
    )
    assert_same_rows(actual.selectExpr("doc_id", "text", "size(spans)"), expected)
    assert make_documents_df(spark, []).select(detect_pii()).collect() == []


def test_sample_corpus_spans_match_brute_force(spark):
    expected = []
    for doc in run_sql(
        "SELECT doc_id, text FROM documents", data_dir("sf0.01")
    ).to_pylist():
        spans = brute_force(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, data_dir("sf0.01")), expected)
