"""Regex-based parsing of CSV file contents stored in a string column.

Spark's CSV reader applies one header to all files and cannot detect a file truncated inside a
quoted field, so files with their own headers are parsed with these patterns instead. Fields are
comma-delimited and may be double-quoted. Quotes are escaped by doubling, and an opening quote is
only recognized at the start of a field. All quantifiers are possessive, so long fields cause
neither backtracking nor stack overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_QUOTED_PREFIX}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf'\G((?:{_QUOTED_PREFIX}"|(?!")){_UNQUOTED_TEXT}),'
_QUOTED_FIELD = r'\A"((?:[^"]++|"")*+)"'
_UNCLOSED_QUOTE_RECORD = rf"\A(?:{_FIELD},)*+{_QUOTED_PREFIX}\z"
_RUNAWAY_FIELD = r'"(?:[^"\n]++|"")*+\n(?:[^"]++|"")*+"[^,]'
_RUNAWAY_QUOTE_RECORD = rf"\A(?:(?!{_RUNAWAY_FIELD}){_FIELD},)*+{_RUNAWAY_FIELD}"


def split_csv_records(text: str) -> Column:
    """Split CSV text into records, header first, skipping the byte-order mark and empty lines."""
    return F.expr(f"regexp_extract_all({text}, r'{_RECORD}', 1)")


def extract_csv_header(text: str) -> Column:
    """Return the first record of the CSV text, or '' if there is none."""
    return F.expr(f"regexp_extract({text}, r'{_RECORD}', 1)")


def parse_csv_fields(record: str) -> Column:
    """Split a record into fields and unquote them. A truncated quoted field is dropped."""
    return F.expr(f"""transform(
            regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA}', 1),
            field -> if(
                startswith(field, '"'),
                replace(regexp_replace(field, r'{_QUOTED_FIELD}', '$1'), '""', '"'),
                field))""")


def has_unclosed_quote(record: str) -> Column:
    return F.expr(f"{record} RLIKE r'{_UNCLOSED_QUOTE_RECORD}'")


def has_runaway_quote(record: str) -> Column:
    """Check whether a quoted value spans a line break and closes in the middle of a field.

    This happens when an unclosed quote is followed by a quoted field in a later record.
    """
    return F.expr(f"{record} RLIKE r'{_RUNAWAY_QUOTE_RECORD}'")
