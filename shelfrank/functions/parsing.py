"""Number and date parsing for review fields. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'nan', 'inf', '4d' and '4f'.
_DECIMAL = r"\A *[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]++)? *\z"
_COUNT = r"\A[0-9]++([.][0-9]++)?K?\z"


def is_number(text: str) -> Column:
    """Check whether ``text`` is a finite decimal number, allowing leading and trailing spaces."""
    # Fast path: most ratings are a single digit and skip the regex.
    return F.expr(
        f"octet_length({text}) = 1 AND {text} BETWEEN '0' AND '9' "
        f"OR {text} RLIKE r'{_DECIMAL}' AND abs(try_cast({text} AS double)) < double('inf')"
    )


def parse_count(text: str, literal_k: bool = False) -> Column:
    """Parse a display-formatted count such as '317', '7,252', '3K' or '1.4K'.

    The K suffix multiplies by 1,000. With ``literal_k`` it is replaced by the characters '000'
    instead, which is the legacy behaviour and parses '1.4K' as 1.4.
    """
    cleaned_sql = f"trim(replace({text}, ',', ''))"
    k_replacement = "000" if literal_k else "e3"
    return F.expr(
        f"CASE WHEN {cleaned_sql} RLIKE r'{_COUNT}' "
        f"THEN try_cast(replace({cleaned_sql}, 'K', '{k_replacement}') AS double) END"
    )


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(period_number(timestamp, days=1).cast("int"))


def period_number(timestamp: str, days: int) -> Column:
    """Return the number of complete ``days``-day periods between the Unix epoch and a timestamp."""
    epoch_micros = f"unix_micros({timestamp})"
    period_micros = days_in_micros(days)
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {period_micros})) DIV {period_micros}"
    )


def days_in_micros(days: int) -> int:
    return days * 86_400_000_000
