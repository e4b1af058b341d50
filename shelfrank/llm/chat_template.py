"""Chat template: turn delimiters, and escaping that prevents delimiter injection from message text."""

from __future__ import annotations

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name goes between the first two delimiters.
_OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TURN]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *_OTHER_ROLE_DELIMITERS,
)

_CONTROL_PATTERN = re.compile("({})".format("|".join(map(re.escape, CONTROL_STRINGS))))
_CONTROL_LOOKBEHIND = "|".join(
    f"(?<={re.escape(control)})" for control in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(rf"\\|[\]>](?:{_CONTROL_LOOKBEHIND})")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Insert a backslash before every backslash and before the last character of every control string."""
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the opening delimiter, escaped text and closing delimiter of a turn."""
    opening, closing = ROLE_DELIMITERS.get(role) or (
        f"{_OTHER_ROLE_DELIMITERS[0]}{escape(role)}{_OTHER_ROLE_DELIMITERS[1]}",
        _OTHER_ROLE_DELIMITERS[2],
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(formatted)
    custom_role = ""
    for delimiter, text in zip(parts[1::2], parts[2::2]):
        if delimiter == _OTHER_ROLE_DELIMITERS[0]:
            custom_role = unescape(text)
        elif delimiter == _OTHER_ROLE_DELIMITERS[1] or delimiter in _ROLE_BY_DELIMITER:
            yield _ROLE_BY_DELIMITER.get(delimiter, custom_role), unescape(text)
