"""A chat template that delimits every turn, so its output can be parsed back losslessly."""

import re
from collections.abc import Iterator, Sequence

# Control strings: the beginning-of-sequence token, delimiters for known roles, and fallback delimiters for other roles.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
TEXT_END = "[/TEXT]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    ROLE,
    TEXT,
    TEXT_END,
)

# Brackets occur only at the ends of control strings, so a match cannot span the boundary between text and a delimiter.
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Double every backslash and insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Render a conversation of (role, text) turns as a single string."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE + escape(role) + TEXT,
            TEXT_END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) turns from `render` output, or any slice of complete turns, by splitting on control strings."""
    parts = _CONTROL_PATTERN.split(formatted)
    for i in range(1, len(parts), 2):
        if parts[i] in _ROLE_BY_DELIMITER:
            yield _ROLE_BY_DELIMITER[parts[i]], unescape(parts[i + 1])
        elif parts[i] == TEXT:
            yield unescape(parts[i - 1]), unescape(parts[i + 1])
