"""A chat template and its parser. Control strings in the text are escaped to prevent injection."""

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


START = "<s>"
# Opening and closing tags for each role. Other roles are named between ROLE_START and ROLE_END.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    START,
    *sum(ROLE_DELIMITERS.values(), ()),
    ROLE_START,
    ROLE_END,
    TURN_END,
)

_ROLE_BY_OPENING_TAG = {
    opening_tag: role for role, (opening_tag, _) in ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*(?:{'|'.join(re.escape(s[1:]) for s in CONTROL_STRINGS)}))"
)
_ESCAPE_PATTERN = re.compile(rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}")


def escape(text: str) -> str:
    r"""Escape control strings only: `[INST]` becomes `[\INST]`, which becomes `[\\INST]`, etc."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text) if "[" in text or "<" in text else text


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    parts = [START]
    for role, text in turns:
        opening_tag, closing_tag = ROLE_DELIMITERS.get(role) or (
            ROLE_START + escape(role) + ROLE_END,
            TURN_END,
        )
        parts += opening_tag, escape(text), closing_tag
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into the original turns."""
    _, *parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for tag, content in zip(parts[::2], map(unescape, parts[1::2])):
        if tag == ROLE_START:
            custom_role = content
        elif tag == ROLE_END or tag in _ROLE_BY_OPENING_TAG:
            turns.append(Turn(_ROLE_BY_OPENING_TAG.get(tag, custom_role), content))
    return turns
