"""A lenient single-pass HTML parser that extracts visible text, title, links and meta tags."""

import re
from html import unescape
from typing import NamedTuple

# Block elements start a new line; table cells are separated by spaces.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table tr ul".split()
)
CELL_ELEMENTS = frozenset({"td", "th"})
# The attribute that holds the URL for each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unterminated constructs match to the end of the page, so the input is never rescanned.
_TAG_BODY_PATTERN = r"""(?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<hidden>script|style|template|title)(?=[\s/>])(?P<its>{_TAG_BODY_PATTERN})>?
        (?P<content>.*?)(?:</(?P=hidden)\b[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_page(html: str) -> Page:
    """Parse HTML into one line per block, collapsing whitespace. Link URLs are not resolved."""
    lines = [[]]
    title = None
    links = []
    metas = []
    position = 0
    for tag in _MARKUP_PATTERN.finditer(html):
        lines[-1].append(html[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or tag["hidden"] or "").lower()
        if name in BLOCK_ELEMENTS:
            lines.append([])
        elif name in CELL_ELEMENTS:
            lines[-1].append(" ")
        elif tag["closing"]:
            continue
        elif name == "title" and title is None:
            title = _normalize_text(tag["content"] or "")
        elif name == "meta":
            metas.append(_parse_attributes(tag))
        elif name in LINK_ATTRIBUTES and (
            url := _parse_attributes(tag).get(LINK_ATTRIBUTES[name])
        ):
            links.append(
                {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
            )
    lines[-1].append(html[position:])
    text = "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines)))
    return Page(text, title, links, metas)


def _parse_attributes(tag: re.Match) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(tag["attributes"] or tag["its"] or "")
    return {name.lower(): _normalize_text("".join(value)) for name, *value in matches}


def _normalize_text(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
    return " ".join(text.split())
