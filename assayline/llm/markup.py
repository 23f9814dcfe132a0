"""Extract the title, visible text, links and meta tags from an HTML page in one linear pass."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Raw text elements are not parsed as markup, and inline elements do not start a new line.
RAW_TEXT_TAGS = "script style template title".split()
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strong sub sup time u var wbr".split()
)
# Maps each tag to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed comments, tags and quotes match to the end of the input, so nothing is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
OVERLONG_ENTITY_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass
class Page:
    """Content, metadata and links of a parsed HTML page. Relative URLs are not resolved."""

    title: str | None = None
    language: str | None = None
    text: str = ""
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse HTML into a ``Page``, tolerating malformed markup. Each text block becomes one line."""
    page, text_parts, pos = Page(), [], 0
    open_link, link_text_start = None, 0
    while tag_match := MARKUP_PATTERN.search(html, pos):
        text_parts.append(html[pos : tag_match.start()].replace("\n", " "))
        pos = tag_match.end()
        closing, name, attributes = tag_match.groups("")
        name = name.lower()
        if name and name not in INLINE_TAGS:
            text_parts.append("\n")
        if name == "a" and open_link:
            open_link["text"], open_link = (
                _normalize_text("".join(text_parts[link_text_start:])),
                None,
            )
        if closing:
            continue
        if name in LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[name])
        ):
            page.links.append(
                {"path": f"{name.upper()}@/{LINK_ATTRIBUTES[name]}", "url": url}
            )
            if name == "a":
                open_link = page.links[-1]
                link_text_start = len(text_parts)
        elif name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif name == "html":
            page.language = page.language or _parse_attributes(attributes).get("lang")
        if name in RAW_TEXT_END_PATTERNS:
            end_match = RAW_TEXT_END_PATTERNS[name].search(html, pos)
            content_start = pos
            pos = end_match.start() if end_match else len(html)
            if name == "title" and page.title is None:
                page.title = _normalize_text(html[content_start:pos])
    text_parts.append(html[pos:].replace("\n", " "))
    lines = map(_normalize_text, filter(None, "".join(text_parts).split("\n")))
    page.text = "\n".join(filter(None, lines))
    return page


def _unescape_entities(text: str) -> str:
    return (
        unescape(OVERLONG_ENTITY_PATTERN.sub("&#xFFFD;", text)) if "&" in text else text
    )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    attributes = {}
    for name, *values in ATTRIBUTE_PATTERN.findall(text):
        attributes.setdefault(name.lower(), _unescape_entities("".join(values)))
    return attributes
