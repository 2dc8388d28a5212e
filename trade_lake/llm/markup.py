"""Tokenize HTML into tags and text.

Python's built-in parser raises errors on some malformed pages and takes quadratic time on others. Here, as in a
browser, an unclosed comment or tag extends to the end of the input, so every page is parsed in a single pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

# Elements whose content, up to the end tag, is not parsed as markup.
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "noframes",
    "iframe",
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !-- (?: -?> | .*? (?:--!?>|\Z) )
        | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<rest> (?: =\s*+ (?:"[^"]*+"?|'[^']*+'?) | [^>] )*+ ) >?
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield (token type, lowercase tag name or decoded text, attributes), skipping the content of raw text elements."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(html[pos : match.start()]), {}
        pos, (is_end_tag, tag, attr_text) = match.end(), match.groups("")
        tag = tag.lower()
        if tag and not is_end_tag:
            yield START, tag, {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE_PATTERN.findall(attr_text)
            }
        if is_end_tag or attr_text == "/" or attr_text.endswith((" /", '"/', "'/")):
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    yield TEXT, _decode_entities(html[pos:]), {}


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
