"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors, decaying
with distance. An element's score is discounted by its link density. The top-scoring element is kept,
along with any siblings that continue its content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trade_lake.llm import frames, markup

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd address caption figcaption summary".split()
)
TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset("ul ol dl figure".split())
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article main section header div center details hgroup table thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)

# Elements and ARIA roles whose text is never part of an article.
NON_CONTENT_TAGS = frozenset(
    "template svg canvas object audio video nav menu aside footer dialog button select label fieldset".split()
)
NON_CONTENT_ROLES = frozenset(
    "navigation menu menubar banner complementary contentinfo search form dialog alertdialog alert".split()
)

# Class and id keywords that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(
    ("tr", "tbody", "tfoot"), {"td", "th", "tr"}
) | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Divisors applied to a paragraph's score as it propagates to its parent, grandparent and so on.
ANCESTOR_DIVISORS = (1, 2, 6, 9, 12)
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.7

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Set `text` by applying `html_to_main_text` to each row's full `html`.

    Null pages and pages without text produce an empty string. Rows are processed independently, without a
    shuffle, and other columns are preserved.
    """

    @arrow_udf("string")
    def extract_texts(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py()) for page in html_pages], pa.string()
        )

    frames.limit_arrow_batch_size(pages_df)
    return pages_df.withColumn("text", extract_texts(frames.sanitise_text("html")))


def html_to_main_text(html: str) -> str:
    """Return the article's blocks in document order, space-separated, with entities decoded and whitespace collapsed."""
    page = _Page(html)
    _mark_boilerplate(page.elements)
    paragraphs = [
        (block, text, link_length)
        for block, text, link_length in page.paragraphs
        if block.shows_text
    ]
    _score_elements(page.elements, paragraphs)
    top_candidate = max(page.elements, key=lambda element: element.score)
    if not top_candidate.score:
        return ""

    container = _find_article_container(top_candidate)
    for element in page.elements:
        if (
            element is container
            or element.parent is container.parent
            and _is_content_sibling(container, element)
        ):
            element.kept = True
        elif element.parent and element.parent.kept:
            element.kept = (
                element.tag in PARAGRAPH_TAGS | {"tr", "td", "th"}
                or element.link_density < MENU_LINK_DENSITY
            )
    return " ".join(text for block, text, _ in paragraphs if block.kept)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    words: frozenset[str] = frozenset()
    is_article: bool = False
    is_furniture: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    in_article: bool = False
    in_header: bool = False
    kept: bool = False
    length: int = 0
    link_length: int = 0
    points: float = 0

    @property
    def shows_text(self) -> bool:
        """Whether the element's text can be extracted. Excludes boilerplate and non-heading text in article headers."""
        return not self.is_furniture and (
            not self.in_header or self.tag in HEADING_TAGS
        )

    @property
    def link_density(self) -> float:
        return min(self.link_length / max(self.length, 1), 1)

    @property
    def score(self) -> float:
        """The content score: `points`, boosted if the markup indicates content and discounted by link density."""
        has_content_hint = self.points and (
            self.is_article or self.tag == "main" or self.words & CONTENT_KEYWORDS
        )
        weight = 4 if self.is_article and self.holds_headline else 1.5
        return (weight * self.points + 5 if has_content_hint else self.points) * (
            1 - self.link_density
        )


class _Page:
    """A parsed page, with block `elements` (parents first) and `paragraphs` as (element, text, link text length).

    Missing end tags are inferred as in a browser, and unmatched end tags are ignored.
    """

    def __init__(self, html: str) -> None:
        self.current = _Element("body", None)
        self.elements = [self.current]
        self.paragraphs: list[tuple[_Element, str, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.link_owner: _Element | None = None
        self.pending: list[str] = []
        self.pending_links = 0
        for token_type, value, attributes in markup.tokenize_html(html):
            if token_type == markup.START:
                self._start_tag(value, attributes)
            elif token_type == markup.END:
                self._end_tag(value)
            else:
                self._text(value)
        self._end_paragraph()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self.pending.append(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        # Ignore attributes inside <pre>, where classes such as "comment" are only for syntax highlighting.
        element = _build_element(tag, {} if self.open_tags["pre"] else attributes)
        if (
            tag in BLOCK_TAGS
            or tag == "form"
            or element.is_furniture
            or self.open_tags[tag]
        ):
            while (
                self.current.tag in _IMPLIED_END_TAGS.get(tag, ())
                or self.current.tag == "p"
                and tag in BLOCK_TAGS
            ):
                self._end_element()
            self._end_paragraph()
            element.parent, self.current = self.current, element
            self.elements.append(element)
            self.open_tags[tag] += 1
        if tag == "a" and "href" in attributes:
            self.link_owner = self.current

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_owner = None
        if self.open_tags[tag]:
            while self._end_element() != tag:
                pass
        elif tag in ("p", "br"):
            self.pending.append(" ")

    def _text(self, data: str) -> None:
        self.pending.append(data)
        if self.link_owner:
            self.pending_links += len(data.strip())

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            self.paragraphs.append((self.current, text, self.pending_links))
        self.pending, self.pending_links = [], 0

    def _end_element(self) -> str:
        self._end_paragraph()
        closed_element, self.current = self.current, self.current.parent
        self.open_tags[closed_element.tag] -= 1
        if self.link_owner is closed_element:
            self.link_owner = None
        return closed_element.tag


def _build_element(tag: str, attributes: dict[str, str]) -> _Element:
    element = _Element(
        tag, None, is_article=tag == "article", is_furniture=tag in NON_CONTENT_TAGS
    )
    element.holds_main, element.holds_headline = tag == "main", tag == "h1"
    if attributes:
        class_words, id_words = (
            _NAME_WORD_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", attributes.get(key, ""))
            )
            for key in ("class", "id")
        )
        # Heading ids and long section ids are title slugs, so they say nothing about the layout.
        is_title_slug = tag in HEADING_TAGS or tag == "section" and len(id_words) > 2
        element.words = frozenset(
            map(str.lower, class_words if is_title_slug else class_words + id_words)
        )
        element.is_article |= (
            attributes.get("itemprop") == "articleBody"
            or attributes.get("role") == "article"
        )
        element.holds_main |= attributes.get("role") == "main"
        element.is_furniture |= bool(
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in NON_CONTENT_ROLES
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (
                tag not in BLOCK_TAGS
                and tag != "form"
                and element.words & BOILERPLATE_KEYWORDS
            )
        )
    return element


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Forms and elements with a furniture word are furniture, unless they wrap the page's main content."""
    for element in reversed(elements[1:]):
        is_content = (
            element.is_article
            or element.words & CONTENT_KEYWORDS
            and "header" not in element.words
        )
        if element.holds_headline and (is_content or element.tag == "form"):
            element.holds_main = True
        if not element.is_furniture:
            element.parent.holds_main |= element.holds_main
            element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        parent = element.parent
        is_header = (
            "header" in (element.tag, *element.words)
            and not element.holds_main
            and element.tag not in HEADING_TAGS
        )
        is_likely_boilerplate = (
            element.tag == "form" or bool(element.words & BOILERPLATE_KEYWORDS)
        ) and not element.holds_main
        element.in_article = parent.in_article or element.is_article
        element.in_header = parent.in_header or is_header
        element.is_furniture |= (
            parent.is_furniture
            or is_likely_boilerplate
            or (is_header and not parent.in_article)
        )


def _score_elements(
    elements: list[_Element], paragraphs: list[tuple[_Element, str, int]]
) -> None:
    for block, text, link_length in paragraphs:
        block.length += len(text)
        block.link_length += link_length
        points = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        ancestor = block.parent if block.tag in PARAGRAPH_TAGS else block
        for divisor in ANCESTOR_DIVISORS:
            if ancestor:
                ancestor.points += points / divisor
                ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.link_length += element.link_length


def _find_article_container(candidate: _Element) -> _Element:
    """Return the outermost article enclosing `candidate`.

    If there is none, walk up while the element is a text block, is a nested section or holds all its parent's text.
    """
    while parent := candidate.parent:
        is_fragment = (
            candidate.tag in TEXT_BLOCK_TAGS
            or candidate.tag == parent.tag == "section"
            or candidate.length == parent.length
        )
        if not (parent.in_article if candidate.in_article else is_fragment):
            break
        candidate = parent
    return candidate


def _is_content_sibling(container: _Element, sibling: _Element) -> bool:
    """Return whether a sibling is main content, based on its score, markup similarity and link density."""
    meets_score_threshold = sibling.score >= max(
        SIBLING_POINTS, SIBLING_SHARE * container.score
    )
    if container.is_article:
        return sibling.is_article and meets_score_threshold
    has_same_keywords = bool(sibling.words) and sibling.words == container.words
    is_text = (
        sibling.tag in TEXT_BLOCK_TAGS
        or sibling.tag == container.tag
        and (has_same_keywords or sibling.tag == "section")
    )
    return (
        meets_score_threshold or is_text and sibling.link_density < PROSE_LINK_DENSITY
    )
