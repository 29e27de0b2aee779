"""Extract the main text of web pages using composite text density.

Each element's density is its characters per tag, penalized by its proportion of link text and link
tags. The container with the highest sum of child densities is the top content candidate, and the
minimum density on its path to the body is the threshold for other elements. See Sun, Song and
Liao, "DOM Based Content Extraction via Text Density" (2011).

Density alone cannot distinguish a long user comment or notice from an article, so boilerplate
identifiable by tag, role, class or structure is removed before scoring.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import Columns, as_list, map_slices, sanitize_text

# HTML tags, grouped by their effect on text structure.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_NO_HEADING_LEVEL = 7
_HEADING_TAGS = set(_HEADING_LEVELS)
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre address caption figcaption summary hr".split()
)
_STRUCTURED_CONTENT_TAGS = set(
    "blockquote ul ol li dl dt dd figure details table thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = set("body main article section div td form center".split())
_LAYOUT_TAGS = set("nav aside header footer menu dialog fieldset".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _STRUCTURED_CONTENT_TAGS | _CONTAINER_TAGS | _LAYOUT_TAGS
)
_IGNORED_TAGS = set(
    "title script style noscript template svg iframe object canvas audio video "
    "button select textarea label".split()
)
# Optional end tags: start tag -> (open tags it closes, scope tags that prevent this if nearer).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(nav|navbar|navigation|menu|menubar|breadcrumb|pagination|pager|masthead|header"
    r"|topbar|footer|contentinfo|sidebar|aside|complementary|widget|related|recommended|share"
    r"|sharing|social|cookie|consent|gdpr|notice|alert|banner|modal|popup|dialog|newsletter"
    r"|subscribe|signup|login|search|ad|advert|advertisement|advertising|sponsor|sponsored|promo"
    r"|comment|commentlist|reply|replies|discussion|copyright)s?(?![a-z])"
)
# False positives for the boilerplate keywords, such as `has-sidebar` or `entry-header`.
_BOILERPLATE_EXEMPT_PATTERN = re.compile(
    r"\b(has|with|no|category|tag)[-_]\S+|(post|entry|article|story)[-_ ]+header"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_THREAD_IGNORED_TAGS = _HEADING_TAGS | {"form"}
_BYLINE_TAGS = {"h4", "h5", "h6"}
_MAX_LABEL_CHARS = 50
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False)
class _Element:
    tag: str
    parent: Self | None
    attributes: dict[str, str | None]
    content: list[Self | str] = field(default_factory=list)
    in_article: bool = False
    holds_title: bool = False
    follows_story: bool = False
    is_dropped: bool = False
    level: int = _NO_HEADING_LEVEL
    blocks: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def children(self) -> Iterator[Self]:
        return (
            node
            for node in self.content
            if not isinstance(node, str) and not node.is_dropped
        )

    def has_text(self) -> bool:
        return self.chars - self.link_chars > 4 * _MAX_LABEL_CHARS

    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    def path_to_body(self) -> Iterator[Self]:
        element = self
        while element:
            yield element
            element = element.parent


class _TreeBuilder(HTMLParser):
    """Builds the element tree in document order, handling missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("body", None, {})]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > scope_depth:
                self.handle_endtag(self._open[close_depth].tag)
        parent = self._open[-1]
        in_article = parent.in_article or tag in ("article", "main")
        element = _Element(tag, parent, dict(attrs), in_article=in_article)
        parent.content.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Treat `<![...>` as a comment, as browsers do; the base class may raise on it.
        return self.parse_bogus_comment(i, report)

    def _depth(self, tag: str) -> int:
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply `main_text` to `html` and return `page_id`, `url`, `text` and `n_chars`.

    Pages that are null, empty or have no article yield an empty string. Each input row produces one
    output row, including duplicates and rows with null fields. Other columns are ignored. No
    shuffle is required.
    """

    def extract(batch: pa.RecordBatch) -> Columns:
        return [
            batch["page_id"],
            batch["url"],
            [main_text(html) for html in as_list(batch["html"])],
        ]

    sanitized_pages = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html")
    )
    texts = map_slices(
        sanitized_pages, extract, "page_id long, url string, text string", text="html"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the article's text blocks in order, one per line, separated by blank lines."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    body = builder.elements[0]
    _compute_element_stats(builder.elements)
    _annotate_outline(builder.elements)
    for element in builder.elements[1:]:
        element.is_dropped = element.parent.is_dropped or _is_boilerplate(element, body)
    elements = [element for element in builder.elements if not element.is_dropped]
    _compute_element_stats(elements)
    for element in elements:
        element.density = _composite_density(element, body)
        if element.parent:
            element.parent.density_sum += element.density

    content_roots = list(
        filter(_is_titled_article, elements)
    ) or _find_semantic_content(elements)
    scope = {max(content_roots, key=lambda element: element.density_sum, default=body)}
    scope.update(element for element in elements if element.parent in scope)
    containers = (
        e for e in reversed(elements) if e.tag in _CONTAINER_TAGS and e in scope
    )
    top_candidate = max(
        containers,
        key=lambda element: element.density_sum + _direct_text_density(element, body),
    )
    threshold = min(element.density for element in top_candidate.path_to_body())

    def is_link_list(element: _Element) -> bool:
        is_group = element.tag in _CONTAINER_TAGS - {"td"} or element.tag in (
            "ul",
            "ol",
            "table",
        )
        return is_group and element.density < threshold and element.is_mostly_links()

    parts = _find_article_parts(top_candidate, threshold)
    return "\n\n".join(
        block for part in parts for block in _iter_text_blocks(part, is_link_list)
    )


def _count_direct_chars(element: _Element) -> int:
    return sum(len(node.strip()) for node in element.content if isinstance(node, str))


def _compute_element_stats(elements: list[_Element]) -> None:
    """Count the characters, tags, links and text blocks in each element, bottom-up."""
    for element in reversed(elements):
        element.chars = _count_direct_chars(element)
        element.blocks = element.tags = element.link_chars = element.link_tags = 0
        element.holds_title = element.tag in ("h1", "main")
        for child in element.children():
            if child.tag not in _IGNORED_TAGS:
                element.blocks += child.blocks
                element.chars += child.chars
                element.tags += child.tags + 1
                element.link_chars += child.link_chars
                element.link_tags += child.link_tags + (child.tag == "a")
                element.holds_title |= child.holds_title
        if element.tag in _BLOCK_TAGS and element.chars:
            element.blocks = max(element.blocks, 1)
        if element.tag == "a" and "href" in element.attributes:
            element.link_chars = element.chars


def _annotate_outline(elements: list[_Element]) -> None:
    """Set each element's top heading level and flag lower-ranked siblings that follow an article.

    An article has its own title and paragraphs. A heading that does not outrank an earlier one is
    treated as a section heading.
    """
    for element in reversed(elements):
        element.level, article_level = (
            _HEADING_LEVELS.get(element.tag, _NO_HEADING_LEVEL),
            _NO_HEADING_LEVEL,
        )
        for child in element.children():
            child.follows_story = child.level > article_level
            if child.level <= element.level:
                has_title = child.level < min(element.level, _HEADING_LEVELS["h3"])
                is_article = has_title and child.blocks > 2 and child.has_text()
                element.level, article_level = child.level, (
                    child.level if is_article else _NO_HEADING_LEVEL
                )


def _is_boilerplate(element: _Element, body: _Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if element.tag in _IGNORED_TAGS or is_hidden:
        return True
    if element.parent.tag in ("pre", "code") or (
        element.holds_title and element.in_article
    ):
        return False
    if element.parent.tag == "header" or element.tag in _LAYOUT_TAGS:
        return True
    # A wrapper around most of the page may be a form, or be named after an adjacent sidebar.
    if (
        element.holds_title or element.tag == "form"
    ) and 2 * element.chars > body.chars:
        return False
    # Ignore a heading's id, since it is derived from the heading text.
    attr_names = (
        ("class", "role") if element.tag in _HEADING_TAGS else ("class", "id", "role")
    )
    attr_text = (
        " ".join(attributes.get(name) or "" for name in attr_names)
        if attributes
        else ""
    )
    keyword_match = attr_text and _BOILERPLATE_PATTERN.search(
        _BOILERPLATE_EXEMPT_PATTERN.sub(
            "", _CAMEL_CASE_BOUNDARY.sub(" ", attr_text).lower()
        )
    )
    return element.tag == "form" or bool(keyword_match) or _is_comment_thread(element)


def _is_comment_thread(element: _Element) -> bool:
    """Check whether the element consists of posts, each a short label (e.g. an author) plus text.

    Article sections have the same structure, so a heading counts as a label only after the article.
    """

    def is_post(post: _Element) -> bool:
        label, *post_body = [child for child in post.children() if child.chars] or [
            post
        ]
        is_byline = (
            label.tag in _BYLINE_TAGS
            and element.follows_story
            and not element.in_article
        )
        is_author = label.tag not in _PARAGRAPH_TAGS or label.link_tags or is_byline
        is_label = label.chars <= _MAX_LABEL_CHARS and is_author
        return (
            post.tag in ("div", "li", "article")
            and is_label
            and any(e.blocks for e in post_body)
        )

    if element.blocks < 2 or element.holds_title:
        return False
    posts = [
        child
        for child in element.children()
        if child.chars and child.tag not in _THREAD_IGNORED_TAGS
    ]
    return len(posts) > 1 and all(map(is_post, posts))


def _is_titled_article(element: _Element) -> bool:
    """Check whether the container is headed by the page title, marking it as the main content."""
    if element.tag not in _CONTAINER_TAGS or not element.holds_title:
        return False
    has_h1_child = any(child.tag == "h1" for child in element.children())
    return element.tag == "article" or (has_h1_child and element.has_text())


def _find_semantic_content(elements: list[_Element]) -> list[_Element]:
    """Find `main` elements or a single `article`; the fallback when there is no titled article."""
    candidates = [
        element
        for element in elements
        if element.chars and not element.is_mostly_links()
    ]
    main_elements = [
        e for e in candidates if "main" in (e.tag, e.attributes.get("role"))
    ]
    articles = [
        e for e in candidates if e.tag == "article" and e.chars > 4 * _MAX_LABEL_CHARS
    ]
    return main_elements or (articles if len(articles) == 1 else [])


def _composite_density(element: _Element, body: _Element) -> float:
    chars = element.chars
    link_chars = element.link_chars
    if not chars:
        return 0.0
    tags = max(element.tags, 1)
    link_weight = chars / max(chars - link_chars, 1) * max(link_chars, 1)
    link_weight += body.link_chars / body.chars * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(element.link_tags, 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_weight + math.e))


def _direct_text_density(container: _Element, body: _Element) -> float:
    """Compute the density of a container's direct text, treating it as an extra child."""
    return _composite_density(
        _Element("p", container, {}, chars=_count_direct_chars(container)), body
    )


def _find_article_parts(candidate: _Element, threshold: float) -> list[_Element]:
    """Return the candidate's full article and any similar siblings that meet the threshold."""
    # The density sum peaks at the parent of an element that has nearly all the text in few tags.
    while not _count_direct_chars(candidate) and not any(
        child.tag in _PARAGRAPH_TAGS for child in candidate.children()
    ):
        densest_child = max(
            candidate.children(), key=lambda child: child.density, default=None
        )
        if (
            not densest_child
            or densest_child.tag not in _CONTAINER_TAGS
            or densest_child.density < threshold
        ):
            break
        # Treat a single-block child as a paragraph, unless it is a sibling of the page navigation.
        is_page_level = not candidate.parent or any(
            child.is_mostly_links() for child in candidate.children()
        )
        if densest_child.blocks == 1 and not is_page_level:
            break
        candidate = densest_child
    article = next(
        (
            ancestor
            for ancestor in candidate.path_to_body()
            if ancestor.tag == "article"
        ),
        candidate,
    )
    while (
        article.tag != "article"
        and article.parent
        and _parent_extends_article(article.parent, article)
    ):
        article = article.parent
    if not article.parent or article.tag == "article":
        return [article]
    include_siblings = article.tag == "section" or article.attributes.get("class")
    return [
        sibling
        for sibling in article.parent.children()
        if sibling is article
        or (
            include_siblings
            and _element_signature(sibling) == _element_signature(article)
            and sibling.density >= threshold
        )
    ]


def _element_signature(element: _Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _parent_extends_article(parent: _Element, article: _Element) -> bool:
    """Check whether the parent only wraps the article, or adds its title or lead paragraph."""
    if parent.chars == article.chars:
        return True
    content_children = [
        child
        for child in parent.children()
        if child.chars and not child.is_mostly_links()
    ]
    has_title = any(child.tag == "h1" for child in content_children)
    has_lead = parent.parent and any(
        c.tag in _PARAGRAPH_TAGS or c.holds_title for c in content_children
    )
    return not article.holds_title and bool(
        parent.tag == "main" or has_title or has_lead
    )


def _iter_text_blocks(
    root: _Element, should_skip: Callable[[_Element], bool]
) -> Iterator[str]:
    """Yield the text of each block under the root, with whitespace collapsed."""
    fragments: list[str | None] = []
    stack: list[_Element | str | None] = root.content[::-1]
    while stack:
        node = stack.pop()
        if not isinstance(node, _Element):
            fragments.append(node)
            continue
        separator = None if node.tag in _BLOCK_TAGS else " " * (node.tag == "br")
        child_nodes = [] if node.is_dropped or should_skip(node) else node.content[::-1]
        stack += [separator, *child_nodes, separator]
    for is_text, group in groupby(fragments, key=lambda fragment: fragment is not None):
        if is_text and (block := " ".join("".join(group).split())):
            yield block
