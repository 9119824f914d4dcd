"""Main text extraction for a single page, given the subtrees that recur across its site.

Recurrence alone gives both false negatives and false positives: a small site may show an ad only once, and articles
may share lines. The page's markup is therefore used as a second signal, to protect article prose and to detect
boilerplate that does not recur.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from itertools import compress

from costlake.llm.html_tree import BLOCK_TAGS, CONTAINER_TAGS, PROSE_TAGS, Element, Page

# Tags, and words in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_MAIN_ROLE_PATTERN = re.compile(r"""role\s*=\s*["']?main\b""", re.IGNORECASE)
_RECURRING_PROSE_WEIGHT = 0.1
_HEADLINE_CONTAINER_WEIGHT = 10
_PARAGRAPH_CHARS = 40


def subtree_digests(page: Page) -> set[int]:
    """Return the digests of the page's block elements that contain text."""
    return {element.digest for element in page.elements if element.tag in BLOCK_TAGS}


def content_digest(page: Page) -> int:
    """Return a deduplication hash: the digest of the largest ``<article>``, or of the whole page if there is none."""
    articles = (element for element in page.elements if element.tag == "article")
    return max(articles, key=lambda article: article.chars, default=page.root).digest


def extract_main_text(
    page: Page, recurring: Container[int], sitewide: Container[int], use_markup: bool
) -> tuple[str, int, int]:
    """Return the main text and the character counts removed by template detection and then by markup rules.

    ``recurring`` subtrees are removed, but article prose is removed only if it is ``sitewide``.
    """
    keep_mask = bytearray(b"\1") * len(page.pieces)
    boilerplate = list(_find_boilerplate(page)) if use_markup else []
    visible = _filter_outside(page.elements, boilerplate)
    body = _find_body(visible, recurring, sitewide)
    regions = _find_content_regions(visible, body) if use_markup else []
    prose = _find_prose(visible, [body, *regions], recurring)
    protected = _with_ancestors([body, *regions])

    def is_template(element: Element) -> bool:
        template_digests = (
            sitewide if element.tag == "h1" or element in prose else recurring
        )
        return element.digest in template_digests and element not in protected

    def remove(spans: Iterable[tuple[int, int]]) -> int:
        chars_before = sum(map(len, compress(page.pieces, keep_mask)))
        for start, end in spans:
            keep_mask[start:end] = bytes(end - start)
        return chars_before - sum(map(len, compress(page.pieces, keep_mask)))

    template_chars = remove(
        (el.start, el.end)
        for el in _filter_outermost(filter(is_template, page.elements))
    )
    bounds = (
        [
            0,
            *(pos for region in regions for pos in (region.start, region.end)),
            len(keep_mask),
        ]
        if regions
        else []
    )
    boilerplate += _find_link_containers(visible) if use_markup else ()
    boilerplate_chars = remove(
        [*((el.start, el.end) for el in boilerplate), *zip(bounds[::2], bounds[1::2])]
    )
    text = "".join(
        piece for piece, keep in zip(page.pieces, keep_mask) if keep or piece == " "
    )
    return " ".join(text.split()), template_chars, boilerplate_chars


def _find_boilerplate(page: Page) -> Iterator[Element]:
    """Return the outermost elements marked as boilerplate or hidden, excluding article wrappers and headers."""
    h1_ancestors = _with_ancestors(_filter_by_tag(page.elements, "h1"))
    articles = _filter_by_tag(page.elements, "article")
    mains = list(filter(_is_main, page.elements))
    lead_articles = sorted(
        filter(h1_ancestors.__contains__, articles), key=lambda article: -article.chars
    )[:1]
    wrappers = _with_ancestors([*mains, *lead_articles]) or {
        el for el in h1_ancestors if 2 * el.chars > page.root.chars
    }
    header_exempt = {
        *_filter_inside(page.elements, articles),
        *h1_ancestors.intersection(_filter_inside(page.elements, mains)),
    }

    def is_boilerplate(element: Element) -> bool:
        words = {
            word.lower()
            for name in _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
            for word in _NAME_WORD_PATTERN.findall(name)
        }
        markers = (words & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)
        if element in header_exempt or words & ARTICLE_WORDS:
            markers -= {"header"}
        return (
            bool(markers or _HIDDEN_PATTERN.search(element.attributes))
            and element not in wrappers
        )

    candidates = (
        element
        for element in page.elements
        if element.attributes or element.tag in BOILERPLATE_TAGS
    )
    return _filter_outermost(filter(is_boilerplate, candidates))


def _find_body(
    visible: list[Element], recurring: Container[int], sitewide: Container[int]
) -> Element | None:
    """Return the container with the highest prose score, searching within marked articles if there are any.

    Recurring prose is down-weighted, and prose directly under a headline is boosted.
    """
    articles = _find_marked_articles(visible)
    headline_blocks = {el.parent.block for el in _find_headlines(visible)}
    # In a table-based layout, the cell with the headline counts as a container.
    roots = {*articles, *headline_blocks}
    containers: dict[Element, Element] = {}
    for element in visible:
        outer = element.parent.block
        containers[element] = (
            containers.get(outer, outer)
            if element.tag in PROSE_TAGS and element not in roots
            else element
        )
    scores, paragraph_counts = Counter(), Counter()
    for element in _filter_inside(visible, articles) if articles else visible:
        if (
            element.prose_chars
            and element.digest not in sitewide
            and element.tag != "h1"
        ):
            container = (
                element.parent.block
                if element.tag == "div" and element not in roots
                else containers[element]
            )
            scores[container] += element.prose_chars * (
                _RECURRING_PROSE_WEIGHT if element.digest in recurring else 1
            )
            paragraph_counts[container] += element.prose_chars >= _PARAGRAPH_CHARS
    # A single paragraph under a headline may be just a summary, with the article body in a separate container.
    boosted = {
        container for container in headline_blocks if paragraph_counts[container] > 1
    }
    return max(
        scores,
        key=lambda el: scores[el]
        * (_HEADLINE_CONTAINER_WEIGHT if el in boosted else 1),
        default=None,
    )


def _find_marked_articles(visible: list[Element]) -> list[Element]:
    """Return the outermost articles, preferring those with a headline and falling back to the main element."""
    articles = list(_filter_outermost(_filter_by_tag(visible, "article")))
    h1_ancestors = _with_ancestors(_filter_by_tag(visible, "h1"))
    # Treat short articles as teasers when they appear next to text that has its own headline.
    are_teasers = h1_ancestors and 4 * sum(el.chars for el in articles) < sum(
        el.prose_chars for el in visible
    )
    selected = list(filter(h1_ancestors.__contains__, articles)) or (
        [] if are_teasers else articles
    )
    return selected or list(_filter_outermost(filter(_is_main, visible)))


def _find_content_regions(
    visible: list[Element], body: Element | None
) -> list[Element]:
    """Return the regions that bound the main content, in document order, or an empty list if undetermined."""
    articles = _find_marked_articles(visible)
    region = articles[0] if articles and articles[0].tag == "article" else body
    candidates = _filter_by_tag(visible, "h1") if articles else _find_headlines(visible)
    headlines = [
        headline for headline in candidates if region and headline.start < region.end
    ]
    if not headlines:
        return articles
    if region in articles:
        return articles if region.holds(headlines[-1]) else [headlines[-1], *articles]
    while not region.holds(headlines[-1]):
        region = region.parent
    return articles if articles and region.holds(articles[0]) else [region]


def _find_prose(
    elements: list[Element], roots: list[Element], recurring: Container[int]
) -> set[Element]:
    """Return ``roots`` and the prose elements under them.

    A container with attributes is included only if it, or a sibling with the same tag and attributes, does not recur.
    """
    prose = set(roots)
    non_recurring = {
        (el.parent, el.tag, el.attributes)
        for el in elements
        if el.digest not in recurring
    }
    for element in elements:
        is_plain = element.tag not in CONTAINER_TAGS or not element.attributes
        if element.parent in prose and (
            is_plain
            or (element.parent, element.tag, element.attributes) in non_recurring
        ):
            prose.add(element)
    return prose


def _find_link_containers(visible: list[Element]) -> Iterator[Element]:
    """Return the outermost link-only containers, which are treated as menus regardless of class or id."""
    prose_ancestors = _with_ancestors(
        el for el in visible if el.prose_chars or el.tag == "h1"
    )
    return _filter_outermost(
        el for el in visible if el.tag in CONTAINER_TAGS and el not in prose_ancestors
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or (
        "main" in element.attributes
        and bool(_MAIN_ROLE_PATTERN.search(element.attributes))
    )


def _find_headlines(elements: list[Element]) -> list[Element]:
    return _filter_by_tag(elements, "h1") or _filter_by_tag(elements, "h2")[:1]


def _filter_by_tag(elements: list[Element], tag: str) -> list[Element]:
    return [element for element in elements if element.tag == tag]


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return the elements and all of their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _filter_outermost(elements: Iterable[Element]) -> Iterator[Element]:
    last_end = 0
    for element in elements:
        if element.start >= last_end:
            last_end = element.end
            yield element


def _filter_inside(elements: list[Element], roots: list[Element]) -> list[Element]:
    included = set(roots)
    for element in elements:
        if element.parent in included:
            included.add(element)
    return [element for element in elements if element in included]


def _filter_outside(elements: list[Element], roots: list[Element]) -> list[Element]:
    excluded = set(_filter_inside(elements, roots))
    return [element for element in elements if element not in excluded]
