"""Flatten an HTML page into text blocks and compute their metrics, in a single pass that tolerates malformed markup.

This module only extracts features; it does not filter blocks. Sites name their elements inconsistently, so each
name-based role is reported with statistics on the element's content, and the classifier learns when to trust it.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Roles inferred from markup, ordered from most likely boilerplate ("furniture") to most likely main content.
ROLES = ("furniture", "suspect", "frame", "column", "article")

BLOCK_METRICS = (
    *("words", "link_density", "tag_kind"),
    *("group_link_density", "group_heading", "fullness", "title_apart", "title_focus"),
    *(f"{role}_{metric}" for role in ROLES for metric in ("share", "heading")),
    *("suspect_words", "suspect_is_section", "innermost_role", "untitled_role"),
    *("article_elsewhere", "past_article", "title_elsewhere"),
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+) (?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_SUFFIX_PATTERN = re.compile(
    r"(?:area|bar|block|body|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Thai, kana and Chinese are written without spaces, so every two characters count as one word.
_UNSPACED_SCRIPT_PATTERN = re.compile("[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2}")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(?=\d)(\d{1,8})\d*")

# Tag categories, based on the HTML standard.
_NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "tr": {"tr"},
}
_CONTAINER_TAGS = set(
    "article aside body div footer form header main nav section td".split()
)
_CODE_TAGS = {"code", "pre"}
_PERIPHERAL_TAGS = {"aside", "dialog", "footer", "nav"}
_LIST_ITEM, _PARAGRAPH, _HEADING, _MAIN_HEADING = range(1, 5)
_TAG_KINDS = {
    "li": _LIST_ITEM,
    **dict.fromkeys(["p", "pre", "blockquote"], _PARAGRAPH),
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], _HEADING),
    "h1": _MAIN_HEADING,
}

# Tag names and keywords in class names, IDs and ARIA roles, grouped by the role they suggest. "suspect" keywords
# are ambiguous because they are also common topics, and "frame" elements may wrap a title or the entire page.
_NAMES_BY_ROLE = {
    "furniture": """ad ads adsbygoogle adsense adv advert advertisement adverts aside breadcrumb breadcrumbs button
        colophon comment comments complementary consent contentinfo cookie dialog disqus footer gdpr login masthead
        modal nav navbar newsletter pager pagination popup promo replies reply respond sidebar signup sponsored
        subscribe teaser toolbar topbar widget""",
    "suspect": """advertising alert banner cookies copyright disclaimer discussion foot legal menu navigation notice
        rail recommended related responses search share sharing side social sponsor""",
    "frame": "form header",
    "column": "content main",
    "article": "article entry post story",
}
_ROLE_BY_NAME = {
    name: ROLES.index(role)
    for role, names in _NAMES_BY_ROLE.items()
    for name in names.split()
}
_FURNITURE, _SUSPECT, _, _COLUMN, _ARTICLE = range(len(ROLES))
_BOILERPLATE_ROLES = {_FURNITURE, _SUSPECT}
# Names containing these words describe a state or topic, not a role, e.g. "has-sidebar" or "comments-on-the-law".
_MODIFIER_WORDS = set("and category has is no of on tag the with without".split())

# A title container with fewer words than this is treated as a header, and the title belongs to the enclosing container.
_HEADER_WORDS = 30
_MISSING = -1


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with text statistics aggregated over its subtree. ``words`` excludes link text."""

    parent: "_Element | None" = None
    tag: str = ""
    tag_kind: int = 0
    roles: frozenset[int] = frozenset()
    link: bool = False
    hidden: bool = False
    code: bool = False
    aside: bool = False

    blocks: int = 0
    all_words: int = 0
    words: float = 0
    heading: int = 0
    own_words: float = 0
    words_by_title: float = 0

    group: "_Element | None" = None
    titled: "_Element | None" = None
    named: tuple = (None,) * len(ROLES)
    innermost_role: int = _MISSING
    most_own_words: float = 0


def text_blocks(page: str) -> list[tuple[str, tuple]]:
    """Return the page's visible text blocks in order, each with its `BLOCK_METRICS` (-1 where not applicable).

    A block ends at every non-inline tag and at inline elements with the ``furniture`` role. Its ``link_density`` is
    the fraction of its characters inside links. Its *group* is the nearest container with multiple blocks. All other
    counts and fractions use non-link words, and ``heading`` is the highest-ranked tag kind within an element.

    - ``fullness`` is the largest direct word count (including sections) of any enclosing group, relative to the
      largest of any group without a boilerplate role.
    - ``title_apart`` is the word count around the nearest main heading, in a group that excludes the block.
      If that count is low, ``title_focus`` is the fraction of the page's blocks outside the group containing both.
    - For each of the `ROLES`, ``share`` (fraction of the page's words) and ``heading`` describe the nearest ancestor
      with that role. ``untitled_role`` is the first role whose ancestor has no main heading.
    - ``article_elsewhere`` is the fraction of the page in its largest ``article`` or ``column`` element, if the block
      is outside that element. ``past_article`` is set if the block also comes after it.
    - ``title_elsewhere`` is the largest word count around a main heading outside all ``furniture`` elements, if the
      block is inside one.
    """
    elements, blocks = [root := _Element()], []
    for fragments in _iter_block_fragments(page, elements):
        if words := "".join(text for text, _ in fragments).split():
            link_chars = sum(
                len("".join(text.split()))
                for text, element in fragments
                if element.link
            )
            element = next(element for text, element in fragments if text.strip())
            block = " ".join(words)
            n_words = len(words) + (
                0 if block.isascii() else len(_UNSPACED_SCRIPT_PATTERN.findall(block))
            )
            blocks.append((block, n_words, link_chars / sum(map(len, words)), element))
    _aggregate_element_stats(elements, blocks)
    page_words = root.words or 1
    max_own_words = (
        max(
            element.own_words
            for element in elements
            if not element.roles & _BOILERPLATE_ROLES
        )
        or 1
    )
    articles, columns = (
        [element for element in elements if role in element.roles]
        for role in (_ARTICLE, _COLUMN)
    )
    main_article = max(
        articles or columns, key=lambda element: element.words, default=None
    )
    article_elements = {
        element
        for element in articles or columns
        if element.words == main_article.words
    }
    for element in elements[1:]:
        if element.parent in article_elements:
            article_elements.add(element)
    last_article_index = max(
        (i for i, block in enumerate(blocks) if block[-1] in article_elements),
        default=len(blocks),
    )
    content_blocks = [block for block in blocks if not block[-1].named[_FURNITURE]]
    title_words = dict.fromkeys(
        (
            element.titled
            for *_, element in content_blocks
            if element.tag_kind == _MAIN_HEADING
        ),
        0,
    )
    for _, words, link_density, element in content_blocks:
        if element.titled in title_words:
            title_words[element.titled] += words * (1 - link_density)
    max_title_words = max(title_words.values(), default=0)

    def compute_metrics(
        block_index: int, words: int, link_density: float, element: _Element
    ) -> Iterator[float]:
        group = element.group
        title_group = element.titled
        suspect_ancestor = element.named[_SUSPECT]
        yield from (
            words,
            link_density,
            element.tag_kind,
            1 - group.words / group.all_words,
            group.heading,
        )
        yield min(group.most_own_words / max_own_words, 1)
        if title_group:
            yield title_group.words_by_title
            yield (1 - title_group.blocks / len(blocks)) * (
                title_group.words_by_title < _HEADER_WORDS
            )
        else:
            yield from (_MISSING, _MISSING)
        for ancestor in element.named:
            yield from (
                (ancestor.words / page_words, ancestor.heading)
                if ancestor
                else (_MISSING, _MISSING)
            )
        yield from (
            (
                suspect_ancestor.words / suspect_ancestor.blocks,
                suspect_ancestor.tag == "section",
            )
            if suspect_ancestor
            else (_MISSING, _MISSING)
        )
        yield element.innermost_role
        untitled_roles = (
            role
            for role, ancestor in enumerate(element.named)
            if ancestor and ancestor.heading < _MAIN_HEADING
        )
        yield next(untitled_roles, len(ROLES))
        yield (
            _MISSING
            if main_article is None or element in article_elements
            else main_article.words / page_words
        )
        yield block_index > last_article_index
        yield max_title_words if element.named[_FURNITURE] else _MISSING

    return [
        (text, tuple(map(float, compute_metrics(i, *block))))
        for i, (text, *block) in enumerate(blocks)
    ]


def _aggregate_element_stats(elements: list[_Element], blocks: list[tuple]) -> None:
    """Populate each element's counts and nearest ancestors in place. Parents must precede their children."""
    for _, words, link_density, element in blocks:
        element.blocks += 1
        element.all_words += words
        element.words += words * (1 - link_density)
        element.heading = element.tag_kind
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.blocks += element.blocks
        parent.all_words += element.all_words
        parent.words += element.words
        parent.heading = max(parent.heading, element.heading)
        if element.heading == _MAIN_HEADING and element.blocks > 1:
            parent.words_by_title = max(parent.words_by_title, element.words)

    for element in elements:
        parent = element.parent or element
        is_group = element is parent or (
            element.tag in _CONTAINER_TAGS and element.blocks > 1
        )
        element.group = element if is_group else parent.group
        has_title = element.heading == _MAIN_HEADING and (
            element.words >= _HEADER_WORDS or element is parent
        )
        element.titled = element if is_group and has_title else parent.titled
        element.named, element.innermost_role = parent.named, min(
            element.roles, default=parent.innermost_role
        )
        if element.roles:
            element.named = tuple(
                element if role in element.roles else ancestor
                for role, ancestor in enumerate(parent.named)
            )
    for _, words, link_density, element in blocks:
        element.group.own_words += words * (1 - link_density)
    for element in reversed(elements):
        if (
            element.tag == "section"
            and element.heading < _MAIN_HEADING
            and _FURNITURE not in element.roles
        ):
            element.parent.group.own_words += element.own_words
    for element in elements:
        element.most_own_words = max(
            element.own_words, (element.parent or element).most_own_words
        )


def _iter_block_fragments(
    page: str, elements: list[_Element]
) -> Iterator[list[tuple[str, _Element]]]:
    """Yield each block as a list of (decoded text, innermost element) pairs. Appends new elements to ``elements``."""
    stack = [elements[0]]
    open_tags = Counter()
    fragments = []

    def close_tag(tag: str) -> _Element | None:
        closed = None
        remaining = max(open_tags[tag] - 1, 0)
        while open_tags[tag] > remaining:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
        return closed

    for text, closing, tag, attributes in _tokenize_html(page):
        if (text := text + " " * (tag == "br")) and not stack[-1].hidden:
            # Truncate numeric entities: over seven digits is outside the Unicode range, and int() rejects very long input.
            fragments.append(
                (html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)), stack[-1])
            )
        if not tag:
            continue
        element = None
        if closing:
            element = close_tag(tag)
        elif tag not in _VOID_TAGS and tag not in _NON_TEXT_TAGS:
            if tag == "a" or tag not in _INLINE_TAGS:
                close_tag("a" if tag == "a" else "p")
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                close_tag(stack[-1].tag)
            stack.append(element := _create_element(stack[-1], tag, attributes))
            elements.append(element)
            open_tags[tag] += 1
        if fragments and (tag not in _INLINE_TAGS or (element and element.roles)):
            yield fragments
            fragments = []
    yield fragments


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (text, closing slash, tag name, attributes) per text run. The tag fields are empty if no tag follows."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield page[position : markup.start()], closing, tag, attributes
        position = markup.end()
        if tag in _NON_TEXT_TAGS and not closing and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
    yield page[position:], "", "", ""


def _create_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_code, names = parent.code or tag in _CODE_TAGS, {tag}
    # Ignore classes on <html> and <body> (page layout) and inside code blocks (syntax highlighting).
    if attrs and tag not in ("html", "body") and not is_code:
        for name in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split():
            parts = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
            if not parts & _MODIFIER_WORDS:
                names |= {
                    (
                        part
                        if part in _ROLE_BY_NAME
                        else _NAME_SUFFIX_PATTERN.sub("", part)
                    )
                    for part in parts
                }
    roles = frozenset(_ROLE_BY_NAME[name] for name in names if name in _ROLE_BY_NAME)
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return _Element(
        parent,
        tag,
        (
            parent.tag_kind
            if tag in _INLINE_TAGS
            else min(
                _TAG_KINDS.get(tag, 0), _HEADING if parent.aside else _MAIN_HEADING
            )
        ),
        roles & {_FURNITURE} if tag in _INLINE_TAGS else roles,
        parent.link or (tag == "a" and "href" in attrs),
        parent.hidden or (is_hidden and tag not in ("html", "body")),
        is_code,
        parent.aside or tag in _PERIPHERAL_TAGS,
    )
