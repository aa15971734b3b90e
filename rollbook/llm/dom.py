"""Parse HTML into a tree of block elements and their text blocks using the standard library's parser."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories. Tags not listed here are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header hgroup main menu nav section
    table tbody td tfoot th thead tr""".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Element roles inferred from markup. A tag or ARIA role explicitly marks an article or boilerplate (FURNITURE).
# A class or id is only a weak or strong hint of boilerplate.
PLAIN, ARTICLE, FAINT_HINT, STRONG_HINT, FURNITURE = range(5)

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# A class or id is a hint only if it consists entirely of these words: 'share-bar' matches, 'share-price' does not.
STRONG_HINT_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments footer masthead modal nav navbar
    pagination popup promo replies sidebar signup sponsored""".split()
)
WEAK_HINT_WORDS = frozenset(
    """banner consent cookie cookies header menu navigation newsletter notice related reply share social sponsor
    subscribe widget""".split()
)
FILLER_WORDS = frozenset(
    """area article articles bar block bottom box buttons container entry inline item items left links list main page
    post posts reader right section site slot stories thread top unit user wrap wrapper""".split()
)

HIDDEN_STYLE_PATTERN = r"(?i)display\s*:\s*none|visibility\s*:\s*hidden"
WORD_CHARACTER = re.compile(r"\w")


class Label(NamedTuple):
    """An element's tag, its inferred role, and the words in its class and id attributes."""

    tag: str
    role: int = PLAIN
    names: tuple[str, ...] = ()


# Link-only blocks go in a child element with this label, to distinguish them from sentences that contain links.
BARE_LINK = Label("a")


class Page(NamedTuple):
    """A parsed page: elements (body first, parents before children) and (element, text) blocks in document order."""

    labels: list[Label]
    parents: list[int]
    blocks: list[tuple[int, str]]


class TolerantParser(HTMLParser):
    """An HTML parser that accepts malformed input. Like a browser, it treats ``<![...`` as a comment."""

    def read(self, html: str) -> None:
        self.feed(re.sub(r"&#0*(\d{8})\d*", r"&#\1", html.replace("<![", "<! [")))
        self.close()


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, its block element, and any enclosing link or inline boilerplate element."""

    tag: str
    element: int
    unread: bool
    inline: Label | None


class _TreeBuilder(TolerantParser):
    def __init__(self):
        super().__init__()
        self.page = Page([Label("body")], [-1], [])
        self.stack = [_OpenElement("", 0, unread=False, inline=None)]
        self.places = defaultdict(list)
        self.pieces, self.inlines = [], set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in BLOCK_TAGS
        if is_block and not self.stack[-1].unread:
            self.end_block()
        if is_block and not (self.stack[-1].unread and self._innermost(SKIPPED_TAGS)):
            self._end_nearest(("p",))
        if tag in IMPLICIT_CLOSE_RULES:
            self._end_nearest(*IMPLICIT_CLOSE_RULES[tag])

        _, element, is_skipped, inline = self.stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        label = _make_label(
            tag,
            attributes.get("role"),
            f"{attributes.get('class', '')} {attributes.get('id', '')}",
        )
        is_skipped = is_skipped or tag in SKIPPED_TAGS or _is_hidden(attributes)
        if is_block and not is_skipped:
            element = self._add(label, element)
        elif (
            label.role >= STRONG_HINT
            and self.page.labels[element].tag not in PROSE_TAGS
            and not self.places["code"]
        ):
            inline = label
        elif tag == "a" and "href" in attributes:
            inline = inline or BARE_LINK
        self.places[tag].append(len(self.stack))
        self.stack.append(_OpenElement(tag, element, is_skipped, inline))

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.places["p"] or tag == "br":
            self.handle_data(" ")
        self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unread:
            self.pieces.append(data)
            if WORD_CHARACTER.search(data):
                self.inlines.add(self.stack[-1].inline)

    def end_block(self) -> None:
        """Flush the buffered text as a block.

        An inline label applies only if labelled elements span the whole block, so sentences are never split.
        """
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            element = self.stack[-1].element
            if self.inlines and None not in self.inlines:
                element = self._add(min(self.inlines), element)
            self.page.blocks.append((element, text))
        self.pieces, self.inlines = [], set()

    def _add(self, label: Label, parent: int) -> int:
        self.page.labels.append(label)
        self.page.parents.append(parent)
        return len(self.page.labels) - 1

    def _innermost(self, tags) -> int:
        return max(
            [depths[-1] for depths in map(self.places.get, tags) if depths], default=0
        )

    def _end_nearest(self, tags, boundary_tags=()) -> None:
        """Close the innermost open element matching ``tags``, along with its unclosed descendants."""
        depth = self._innermost(tags)
        if not depth or boundary_tags and self._innermost(boundary_tags) > depth:
            return
        while len(self.stack) > depth:
            tag, _, is_skipped, _ = self.stack[-1]
            if not is_skipped and tag in BLOCK_TAGS:
                self.end_block()
            self.places[self.stack.pop().tag].pop()


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, skipping scripts, styles, controls, comments and hidden elements.

    Unclosed elements are closed with their parent.
    """
    builder = _TreeBuilder()
    builder.read(html)
    builder.end_block()
    return builder.page


@lru_cache(maxsize=4096)
def _make_label(tag: str, aria_role: str | None, names: str) -> Label:
    """Build an element's label, dropping digits from class and id names because they tend to vary between pages."""
    tokens = [] if tag in HEADING_TAGS else names.split()
    words = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)}
        for token in tokens
    ]
    if tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES:
        role = FURNITURE
    else:
        role = max(
            [
                ARTICLE if {tag, aria_role} & {"article", "main"} else PLAIN,
                *map(_boilerplate_hint, words),
            ]
        )
    return Label(tag, role, tuple(sorted(set().union(*words))))


def _boilerplate_hint(words: set[str]) -> int:
    keywords = words - FILLER_WORDS
    if not keywords or keywords - STRONG_HINT_WORDS - WEAK_HINT_WORDS:
        return PLAIN
    return (
        STRONG_HINT if len(keywords) > 1 or keywords & STRONG_HINT_WORDS else FAINT_HINT
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or "style" in attrs
        and bool(re.search(HIDDEN_STYLE_PATTERN, attrs["style"]))
    )
