"""Reads HTML into blocks of text with their place in the element tree."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

#: Comments, declarations, and elements whose content is no text of the page.
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.I | re.S,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold the article, and whole names of classes, ids and roles that say the same of
#: any element: "has-sidebar" is no sidebar.
SIDE_ELEMENTS = set("head nav footer aside select button menu dialog".split())
SIDE_NAMES = set(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu
    breadcrumb breadcrumbs sidebar aside footer header masthead toolbar widget cookie cookies consent gdpr notice notices alert
    popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended
    recommendations comment comments respond disqus reply replies pagination pager copyright complementary contentinfo
    site-header site-footer page-footer main-footer footer-widgets footer-links top-bar nav-bar nav-menu nav-links main-nav main-menu
    main-navigation site-nav site-navigation post-navigation primary-menu side-bar widget-area skip-link ad-banner ad-container ad-slot
    ad-unit ad-wrapper cookie-banner cookie-notice cookie-consent comments-area comment-list comment-respond comment-form related-posts
    related-articles share-buttons social-share social-links social-media newsletter-signup search-form login-form""".split()
)
#: What marks an article; <main> and its role mark only the part of the page that holds it.
ARTICLE_ELEMENTS, ARTICLE_NAMES = {"article"}, {"articlebody"}
#: An opening tag ends an open element of the second set, unless one of the third lies in between.
_SAME = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_SAME |= {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}


@dataclass
class Element:
    """An open element: ``key`` names its place, the same on all pages of a site; ``at`` says which tag of the page opens it.

    ``within`` tells that it is side matter by the kind of an element, whatever the names say.
    """

    name: str
    key: int
    side: bool
    main: bool
    article: bool
    within: bool = False
    form: bool = False
    at: int = -1
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A run of text between two block borders, and the places of all elements around it."""

    text: str
    places: tuple[int, ...]
    side: bool
    main: bool
    article: bool
    form: bool = False


def _leave_out_forms(blocks: list[Block]) -> None:
    """Make side matter of forms, unless they hold all marked articles or, without a mark, most of the text."""
    inside, outside = ([b for b in blocks if b.form == form and not b.side] for form in (True, False))
    weights = [(any(b.article for b in part), sum(len(b.text) for b in part)) for part in (inside, outside)]
    if any(b.article for b in outside) or weights[0] <= weights[1]:
        for block in inside:
            block.side = True
            block.main = block.article = False


def read_page(html: str, trusted: frozenset[int] = frozenset()) -> tuple[list[Block], dict[int, tuple[int, str]]]:
    """Blocks of a page in order; per place the one above it and the row of tags below it (repeats once).

    Names don't make side matter of the elements that the tags ``trusted``
    open. If names would hide all marked articles of a page, and the longest
    of them has more text than is left, it and the elements around it are
    trusted: a comment marked as an article doesn't replace the page's text.
    """
    pieces = _TAG.split(_SKIPPED.sub("", html))
    root = Element("", 0, False, False, False)
    stack, blocks, tree = [root], [], {}
    text: list[str] = []
    owner = root
    hidden: dict[int, tuple[int, frozenset[int]]] = {}  # per article hidden by names: characters, and the tags around it

    def end_block() -> None:
        nonlocal text
        words = " ".join(unescape("".join(text)).split()) if text else ""
        if words:
            blocks.append(Block(words, tuple(e.key for e in places), owner.side, owner.main, owner.article, owner.form))
            if hidden:
                for e in places:
                    if e.at in hidden:
                        hidden[e.at] = hidden[e.at][0] + len(words), hidden[e.at][1]
        text = []

    places: list[Element] = [root]

    def pop_to(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            tree[element.key] = (stack[-1].key, " ".join(element.children))

    def add(piece: str) -> None:
        nonlocal owner, places
        if piece and not (text == [] and piece.isspace()):
            top = stack[-1]
            if text and top.side != owner.side:
                end_block()
            if not text:
                owner, places = top, stack[:]
            text.append(piece)

    add(pieces[0])
    for i in range(1, len(pieces), 4):
        closing, name, attributes = pieces[i], pieces[i + 1].lower(), pieces[i + 2]
        inline = name in INLINE
        if name == "br":
            add(" ")
        elif not inline:
            end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    pop_to(depth)
                    break
                if inline and stack[depth].name not in INLINE:
                    break
        elif name not in VOID:
            if not inline:
                ended, limit = _SAME.get(name, ({"p"}, {"td", "th", "li", "div", "section", "article", "main", "body"}))
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name in ended:
                        pop_to(depth)
                        break
                    if stack[depth].name in limit:
                        break
            top = stack[-1]
            values = [(m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes)] if attributes else []
            words = {w for value in values for w in _WORD.findall(value)}
            names = {n.rstrip("-0123456789") for value in values for n in value.replace("_", "-").split()}
            article = name in ARTICLE_ELEMENTS or bool(names & ARTICLE_NAMES)
            within = top.within or name in SIDE_ELEMENTS or name == "header" and not top.main
            named = not names.isdisjoint(SIDE_NAMES) and name not in ("html", "body") and i not in trusted
            if named and top.main:  # the header of an article has its headline
                named = bool(names & SIDE_NAMES - {"header"})
            side = top.side or within or named
            if article and side and not within:
                hidden[i] = (0, frozenset([i, *(e.at for e in stack)]))
            article = article or top.article
            main = top.main or article or name == "main" or "main" in names and "role" in attributes
            label = f"{name}.{'.'.join(sorted(words))}" if words else name
            if not top.children or top.children[-1] != label:
                top.children.append(label)
            key = zlib.crc32(label.encode(), top.key) + (len(stack) << 32)
            stack.append(Element(name, key, side, main and not side, article and not side, within, top.form or name == "form", i))
        add(pieces[i + 3])
    end_block()
    pop_to(1)
    tree[0] = (-1, " ".join(root.children))
    if hidden and not trusted and not any(b.article for b in blocks):
        chars, _, around = max((chars, at, around) for at, (chars, around) in hidden.items())  # the innermost of equal ones
        if chars > sum(len(b.text) for b in blocks if not b.side):
            return read_page(html, around)
    _leave_out_forms(blocks)
    return blocks, tree
