"""A forgiving reader of HTML: the blocks of text of a page and the elements that hold them."""

from __future__ import annotations

import re
from html import unescape

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|iframe|object|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# The attribute "hidden", not the word in another attribute's value, or a style that hides.
_HIDDEN = re.compile(r"(?:[^\"']|\"[^\"]*\"|'[^']*')*?\shidden(?=[\s=/]|$)"
                     r"|.*?\bstyle\s*=\s*(?:\"[^\"]*|'[^']*|\S*)display\s*:\s*none", re.IGNORECASE | re.DOTALL)
_DIGITS = re.compile(r"\d+")
DEEPEST = 200  # elements nested deeper stand beside each other, so that no page is too deep to align

# Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that ends when one of the named follows it.
ENDS = {"p": None, "head": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements, and words in class, id or role, that mark what is around an article. Forms and names may also hold it.
AROUND = frozenset("nav footer aside button menu dialog head".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# A header of these is part of the article.
ARTICLE_NAMES = frozenset("article entry post story".split())
MAYBE, SURELY = 1, 2  # marks of elements around the article: unless they hold it, and in any case
MOST = 0.8  # share of the article's text from which a marked element holds it


class Page:
    """Elements in page order (symbol, parent, mark, and whether they lie around the article) and text blocks.

    Neighbouring elements of one kind share an entry, as the rows of a list do.
    """

    def __init__(self, html: str):
        self.symbols, self.parents, self.marks = ["#"], [-1], [0]
        self.children: list[list[int]] = [[]]
        self.depths = [0]
        self.blocks: list[tuple[int, str]] = []
        stack, line, end = [("#", 0)], [], 0

        def flush():
            if line:
                text = " ".join(unescape("".join(line)).split())
                if text:
                    if stack[-1][0] == "head":
                        stack.pop()
                    self.blocks.append((stack[-1][1], text))
                line.clear()

        for token in _TOKEN.finditer(html):
            if token.start() > end:
                line.append(html[end:token.start()])
            end = token.end()
            tag = (token[3] or "").lower()
            if not tag or tag in INLINE:
                continue
            if tag == "br":
                line.append(" ")
                continue
            flush()
            if token[2]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if at:
                    del stack[at:]
            elif tag not in VOID:
                while stack[-1][0] in ENDS and (ENDS[stack[-1][0]] is None or tag in ENDS[stack[-1][0]]):
                    stack.pop()
                stack.append((tag, self._element(tag, token[4], stack[-1][1])))
        line.append(html[end:])
        flush()
        sizes: dict[int, int] = {}
        for element, text in self.blocks:
            sizes[element] = sizes.get(element, 0) + len(text)
        self.keep(self.holding_article(sizes))

    def _element(self, tag: str, attributes: str, parent: int) -> int:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        # Numbers and topics in an article's names differ from page to page.
        symbol = f"{tag} {_DIGITS.sub('', names)}" if names and tag not in ("article", "main", "body") else tag
        mark = self._mark(tag, names, attributes, parent)
        if self.depths[parent] == DEEPEST:
            mark = max(mark, self.marks[parent])
            parent = self.parents[parent]
        siblings = self.children[parent]
        if siblings:
            last = siblings[-1]
            if self.symbols[last] == symbol and self.marks[last] == mark and not self.children[last]:
                return last
        self.symbols.append(symbol)
        self.parents.append(parent)
        self.marks.append(mark)
        self.children.append([])
        self.depths.append(self.depths[parent] + 1)
        siblings.append(len(self.symbols) - 1)
        return len(self.symbols) - 1

    def _mark(self, tag: str, names: str, attributes: str, parent: int) -> int:
        if tag in AROUND or (attributes and _HIDDEN.match(attributes)):
            return SURELY
        if tag == "form":
            return MAYBE
        words = set(re.split(r"[^a-z]+", names)) if names and tag not in ("html", "body") else set()
        found = AROUND_NAMES & words
        if tag != "header" and not found:
            return 0
        whole = set(names.split())
        if whole & ARTICLE_NAMES:  # an article may name its topic, as in "post category-social"
            found &= whole
        in_article = words & ARTICLE_NAMES or any(self.symbols[x].startswith(("article", "main")) for x in self.above(parent))
        return MAYBE if not in_article or found - {"header"} else 0

    def holding_article(self, sizes: dict[int, int]) -> set[int]:
        """Elements that hold the page's article element, or most of the text in it; ``sizes`` has the text by element.

        Of several article elements, the page's own is the one in the fewest marked elements, or else the longest.
        """
        count = len(self.symbols)
        surely, doubts = [False] * count, [0] * count
        for x in range(1, count):
            above = self.parents[x]
            surely[x] = surely[above] or self.marks[x] == SURELY
            doubts[x] = doubts[above] + (self.marks[x] == MAYBE)
        if not any(doubts):
            return set()
        held = [0 if surely[x] else sizes.get(x, 0) for x in range(count)]
        for x in range(count - 1, 0, -1):
            held[self.parents[x]] += held[x]
        tags = [s.split(" ")[0] for s in self.symbols]
        named = [x for x in range(count) if tags[x] in ("article", "main") and not surely[x]]
        article = min(named, key=lambda x: (tags[x] == "main", doubts[x], -held[x]), default=0)
        found, inside = set(self.above(article)), {article}
        for x in range(article + 1, count):
            if self.parents[x] in inside:
                inside.add(x)
                if held[x] and held[x] >= MOST * held[article]:
                    found.add(x)
        return found

    def keep(self, elements: set[int]) -> None:
        """Tell what lies around the article, which the given elements hold."""
        self.around = [False]
        for x in range(1, len(self.symbols)):
            mark = self.marks[x]
            self.around.append(self.around[self.parents[x]] or mark == SURELY or (mark == MAYBE and x not in elements))

    def above(self, element: int):
        """The element and all that hold it."""
        while element >= 0:
            yield element
            element = self.parents[element]

    def texts_by_element(self) -> dict[int, list[str]]:
        found: dict[int, list[str]] = {}
        for element, text in self.blocks:
            found.setdefault(element, []).append(text)
        return found
