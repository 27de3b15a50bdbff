"""Main text of web pages by wrapper induction.

Pages of a host are made from few templates. Each page's element tree is aligned
with that of one page of its host by simple tree matching. Elements whose text
stays the same are template; those whose text varies are slots. The smallest
element that holds all varying text, but for menus and the like, is the host's
content, and each page gives the text of the element that matches it, without
the elements whose text most pages of the host share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.buffers import add_columns
from gamelens.llm.markup import MOST, Page
from gamelens.session import cut_lineage

BROADCAST_BYTES = 32 << 20  # wrappers up to this size go to every executor; larger ones are joined by host


class _Shapes:
    """Numbers for the element trees of two pages, equal for equal trees, and how large their matches are."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.trees: list[tuple] = []
        self.sizes: dict[tuple[int, int], int] = {}

    def of(self, page: Page) -> list[int]:
        found = [0] * len(page.symbols)
        for x in range(len(found) - 1, -1, -1):  # children come after their parents
            tree = (page.symbols[x], *(found[c] for c in page.children[x]))
            if tree not in self.numbers:
                self.numbers[tree] = len(self.trees)
                self.trees.append(tree)
            found[x] = self.numbers[tree]
        return found

    def size(self, a: int, b: int) -> int:
        """Elements in the largest order-preserving match of two trees; none if their roots differ."""
        if self.trees[a][0] != self.trees[b][0]:
            return 0
        if (a, b) not in self.sizes:
            left, right = self.trees[a][1:], self.trees[b][1:]
            start, end = self.ends(left, right)
            size = 1 + sum(self.size(u, v) for u, v in [*zip(left[:start], right[:start]),
                                                        *zip(left[len(left) - end:], right[len(right) - end:])])
            left, right = left[start:len(left) - end], right[start:len(right) - end]
            if left and right:
                best = np.zeros(len(right) + 1, np.int32)
                for row in self.rows(left, right):
                    best = _next(best, row)
                size += int(best[-1])
            self.sizes[a, b] = size
        return self.sizes[a, b]

    def ends(self, left: Sequence[int], right: Sequence[int]) -> tuple[int, int]:
        """How many neighbours at the start, and at the end, have equal roots; these match as they are."""
        symbols = [[self.trees[t][0] for t in side] for side in (left, right)]
        most = min(len(left), len(right))
        start = next((i for i in range(most) if symbols[0][i] != symbols[1][i]), most)
        return start, next((i for i in range(most - start) if symbols[0][-1 - i] != symbols[1][-1 - i]), most - start)

    def rows(self, left: Sequence[int], right: Sequence[int]) -> Iterator[np.ndarray]:
        """For each tree on the left, the size of its match with each on the right."""
        kinds, at = np.unique(np.array(right), return_inverse=True)
        known: dict[int, np.ndarray] = {}
        for tree in left:
            if tree not in known:
                known[tree] = np.array([self.size(tree, k) for k in kinds.tolist()], np.int32)
            yield known[tree][at]


def _next(best: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sizes of the best matches with each beginning of the right side, when the left side grows by a tree."""
    new = best.copy()
    np.maximum(new[1:], best[:-1] + row, out=new[1:])
    return np.maximum.accumulate(new)


def _align(shapes: _Shapes, left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """The places of the trees that match each other. Only every so many rows of the table are kept; the others are made again."""
    step = math.isqrt(len(left)) + 1
    best, kept = np.zeros(len(right) + 1, np.int32), []
    for i, row in enumerate(shapes.rows(left, right)):
        if i % step == 0:
            kept.append(best)
        best = _next(best, row)
    found, j = [], len(right)
    for block in range(len(kept) - 1, -1, -1):
        part = left[block * step:(block + 1) * step]
        table = [kept[block]]
        for row in shapes.rows(part, right):
            table.append(_next(table[-1], row))
        i = len(part)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((block * step + i, j))
    return found


def match(a: Page, b: Page) -> list[tuple[int, int]]:
    """Simple tree matching: the pairs of elements in the largest order-preserving match of two pages."""
    shapes = _Shapes()
    own, other = shapes.of(a), shapes.of(b)
    pairs, todo = [], [(0, 0)]
    while todo:
        x, y = todo.pop()
        pairs.append((x, y))
        left, right = a.children[x], b.children[y]
        start, end = shapes.ends([own[u] for u in left], [other[v] for v in right])
        todo += [*zip(left[:start], right[:start]), *zip(left[len(left) - end:], right[len(right) - end:])]
        left, right = left[start:len(left) - end], right[start:len(right) - end]
        if left and right:
            todo += [(left[i], right[j]) for i, j in _align(shapes, [own[u] for u in left], [other[v] for v in right])]
    return pairs


def compare(model: Page, page: Page) -> Counter[tuple[str, int]]:
    """By element of the model, how much text "varies": either page has it and the other doesn't, there.

    Also the elements whose text the page "repeats", and a count of "pages".

    Text of elements without a match counts for the nearest element around them
    that has one. Versions of one page, which share most of their text, tell nothing.
    """
    pairs = match(model, page)
    found: Counter[tuple[str, int]] = Counter({("pages", 0): 1})
    alike = total = 0
    old, new = model.texts_by_element(), page.texts_by_element()
    for here, own, other, to in ((page, new, old, {y: x for x, y in pairs}), (model, old, new, dict(pairs))):
        for element, texts in own.items():
            known = set(other.get(to[element], ())) if element in to else ()
            fresh = sum(len(t) for t in texts if t not in known)
            if not here.around[element]:
                size = sum(map(len, texts))
                alike, total = alike + size - fresh, total + size
            if fresh:
                at = next(x for x in here.above(element) if x in to)
                found["varies", to[at] if here is page else at] += fresh
    if alike >= MOST * total:
        return Counter()
    found.update(("repeats", x) for x, y in pairs if x in old and old[x] == new.get(y))
    return found


def template_texts(model: Page, repeats: dict[int, int], pages: int) -> dict[int, list[str]]:
    """The model's elements whose text more than half of the compared pages repeat, with that text.

    It takes two of them: a text that only two pages share may be a quotation.
    """
    texts = model.texts_by_element()
    return {x: texts[x] for x, n in repeats.items() if n > max(1, pages / 2)}


def content_element(model: Page, varying: dict[int, int]) -> int:
    """The smallest element of a host's model page that holds all varying text but what lies around the article."""
    paths = [[*model.above(x)][::-1] for x in varying if not model.around[x]]
    at = 0
    for level in zip(*paths):
        if len(set(level)) > 1:
            break
        at = level[0]
    return at


def own_article(page: Page) -> set[int]:
    """The article elements of a page, or the whole page if it has none."""
    return {x for x, s in enumerate(page.symbols) if s.split(" ")[0] in ("article", "main") and not page.around[x]} or {0}


def main_text(page: Page, *contents: int, template: Set[int] = frozenset()) -> str:
    """Text blocks of the given elements, without those of template elements and what lies around an article."""
    inside = set(contents)
    return "\n".join(t for x, t in page.blocks
                     if not page.around[x] and x not in template and not inside.isdisjoint(page.above(x)))


def _models(cache: dict, host, html: str) -> Page:
    if host not in cache:
        if len(cache) > 2_000:
            cache.clear()
        cache[host] = Page(html if isinstance(html, str) else html.as_py())
    return cache[host]


def _with(pages: DataFrame, table: DataFrame) -> DataFrame:
    size = table.agg(F.sum(F.octet_length("model"))).first()[0] or 0
    return pages.join(F.broadcast(table) if size <= BROADCAST_BYTES else table, "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page (url, html); blocks are parted by line feeds.

    Where a host's pages don't tell content from template - a single page, or
    versions of one - the page's own article element is taken, or else all text
    outside menus and the like. A null page has an empty text. Pages without a
    valid address are taken for one host.
    """
    columns = [c for c in pages.columns if c != "text"]
    pages = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != "html"]).alias("row"), "html",
                         F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"))
    models = cut_lineage(pages.where("html is not null").groupBy("host").agg(
        F.min_by("html", F.struct(F.xxhash64("html"), "html")).alias("model")))

    def begin_compare():
        cache: dict[str, Page] = {}

        def run(batches):
            for batch in batches:
                sums: Counter[tuple[str, str, int]] = Counter()
                for host, html, model in zip(*(batch[c].to_pylist() for c in ("host", "html", "model"))):
                    if not html or html == model:
                        continue
                    for (what, number), amount in compare(_models(cache, host, model), Page(html)).items():
                        sums[host, what, number] += amount
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
                     pa.array([k[2] for k in sums], pa.int64()), pa.array(list(sums.values()), pa.int64())],
                    names=["host", "what", "number", "amount"])
        return run

    slots = (_with(pages.select("host", "html"), models)
             .mapInArrow(begin_compare(), "host string, what string, number long, amount long")
             .groupBy("host", "what", "number").agg(F.sum("amount").alias("amount"))
             .groupBy("host").agg(F.collect_list(F.struct("what", "number", "amount")).alias("told")))
    wrappers = cut_lineage(models.join(slots, "host", "left"))

    def begin():
        cache: dict[str, Page] = {}
        wrappers: dict[str, tuple[int, set[int], dict[int, list[str]]] | None] = {}

        def learn(known, told):
            parts: dict[str, dict[int, int]] = {"varies": {}, "repeats": {}, "pages": {}}
            for part in told or ():
                parts[part["what"]][part["number"]] = part["amount"]
            if not parts["varies"]:
                return None
            holding = known.holding_article(parts["varies"])
            known.keep(holding)
            return (content_element(known, parts["varies"]), holding,
                    template_texts(known, parts["repeats"], parts["pages"][0]))

        def work(batch):
            texts = []
            for host, html, model, told in zip(*(batch[c] for c in ("host", "html", "model", "told"))):
                host, html = host.as_py(), html.as_py()
                if not html:
                    texts.append("")
                    continue
                page = Page(html)
                known = _models(cache, host, model)
                if host not in wrappers:
                    wrappers[host] = learn(known, told.as_py())
                if not wrappers[host]:
                    texts.append(main_text(page, *own_article(page)))
                    continue
                content, holding, template = wrappers[host]
                same = dict(match(known, page))
                page.keep(page.holding_article({}) | {same[x] for x in holding if x in same})
                own = page.texts_by_element()
                texts.append(main_text(page, same.get(content, 0),
                                       template={same[x] for x, t in template.items() if x in same and own.get(same[x]) == t}))
            return [pa.array(texts, pa.string())]
        return work
    found = add_columns(_with(pages, wrappers), "text string", begin)
    return found.select(*[F.col("html" if c == "html" else f"row.`{c}`").alias(c) for c in columns], "text")
