"""Search for benchmark items in training documents by greedy string tiling.

Documents and items meet where they share a run of five words, found with a
rolling Karp-Rabin hash over word numbers. For each pair the longest matches are
then marked again and again, none overlapping another, until what is left is
shorter than five words. An item counts as leaked when the marked tiles cover
enough of it, in whatever order its passages appear.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.buffers import add_columns, texts

BASE = np.uint64(0x100000001B3)
BLOCK_BYTES = 32 << 20  # text of benchmark items that is broadcast at a time
CACHED_WORDS = 1 << 18
SKIPPED = -1
_NOT_TEXT = re.compile(r"[\W_]+")
# Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])")


def split_words(text: str) -> list[str]:
    """The words of a text, parted by any white space; in scripts without spaces each letter is one."""
    return (text if text.isascii() else _UNSPACED.sub(r" \1 ", text)).split()


class _Numbers(dict):
    """Number of a word as written: from 1 if an item has it, 0 if none does, SKIPPED if it has no letter or digit."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> int:
        plain = _NOT_TEXT.sub("", word.lower())
        self[word] = number = self.known.get(plain, 0) if plain else SKIPPED
        return number


def _word_numbers(text: bytes, numbers: _Numbers) -> np.ndarray:
    words = split_words(text.decode("utf-8", "replace"))
    found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    return found[found != SKIPPED]


def rolling_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` neighbouring numbers."""
    out = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    values = numbers.astype(np.uint64)
    for k in range(size):
        out = out * BASE + values[k:len(out) + k]
    return out


def tile(item: np.ndarray, doc: np.ndarray, shortest: int) -> np.ndarray:
    """Greedy string tiling: which words of an item lie in tiles shared with the document.

    ``item`` and ``doc`` hold the starts of shared runs of ``shortest`` words, pair by pair.
    """
    order = np.lexsort((item, doc - item))
    item, doc = item[order], doc[order]
    new = np.append(True, (np.diff(doc - item) != 0) | (np.diff(item) != 1))
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(item))) + shortest - 1
    matches = [(-n, i, d) for n, i, d in zip(size.tolist(), item[first].tolist(), doc[first].tolist())]
    heapq.heapify(matches)
    in_item = np.zeros(int((item[first] + size).max()), bool)
    low = int(doc.min())
    in_doc = np.zeros(int((doc[first] + size).max()) - low, bool)
    while matches:
        n, i, d = heapq.heappop(matches)
        n = -n
        free = ~(in_item[i:i + n] | in_doc[d - low:d - low + n])
        if free.all():
            in_item[i:i + n] = in_doc[d - low:d - low + n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free.astype(np.int8), [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= shortest:
                heapq.heappush(matches, (a - b, i + a, d + a))
    return in_item


class Benchmark:
    """Items as word numbers, and an index of their runs of ``shortest`` words."""

    def __init__(self, items: list[tuple[int, str]], shortest: int):
        self.shortest = shortest
        self.known: dict[str, int] = {}
        ids, lengths, hashes, owners, places = [], [], [], [], []
        for number, (item_id, text) in enumerate(items):
            words = [w for w in (_NOT_TEXT.sub("", x.lower()) for x in split_words(text or "")) if w]
            own = rolling_hashes(np.array([self.known.setdefault(w, len(self.known) + 1) for w in words]), shortest)
            ids.append(item_id)
            lengths.append(len(words))
            hashes.append(own)
            owners.append(np.full(len(own), number))
            places.append(np.arange(len(own)))
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.concatenate(owners)[order] if owners else order
        self.places = np.concatenate(places)[order] if places else order
        self.ids, self.lengths = ids, np.array(lengths)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self._short(self.hashes)] = True

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)

    def leaks(self, text: bytes, numbers: _Numbers, coverage: float) -> list[dict]:
        """Items of which at least ``coverage`` lies in tiles shared with the text."""
        hashes = rolling_hashes(_word_numbers(text, numbers), self.shortest)
        at = np.flatnonzero(self.seen[self._short(hashes)])
        low = np.searchsorted(self.hashes, hashes[at])
        width = np.searchsorted(self.hashes, hashes[at], side="right") - low
        if not width.any():
            return []
        hit = np.repeat(low, width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        doc, owner, item = np.repeat(at, width), self.owners[hit], self.places[hit]
        found = []
        for number in np.unique(owner).tolist():
            own = owner == number
            need = coverage * self.lengths[number]
            # Tiles can't cover more words than the shared runs do.
            if len(np.unique(item[own])) * self.shortest < need:
                continue
            covered = int(tile(item[own], doc[own], self.shortest).sum())
            if covered >= need:
                found.append({"item_id": self.ids[number], "coverage": covered / int(self.lengths[number])})
        return found


def find_leaks(docs: DataFrame, items: DataFrame, shortest: int = 5, coverage: float = 0.8) -> DataFrame:
    """Add ``leaks``, the benchmark items (item_id, text) found in ``text`` with their covered share.

    Words are compared without case and punctuation; letters stand for words in
    scripts without spaces. A null or empty text holds
    no item; an item of under ``shortest`` words, or with a null text, is never
    found; items that repeat are each reported. The items are broadcast in blocks
    of bounded size, each of which meets all documents.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = "array<struct<item_id: long, coverage: double>>"
    docs = docs.withColumn("leaks", F.expr(f"cast(array() as {kind})"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = Benchmark([tuple(r) for r in own.collect()], shortest)
        docs = add_columns(docs, f"leaks {kind}", _searcher(spark.sparkContext.broadcast(index), coverage))
    return docs


def _searcher(shared, coverage: float):
    def begin():
        index = shared.value
        numbers = _Numbers(index.known)

        def work(batch):
            leaks = []
            for text, before in zip(texts(batch), batch["leaks"].to_pylist()):
                if len(numbers) > CACHED_WORDS:
                    numbers.clear()
                leaks.append(before + index.leaks(text, numbers, coverage))
            return [pa.array(leaks, batch["leaks"].type)]
        return work
    return begin
