"""Rules on repetition: how much of a text lies in repeated n-grams and lines.

N-grams of several lengths are compared by rolling hashes of word numbers. A
text fails when the characters of its words that repeated n-grams or lines cover
exceed a share that depends on the length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamelens.llm.buffers import MIX, add_columns, texts

# Greatest share of a text's word characters inside repeated n-grams, by n.
MOST_REPEATED = {5: 0.40, 7: 0.36, 10: 0.30}
MOST_REPEATED_LINES = 0.40  # the same for lines that equal an earlier one
SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50


def covered(hashes: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words whose hash occurs twice or more."""
    inside = np.zeros(n_words + 1, np.int64)
    if len(hashes) > 1:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        starts = np.flatnonzero(repeated)
        inside[starts] += 1
        inside[starts + size] -= 1
    return np.cumsum(inside)[:n_words] > 0


def measure(text: bytes) -> tuple:
    """The figures of one text, in the order in which ``repetition`` returns them."""
    words = text.split()
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    length = len if text.isascii() else lambda word: len(word.decode("utf-8", "replace"))
    sizes = np.fromiter(map(length, words), np.int64, len(words))
    total = int(sizes.sum())
    lines: set[bytes] = set()
    n_lines = in_lines = 0
    for line in text.split(b"\n"):
        if line in lines:
            n_lines += 1
            in_lines += sum(map(length, line.split()))
        elif line and not line.isspace():
            lines.add(line)
    # Numbers of word pairs, and from these of three words, are exact.
    pairs = np.unique(numbers[:-1] * len(seen) + numbers[1:], return_inverse=True)[1] if len(words) > 1 else numbers[:0]
    n_repeat = int(covered(pairs[:-1] * len(seen) + numbers[2:], 3, len(words)).sum()) if len(words) > 2 else 0
    shares, rolling, size = [], numbers.astype(np.uint64) * MIX, 1
    for n in MOST_REPEATED:
        while size < n and len(rolling):
            rolling = rolling[:-1] * MIX + (numbers[size:].astype(np.uint64) ^ rolling[:-1] >> np.uint64(32))
            size += 1
        shares.append(int(sizes[covered(rolling, n, len(words))].sum()) / total if len(rolling) else 0.0)
    base_failed = len(words) < FEWEST_WORDS or 100 * n_repeat > 50 * len(words)
    kept = not base_failed and in_lines <= MOST_REPEATED_LINES * total and all(
        share <= most for share, most in zip(shares, MOST_REPEATED.values()))
    return (len(words), total, len(text) - len(text.translate(None, SYMBOLS)),
            n_lines, n_repeat, base_failed, kept, in_lines / total if total else 0.0, max(shares))


def repetition(docs: DataFrame) -> DataFrame:
    """Add the figures of each whole ``text`` and the verdict; one row per input row.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    equal to an earlier one; n_repeat_words, words in runs of three that occur
    twice or more; base_failed, for under 50 words or over half of them in such
    runs; kept; line_share and ngram_share, the largest covered shares. A null or
    empty text has no words and is not kept.
    """
    new = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, line_share double, ngram_share double")
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64(), pa.float64()]

    def work(batch):
        rows = [measure(t) for t in texts(batch)]
        return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
    return add_columns(docs, new, lambda: work)
