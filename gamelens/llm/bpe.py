"""Byte-pair encoding and decoding with a word-level tokenizer file, exact on texts of any length.

White space always separates tokens, so each distinct word is encoded once per
task. Byte-pair merging takes long on a long run without white space; such runs
are encoded by tree concatenation: halves on their own, then a growing window
around each join, until the tokens on both sides of the window fit it.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gamelens.llm.buffers import add_columns, texts

CACHED_WORDS = 1 << 18
LONG = 2048  # bytes of a word from which it is encoded by parts
LEAF = 512  # symbols that are merged in one go
# Visible ASCII and Latin letters: composed, and lower-cased one by one, so that a
# word of them needs no general normalisation.
_LATIN = re.compile("[!-~\u00a1-\u017f]+")
_NORMAL = ["NFC", "Replace", "Lowercase"]
# Byte-level tokens write a byte as the character of its number if that is visible, else as one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordEncoder:
    """Encodes words as the tokenizer file says, with special tokens recognised and none added."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(file)
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        # The same merges without word ends encode the inside of a word.
        spec["model"]["end_of_word_suffix"] = None
        self.inside = Tokenizer.from_str(json.dumps(spec)).model
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.cache: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        plain = steps == _NORMAL and split.get("type") == "Split" and split["invert"]
        self.split = regex.compile(split["pattern"]["Regex"]) if plain else None

    def merge(self, symbols: str, last: bool) -> list[tuple[int, str]]:
        """Tokens of a run of symbols; ``last`` if the word ends with it."""
        model = self.tokenizer.model if last else self.inside
        return [(t.id, t.value.removesuffix(self.suffix) if last else t.value) for t in model.tokenize(symbols)]

    def _fit(self, left: tuple[int, str], right: tuple[int, str], last: bool) -> bool:
        return self.merge(left[1] + right[1], last) == [left, right]

    def concatenate(self, left: list, right: list, last: bool) -> list:
        """Tokens of two neighbouring runs as one, given the tokens of each.

        The result is exact: tokens are those of the whole run if, and only if,
        every two neighbours are the tokens of their own text.
        """
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            to_end = last and b == len(right)
            window = self.merge("".join(t[1] for t in left[len(left) - a:] + right[:b]), to_end)
            left_fits = a == len(left) or self._fit(left[-a - 1], window[0], to_end and len(window) == 1)
            right_fits = b == len(right) or self._fit(window[-1], right[b], last and b + 1 == len(right))
            if left_fits and right_fits:
                return left[:len(left) - a] + window + right[b:]
            a, b = a * (1 if left_fits else 2), b * (1 if right_fits else 2)

    def tree(self, symbols: str, last: bool = True) -> list[tuple[int, str]]:
        """Tokens of a long run: its halves' tokens, joined."""
        if len(symbols) <= LEAF:
            return self.merge(symbols, last)
        half = len(symbols) // 2
        return self.concatenate(self.tree(symbols[:half], False), self.tree(symbols[half:], last), last)

    def _word(self, word: str) -> bytes:
        """Tokens of a word, as the bytes of their numbers."""
        if self.split and len(word) < LONG and _LATIN.fullmatch(word) and not self.split_special.search(word):
            found = []
            for piece in self.split.findall(word.lower()):
                ids = self.pieces.get(piece)
                if ids is None:
                    symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_HIDDEN)
                    ids = self.pieces[piece] = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)],
                                                        np.int32).tobytes()
                found.append(ids)
            return b"".join(found)
        ids, start = [], 0
        for special in [*self.split_special.finditer(word), None]:
            part = self.tokenizer.normalizer.normalize_str(word[start:special.start() if special else len(word)])
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                ids += [t[0] for t in self.tree(piece)]
            if special:
                ids.append(self.special[special[0]])
                start = special.end()
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        words = text.split()
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
            self.pieces.clear()
        for word in set(words).difference(self.cache):
            self.cache[word] = self._word(word.decode())
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.int32)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, read by the driver and sent along with the work."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the tokens of the whole ``text``. A null text is empty; repeated rows are each encoded."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def begin():
        encoder = WordEncoder(shared.value)

        def work(batch):
            found = [encoder.encode(t) for t in texts(batch)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *found])))]
        return work
    return add_columns(docs, "ids array<int>", begin)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of the tokens in ``ids``. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def begin():
        tokenizer = Tokenizer.from_str(shared.value)
        if tokenizer.decoder is None:
            # Without a decoder in the file, a text is its tokens with spaces between.
            names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
            text = lambda ids: " ".join(map(names.__getitem__, ids))
        else:
            text = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        return lambda batch: [pa.array([None if ids.values is None else text(ids.values.to_pylist())
                                        for ids in batch["ids"]], pa.string())]
    return add_columns(encoded, "decoded string", begin)
