"""Alignment of the tokens that two tokenizers make of the same texts.

Both token streams of a batch are flat Arrow columns. Running sums of token sizes give
the byte at which each token ends, a hash join on text and end finds the places where
tokens of both kinds end together, and these places cut a text into groups of tokens
that cover the same bytes.

No token of either kind reaches over the start of a space after a visible character.
So texts are taken apart there, and of equal parts each task aligns one.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.bpe import read_tokenizer
from gamelens.llm.buffers import add_columns, byte_view
from gamelens.session import cut_lineage

# How byte-level tokens are cut off from each other before bytes are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS = 250  # texts aligned at a time
CACHED = 40 << 20  # characters of parts that a task remembers
SEPARATORS = [",", "|", ";", ""]  # after a token: more of its side, the other side, the next group, nothing
_LOOSE = re.compile(r"^ |\s(?: |\Z)")  # a space that doesn't follow a visible character, or white space at the end
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_level(token: str) -> bytes:
    """The bytes of a byte-level token: a visible byte stands for itself, the others for the characters from 256 on."""
    return bytes(_BYTES[c] for c in token)


_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _VISIBLE} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class TokenPair:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        """Takes the text of a byte-level BPE file whose ids follow its merges, and a sentencepiece model."""
        spec = json.loads(byte_bpe)
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {byte_level(token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        own = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            own[i] = token
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = (pa.array(own, pa.large_binary()), pa.array(
            [bytes([int(b[1], 16)]) if (b := _BYTE.fullmatch(n)) else n.replace("▁", " ").encode() for n in names],
            pa.large_binary()))
        # A pair of ids as one number.
        self.number = np.uint32 if len(own) * len(names) < 1 << 32 else np.uint64
        self.space = self.second.piece_to_id("▁")
        # A piece that goes on after a space would tie the parts of a text together.
        self.parted = not any(re.search("[^▁]▁", n) for n in names)
        self.sizes = tuple(pc.binary_length(b) for b in self.bytes)
        self.text_of = pa.array([f"{i}{s}" for i in range(max(map(len, self.bytes))) for s in SEPARATORS], pa.large_string())

    def encode(self, parts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Tokens by both of each part, which a space precedes; none if either doesn't give it back byte by byte.

        Parts that end in white space must come last: the others are encoded as one text.
        """
        firm = next((i for i, p in enumerate(parts) if not p or p[-1].isspace()), len(parts))
        found = [self._joined(block) for block in (parts[:firm], *([p] for p in parts[firm:])) if block]
        return tuple(pa.concat_arrays(x) for x in zip(*found))

    def _joined(self, parts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        text = " " + " ".join(parts)
        whole, ends = text.encode(), np.cumsum([len(p.encode()) + 1 for p in parts])
        found = []
        # The second puts the space before a text by itself, unless the text is empty.
        for ids, known, sizes in zip((self.first.encode_to_numpy(text), self.second.encode(text[1:]) or [self.space]),
                                     self.bytes, self.sizes):
            ids = pa.array(ids, pa.int32())
            if known.take(ids).buffers()[2].to_pybytes() != whole:
                if len(parts) == 1:
                    return tuple(pa.array([[]], pa.list_(pa.int32())) for _ in self.bytes)
                half = len(parts) // 2
                return tuple(map(pa.concat_arrays, zip(self._joined(parts[:half]), self._joined(parts[half:]))))
            token_ends = np.cumsum(sizes.take(ids).to_numpy(zero_copy_only=False))
            found.append(pa.ListArray.from_arrays(
                np.append(0, np.searchsorted(token_ends, ends, side="right")).astype(np.int32), ids))
        return tuple(found)


def token_ends(tokens: pa.ListArray, sizes: pa.Array) -> pa.Table:
    """id, text (its row), end (its last byte's place in the text, plus one) and number of every token, in order."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(sizes.take(ids)).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.append(0, total)[tokens.offsets.to_numpy()[:-1]]
    return pa.table({"id": ids, "text": text, "end": total - before[text.to_numpy()], "number": np.arange(len(ids))})


def groups_of(tokens: pa.Table, last: np.ndarray) -> np.ndarray:
    """The group of each token, given the tokens that end one."""
    ends = np.zeros(len(tokens), np.int64)
    ends[last] = 1
    return np.cumsum(ends) - ends


def align_parts(pair: TokenPair, parts: list[str]) -> list[tuple[int, int, bytes, bytes]]:
    """Per part: its tokens by both, its linked pairs of ids, and the ids of its groups as text."""
    lists = pair.encode(parts)
    a, b = (token_ends(x, sizes) for x, sizes in zip(lists, pair.sizes))
    shared = a.join(b, ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("number")
    links = (shared["id"].to_numpy().astype(pair.number) * len(pair.bytes[1]) + shared["id_b"].to_numpy()).astype(pair.number)
    links, link_ends = links.tobytes(), links.itemsize * np.cumsum(np.bincount(shared["text"].to_numpy(), minlength=len(parts)))
    sizes = [np.diff(x.offsets.to_numpy()) for x in lists]

    # All tokens by group, those of the first tokenizer before those of the second.
    group = np.concatenate([groups_of(a, shared["number"].to_numpy()) * 2,
                            groups_of(b, np.sort(shared["number_b"].to_numpy())) * 2 + 1])
    order = np.argsort(group, kind="stable")
    group, ids = group[order], np.concatenate([a["id"].to_numpy(), b["id"].to_numpy()])[order]
    after = np.zeros(len(group), np.int64)
    turn = np.flatnonzero(group[1:] != group[:-1])
    after[turn] = 1 + group[turn] % 2
    ends = np.cumsum(sizes[0] + sizes[1])
    after[ends[sizes[0] > 0] - 1] = 3
    written = pair.text_of.take(pa.array(ids * len(SEPARATORS) + after))
    data = (written.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    text_ends = np.append(0, np.cumsum(pc.binary_length(written).to_numpy(zero_copy_only=False)))[ends]
    return [(n_a, n_b, links[i:j], data[x:y]) for n_a, n_b, i, j, x, y in zip(
        *(s.tolist() for s in sizes), [0, *link_ends.tolist()], link_ends.tolist(), [0, *text_ends.tolist()], text_ends.tolist())]


class Aligner:
    """Aligns whole texts from their parts, each of which is aligned once as long as it is remembered."""

    def __init__(self, pair: TokenPair):
        self.pair, self.held = pair, 0
        self.known: dict[str, tuple[int, int, bytes, bytes]] = {}

    def parts_of(self, text: str) -> list[str]:
        """The text, without the space before each part."""
        if not self.pair.parted:
            return [text]
        if not _LOOSE.search(text):
            return text.split(" ")
        parts, held = [], ""
        for part in text.split(" "):
            part = held + part
            if part and not part[-1].isspace():
                parts.append(part)
                held = ""
            else:
                held = part + " "
        return [*parts, held[:-1]] if held else parts

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Per text: its tokens by both, the bytes of its linked pairs, and the digest of its groups."""
        if self.held > CACHED:
            self.known.clear()
            self.held = 0
        rows = [self.parts_of(t) if t else [] for t in texts]
        new = sorted({p for r in rows for p in r}.difference(self.known), key=lambda p: not p or p[-1].isspace())
        self.held += sum(map(len, new)) + 100 * len(new)
        self.known.update(zip(new, align_parts(self.pair, new)) if new else ())
        out: list[tuple] = []
        for parts in rows:
            n_a, n_b, links, groups = zip(*map(self.known.__getitem__, parts)) if parts else ((), (), (), ())
            if all(n_a) and parts:
                out.append((sum(n_a), sum(n_b), b"".join(links), hashlib.sha256(b";".join(groups)).hexdigest()))
            else:
                out.append((0, 0, b"", ""))
        n_a, n_b, links, digests = zip(*out) if out else ((), (), (), ())
        return [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(links, pa.binary()), pa.array(digests, pa.string())]


def _pairs(links: pa.Array, number: type) -> np.ndarray:
    return byte_view(links)[0].view(number)


def _count(number: type):
    """Partial counts of the linked pairs of each batch."""
    def run(batches):
        for batch in batches:
            found = pa.table({"pair": _pairs(batch["links"], number)}).group_by("pair", use_threads=False).aggregate([("pair", "count")])
            yield pa.RecordBatch.from_arrays([found["pair"].combine_chunks().cast(pa.int64()), found["pair_count"].combine_chunks()],
                                             names=["pair", "n"])
    return run


def align(docs: DataFrame, byte_bpe_path: str, pieces_path: str) -> DataFrame:
    """Add figures on how the tokens of two tokenizers fit together to every row.

    A space is put before each whole ``text``, which the second tokenizer does by
    itself. Added are n_a and n_b, the tokens by either; n_groups; n_links, pairs of
    tokens that end together; n_best, links whose pair of ids is the most frequent
    one of its second id in all texts (ties included); count_sum, how often the pairs
    of all links are linked in all texts; and groups_sha256, a digest of the ids by group.

    Null and empty texts, and those that a tokenizer doesn't give back as they are,
    have no tokens: zeros, and an empty digest. Repeated rows each count.
    """
    spark = docs.sparkSession
    with open(pieces_path, "rb") as file:
        files = read_tokenizer(byte_bpe_path), file.read()
    shared, pair = spark.sparkContext.broadcast(files), TokenPair(*files)
    number, n_second = pair.number, len(pair.bytes[1])

    def begin():
        aligner = Aligner(TokenPair(*shared.value))
        return lambda batch: aligner.align(batch["text"].to_pylist())

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    aligned = cut_lineage(add_columns(rows, "n_a long, n_b long, links binary, groups_sha256 string", begin, ROWS).drop("text"))
    counts = (aligned.select("links").mapInArrow(_count(number), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n"))).toArrow()
    # Of two tokens that end together, one ends with the other. So the pairs are at most as
    # many as the ends of all tokens, about a million, however many texts there are.
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    most = np.zeros(n_second, np.int64)
    np.maximum.at(most, pairs % n_second, n)
    known = spark.sparkContext.broadcast((pairs.astype(number), n, n == most[pairs % n_second]))

    def judge():
        pairs, n, best = known.value

        def work(batch):
            at = np.searchsorted(pairs, _pairs(batch["links"], number))
            n_links = pc.binary_length(batch["links"]).to_numpy(zero_copy_only=False) // pairs.itemsize
            edges = np.append(0, np.cumsum(n_links))
            return [pa.array(n_links, pa.int64()), *(pa.array(np.diff(np.append(0, np.cumsum(x[at]))[edges]), pa.int64())
                                                     for x in (best.astype(np.int64), n))]
        return work

    result = add_columns(aligned, "n_links long, n_best long, count_sum long", judge)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in names]
    return result.withColumn("n_groups", F.col("n_links")).select(*kept, *names)
