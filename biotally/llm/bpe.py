"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if each pair of neighbours is the encoding of that pair's
bytes. So a nondeterministic transducer can begin a token at every byte, follow all of them at once, and accept the one
that fits the token before its start; exactly one does at each position. :class:`Transducer` makes it deterministic
while it runs: a state is the set of tokens under way, made when a text first needs it. Tokens are emitted once every
token under way agrees on them.
"""

from __future__ import annotations

import base64
import codecs
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = regex.compile(r"(?<=\S)\s")
ABOVE_LATIN = re.compile("[^\\x00-\\xff]")
MEMO = 300_000  # matches of the split pattern that a task remembers at once
PAIRS = 500_000  # pairs of tokens whose check it remembers
LOOKAHEAD = 1024  # bytes that the transducer holds back at least before it looks for tokens that are certain
SEGMENT = 1 << 20  # characters that are split at once


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file: a base64 token and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Deterministic transducer from bytes to BPE tokens, whose states and transitions are made when first needed."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.made_of = ranks, {}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.step: list[dict[int, int]] = [{}]  # the tokens as a tree: next node by byte
        self.token: list[int | None] = [None]
        self.depth = [0]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                if byte not in self.step[node]:
                    self.depth.append(depth)
                    self.step[node][byte] = len(self.step)
                    self.step.append({})
                    self.token.append(None)
                node = self.step[node][byte]
            self.token[node] = rank
        self.states = {(0,): 0}
        self.live = [(0,)]  # by state: the tree nodes of all tokens that may be under way, the longest first
        self.ends: list[list[tuple[int, int]]] = [[]]  # by state: tokens that may end here, and their lengths
        self.moves: dict[int, int] = {}
        self.pairs: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that BPE joins last to make a token; None for a single byte, (-1, -1) if it never makes it."""
        if token not in self.made_of:
            data = self.bytes_of[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                if min(joined) >= token:
                    break
                at = joined.index(min(joined))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            halves = None if len(data) == 1 else tuple(self.ranks[p] for p in parts) if len(parts) == 2 else (-1, -1)
            self.made_of[token] = halves
        return self.made_of[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens as they are when one follows the other; -1 stands for no token before.

        Their joins are undone from the last to the first. If what meets at the border could be joined before the join
        that was undone last, BPE would have done so. Of equal joins the one further left comes first.
        """
        if self.halves(token) == (-1, -1):
            return False
        if before < 0:
            return True
        left, right, limit = before, token, len(self.ranks) + (1 << 32)
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], limit) < limit:
                return False
            inner, outer = self.halves(left), self.halves(right)
            if inner and (left > right or not outer):
                left, limit = inner[1], left
            elif outer:
                right, limit = outer[0], right + 1
            else:
                return True

    def move(self, state: int, byte: int) -> int:
        """The next state: tokens under way that the byte continues, and one that may begin after it."""
        nodes = tuple(node for node in (self.step[n].get(byte) for n in self.live[state]) if node) + (0,)
        if nodes not in self.states:
            self.states[nodes] = len(self.live)
            self.live.append(nodes)
            ends = [self.token[node] for node in nodes if self.token[node] is not None]
            self.ends.append([(token, len(self.bytes_of[token])) for token in ends])
        following = self.moves[state << 8 | byte] = self.states[nodes]
        return following

    def encode(self, data: bytes) -> list[int]:
        """The BPE tokens of one match of the split pattern; a match that is a token itself stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        out, last, limit, state, moves, pairs = [], [-1], LOOKAHEAD, 0, self.moves, self.pairs
        if len(pairs) >= PAIRS:
            pairs.clear()
        for byte in data:
            known = moves.get(state << 8 | byte)
            state = self.move(state, byte) if known is None else known
            for token, length in self.ends[state]:
                pair = last[-length] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.follows(last[-length], token)
                if fits:
                    last.append(token)
                    break
            if len(last) > limit:
                last = self.settle(last, state, out)
                limit = max(LOOKAHEAD, 2 * len(last))
        return out + self.back(last, len(last) - 1)[::-1]

    def settle(self, last: list[int], state: int, out: list[int]) -> list[int]:
        """Emit the tokens that all continuations share; returns what is left of ``last``, from the border on.

        Whatever follows, one of the tokens under way goes on from its start, so the text is cut wherever the tokens
        before all of these starts are.
        """
        common = None
        for node in self.live[state]:
            at, cuts = len(last) - 1 - self.depth[node], set()
            while at > 0:
                cuts.add(at)
                at -= len(self.bytes_of[last[at]])
            common = cuts if common is None else common & cuts
        border = max(common, default=0)
        out.extend(self.back(last, border)[::-1])
        return last[border:]

    def back(self, last: list[int], at: int) -> list[int]:
        """Tokens of the text before a position, from right to left. ``last`` has the token that ends at each."""
        tokens = []
        while at > 0:
            tokens.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return tokens

class Encoder(dict):
    """Encodes texts to little-endian 32-bit token ids; as a dictionary, remembers the ids of matches."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer, self.latin, self.any = Transducer(ranks), latin_splitter(), regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        if len(self) >= MEMO:
            self.clear()
        ids = self.transducer.encode(match.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(match) <= 64:
            self[match] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text. White space after other text always begins a match, so long texts are cut there."""
        parts, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + SEGMENT)
            segment = text[start:cut.start() if cut else len(text)]
            split = self.any if ABOVE_LATIN.search(segment) else self.latin
            parts.append(b"".join(map(self.__getitem__, split(segment))))
            start += len(segment)
        return b"".join(parts)


@lru_cache(maxsize=1)
def latin_splitter():
    """``findall`` of :data:`SPLIT_PATTERN` for texts of code points below 256, with short classes: twice as fast."""
    every = "".join(map(chr, range(256)))
    letters, numbers, spaces = (re.escape("".join(regex.findall(kind, every))) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    for kind, members in ((r"\p{L}", letters), (r"\p{N}", numbers), (r"\S", "^" + spaces), (r"\s", spaces)):
        pattern = pattern.replace(kind, f"[{members}]")
    return re.compile(pattern).findall


@lru_cache(maxsize=1)
def _encoder(ranks: tuple[tuple[bytes, int], ...]) -> Encoder:
    return Encoder(dict(ranks))


def decode(ids: Iterable[int], token_bytes: list[bytes]) -> Iterator[str]:
    """Text of a stream of token ids, piece by piece.

    Characters may be spread over tokens: an incremental UTF-8 decoder holds unfinished ones back. Bytes that are not
    UTF-8 become U+FFFD.
    """
    machine, part = codecs.getincrementaldecoder("utf-8")("replace"), []
    for token in ids:
        part.append(token_bytes[token])
        if len(part) == 4096:
            yield machine.decode(b"".join(part))
            part = []
    yield machine.decode(b"".join(part), final=True)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, token_ids)`` for each row of ``docs``: ids of the whole text as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. There are no special tokens: text that looks like one is ordinary text.
    """
    ranks = tuple(read_ranks(ranks_path).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            ids = [encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, token_ids binary")


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, token_ids, text)`` from rows of ``(doc_id, token_ids)``; null ids give an empty text."""
    ranks = read_ranks(ranks_path)
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        token_bytes[rank] = token

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist(), token_bytes)) for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, text string")
