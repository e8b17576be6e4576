"""SentencePiece BPE encoding by a table of each prefix's last token, and decoding.

BPE encodes a text as a series of tokens exactly if it leaves each pair of neighbours as it is. So every prefix of a text
has a single last token: the one piece ending there that may follow the last token before its own start. An automaton
finds all pieces that end at each place in one pass, the table keeps the fitting one, and the ids are read from its end.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces; in a text it counts as one
MEMO = 200_000  # runs of characters whose ids a task remembers at once
PAIRS = 1_000_000  # pairs of tokens whose check it remembers


class Pieces:
    """The pieces of a BPE model with byte fallback, and which of them may follow each other."""

    def __init__(self, model: bytes):
        loaded = SentencePieceProcessor(model_proto=model)
        self.size = len(loaded)
        texts = [loaded.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
        self.texts = {i: texts[i] for i in plain}
        self.scores = {texts[i]: loaded.get_score(i) for i in plain}
        if any(SPACE in text.lstrip(SPACE) for text in self.scores) or loaded.normalize(" a  Åﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}Åﬁ{SPACE}":
            raise ValueError("only models that keep texts as they are and have spaces at the start of pieces are supported")
        self.byte_ids = [loaded.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.bytes_of = [" ⁇ ".encode() if loaded.is_unknown(i) else b"" if loaded.is_control(i) else bytes([int(t[3:5], 16)]) if loaded.is_byte(i)
                         else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(texts[i], i)
        self.automaton.make_automaton()
        self.lengths = [len(text) for text in texts]
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """BPE of a short text, step by step: of all neighbours that form a piece the best are joined, the first of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, pair: int) -> bool:
        """Whether BPE leaves two tokens as they are; ``pair`` is the first one's id times ``size`` plus the second's.

        The first is -1 at the start of a text and after a character without a piece, which never joins anything.
        """
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        before, token = divmod(pair, self.size)
        parts = [self.texts[i] for i in (before, token) if i >= 0]
        self.pairs[pair] = fits = self.merged("".join(parts)) == parts
        return fits

    def encode(self, text: str) -> list[int]:
        """Token ids of a text with :data:`SPACE` for spaces, found in one pass."""
        last, size, lengths, pairs = [-1] * (len(text) + 1), self.size, self.lengths, self.pairs
        for end, token in self.automaton.iter(text):
            if last[end + 1] < 0:
                pair = last[end + 1 - lengths[token]] * size + token
                if pairs[pair] if pair in pairs else self.fits(pair):
                    last[end + 1] = token
        ids, end = [], len(text)
        while end:
            token = last[end]
            if token >= 0:
                ids.append(token)
                end -= lengths[token]
            else:  # a character without a piece stands as its bytes
                ids.extend(self.byte_ids[byte] for byte in reversed(text[end - 1].encode()))
                end -= 1
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, without the space that encoding puts before it; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        first = next((i for i in ids if self.bytes_of[i]), -1)
        return text[1:] if self.texts.get(first, "").startswith(SPACE) else text


class Memo(dict):
    """Results of a function by text. Of older results only those asked for again stay."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if len(self) >= MEMO:
            self.older = dict(self)
            self.clear()
        if len(text) <= 64:
            self[text] = found
        return found


class Encoder:
    """Encodes texts to 32-bit ids, run by run, where no piece reaches from one run into the next.

    Runs are made of signs or of other characters, each with the spaces before them. Signs are ASCII punctuation and all
    characters that share a piece with a sign.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, signs, more = pieces, set(), set(string.punctuation + "\n")
        while more - signs:
            signs |= more
            more = {c for text in pieces.scores if not signs.isdisjoint(text) for c in text.lstrip(SPACE)}
        some = re.escape("".join(sorted(signs)))
        self.runs = re.compile(f"{SPACE}*[^{some}{SPACE}]+|{SPACE}*[{some}]+|{SPACE}+").findall
        self.ids = Memo(lambda run: np.array(pieces.encode(run), dtype="<i4").tobytes())

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.ids.__getitem__, self.runs(SPACE + text.replace(" ", SPACE)))) if text else b""


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(Pieces(model))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs``: the whole text's token ids, without begin or end ids.

    ``model_path`` is a BPE model with byte fallback that the driver can read. Null and empty texts have no ids.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            found = [encoder.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in batch.column(1)]
            ends = pa.array(accumulate((len(ids) // 4 for ids in found), initial=0), pa.int32())
            ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.record_batch([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, text)`` from rows of ``(doc_id, ids)``; null ids give an empty text."""
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(model).pieces
        for batch in batches:
            texts = [pieces.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in batch.column(1)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
