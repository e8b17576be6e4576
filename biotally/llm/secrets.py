"""Secrets in texts: known patterns, and strings that look random.

Beside assignments, access keys and hexadecimal strings, every long string is searched for windows of high Shannon
entropy, separately for each class of characters. Strings that match an allow-list are not reported for their entropy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.storage import text_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
RUN = re.compile(r"[A-Za-z0-9]{20,}")  # searched by itself too, as signs before or after a key hide its class
# Classes from the narrowest to the widest: all characters of a string must be of the class; the least entropy, in bits
# per character, that a window of 20 of them must reach. 20 characters can have 4.32 bits at most. 99 of 100 random
# windows reach the values for base32, for letters of one case with digits, and for letters of both cases with digits.
# Letters alone and strings with signs are often names or paths, and need more.
CLASSES = ((re.compile(r"[0-9]+"), 3.1), (re.compile(r"[0-9A-Fa-f]+"), 3.2), (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 3.34),
           (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.4), (re.compile(r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]+"), 3.64),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9))
# Identifiers and text that only look random: UUIDs, words joined by signs, words in one case, numbers with separators.
# Every string matches in one way only, so that a mismatch is found in one pass.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[A-Z]?[a-z]*([_/=-][A-Z]?[a-z]*)*", r"[A-Z]+([_/=-][A-Z]*)*",
           r"[0-9]+([_/=-][0-9]*)+", r"(.)\1*")
BITS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 2))]  # a window holds one more character for a moment


def random_part(text: str, least: float) -> tuple[int, int] | None:
    """Start and end of the part covered by windows of at least ``least`` bits per character, from first to last.

    The counts of characters are kept while the window slides: each step takes one character out and one in.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for at, char in enumerate(text):
        count = counts.get(char, 0)
        counts[char] = count + 1
        total += BITS[count + 1] - BITS[count]
        if at >= WINDOW:
            count = counts[text[at - WINDOW]]
            counts[text[at - WINDOW]] = count - 1
            total += BITS[count - 1] - BITS[count]
        if at >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= least:
            first, last = at - WINDOW + 1 if first is None else first, at + 1
    return None if first is None else (first, last)


def find_secrets(text: str | None, allowed: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all spans, sorted; kinds are positions in :data:`KINDS`, ends are exclusive.

    Spans of the three patterns are whole matches: an assigned value has 12 characters or more, an access key 18, a
    hexadecimal string 16. A part of high entropy is reported unless they cover all of it, so that it can
    overlap them.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known: list[list[int]] = []
    for start, _, end in sorted(found):
        if known and start <= known[-1][1]:
            known[-1][1] = max(end, known[-1][1])
        else:
            known.append([start, end])
    for match in CANDIDATE.finditer(text):
        if any(pattern.fullmatch(match[0]) for pattern in allowed):
            continue
        parts = []
        for first, last in {match.span(), *(run.span() for run in RUN.finditer(text, *match.span()))}:
            string = text[first:last]
            if not any(pattern.fullmatch(string) for pattern in allowed):
                part = random_part(string, next(bits for kind, bits in CLASSES if kind.fullmatch(string)))
                parts += [(first + part[0], first + part[1])] if part else []
        if parts:
            start, end = min(start for start, _ in parts), max(end for _, end in parts)
            before = bisect_left(known, [start + 1]) - 1  # the last that begins at or before the part
            if before < 0 or known[before][1] < end:
                found.append((start, 3, end))
    return sorted(found)


def scan(docs: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``(doc_id, spans)`` for each row: an array of ``(kind, start, end)`` in code points, by start and kind.

    Whole texts are read. ``allow`` has patterns of whole strings that are no secrets however random they look. Null
    and empty texts have no spans; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = [re.compile(pattern) for pattern in allow]
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text_of(text), allowed)]
                     for text in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
