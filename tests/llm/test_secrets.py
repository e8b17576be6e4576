"""The secret scan against the patterns as they are stated, and entropy against its definition. All secrets are made up."""

import random
import re
from collections import Counter
from math import log2

from biotally.llm.secrets import ALLOWED, CLASSES, WINDOW, find_secrets, random_part, scan

ALLOW = [re.compile(p) for p in ALLOWED]
MADE_UP_KEY = "q7Zx9LmK2vTb8RwYc4NdPs6Hf"


def slow_base(text):
    out = []
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, least in ((0, assign, 12), (1, r"(AKIA[A-Z0-9]+)", 18), (2, r"([0-9a-f]+)", 16)):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(out)


def test_base_spans_match_their_statement():
    rng = random.Random(2)
    parts = ["password", "PassWD", "token", "toKen", "api_key", "apikey", "secret", "ſecret", "=", ":", " ", "'", '"', "é", "abcdef012345",
             "0123456789abcdef", "AKIA", "AKIAABCDEFGHIJKLMN", "Z9", "x.y-z", "\n", "ghijklmnopqr"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert [s for s in find_secrets(text, ALLOW) if s[1] < 3] == slow_base(text)


def test_entropy_of_sliding_windows():
    rng = random.Random(3)
    for _ in range(300):
        text, least = "".join(rng.choices("abcdefghijklmnop", [9, 9, 9, *range(1, 14)], k=rng.randrange(20, 70))), 3.1
        windows = [text[i:i + WINDOW] for i in range(len(text) - WINDOW + 1)]
        entropy = [-sum(n / WINDOW * log2(n / WINDOW) for n in Counter(w).values()) for w in windows]
        high = [i for i, e in enumerate(entropy) if e >= least]
        if not any(abs(e - least) < 1e-9 for e in entropy):
            assert random_part(text, least) == ((high[0], high[-1] + WINDOW) if high else None)


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    fine = ["thisisaverylongwordofprose", "123e4567-e89b-12d3-a456-426614174000", "some_snake_case_name_here", "=" * 40]
    rows = [(1, f"é key {MADE_UP_KEY} end", 1), (2, " ".join(fine), 2), (3, None, 3), (4, "", 4), (None, f"password={MADE_UP_KEY}", 5),
            (6, "word " * 200_000 + MADE_UP_KEY, 6)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, spans int")
    got = sorted(((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in scan(docs).collect()), key=str)
    key = ("entropy", 6, 31)
    want = [(1, [key]), (1, [key]), (2, []), (3, []), (4, []), (None, [("assign", 0, 34)]), (6, [("entropy", 1_000_000, 1_000_025)])]
    assert got == sorted(want, key=str)
    assert scan(docs.limit(0)).count() == 0 and [bits for _, bits in CLASSES] == sorted(bits for _, bits in CLASSES)


def test_share_of_random_keys_found():
    rng, lower, upper, digits = random.Random(7), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower + digits, upper + digits, lower + "234567", upper + "234567", lower + upper + digits):
        for length, least in ((20, 0.96), (32, 0.98), (40, 0.98)):
            for around in ("{}", "key-{}", "{}===="):
                keys = [around.format("".join(rng.choices(alphabet, k=length))) for _ in range(500)]
                keys = [key for key in keys if any(c in digits for c in key)]  # letters of one case alone count as words
                found = sum(bool(find_secrets(key, ALLOW)) for key in keys) / len(keys)
                assert found >= least, (alphabet, length, around, found)


def test_a_key_beside_a_known_pattern_is_not_lost():
    digits, key = "0123456789abcdef" * 2, MADE_UP_KEY + "Wd3Jt6XgE1uVh5M"
    for text, known in ((f"{digits}-{key}", (0, 2, 32)), (f"{key}-{digits}", (41, 2, 73))):
        spans = find_secrets(text, ALLOW)
        assert known in spans and any(kind == 3 and start <= text.index(key) and end >= text.index(key) + len(key)
                                      for start, kind, end in spans)
    assert find_secrets(f"token={key}", ALLOW) == [(0, 0, 46)]


def test_near_misses_of_the_allow_list_take_one_pass():
    for text in ("-" * 5000 + "9", "-".join(["ab"] * 5000) + "-9", "1" + "-" * 5000 + "x", "A" + "=" * 5000 + "x"):
        assert find_secrets(text, ALLOW) == []
