"""Row-at-a-time brute-force versions, used only to check the Spark
jobs on small tables."""

from __future__ import annotations

import json
import re

KINGDOM_ALIASES = ("dwc:kingdom", "kingdom", "taxonkingdom", "taxon_kingdom")
NAME_ALIASES = ("dwc:scientificname", "scientificname", "scientific_name", "acceptedscientificname",
                "canonicalname", "taxonname", "species")
NULL_WORDS = ("", "null", "none", "nan")


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


class Members(list):
    """An object as its (key, value) pairs, in the order of the text."""


class Number(str):
    """A number as the text writes it."""


_INVALID = object()


def load_one(text: str | None, **options):
    """The single JSON value of ``text`` (strict JSON plus NaN/Infinity), or
    a marker object when it is not exactly one JSON text."""
    if text is None:
        return _INVALID
    try:
        return json.loads(text, **options)
    except ValueError:
        return _INVALID


def json_text(v) -> str:
    if isinstance(v, Members):
        return "{" + ",".join(f"{json_text(k)}:{json_text(x)}" for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(json_text, v)) + "]"
    return v if isinstance(v, Number) else json.dumps(v, ensure_ascii=False)


def _text(v) -> str | None:
    if v is None or isinstance(v, str):
        return v
    return str(v) if isinstance(v, float) else json_text(v)


def clean(v) -> str | None:
    text = (_text(v) or "").strip().lower()
    return text if text not in NULL_WORDS else None


def field(members: Members, aliases) -> str | None:
    """The value of the best alias that has one. The pair that stands last
    decides what a key means, whatever the case of its letters."""
    deciding = dict((aliases.index(key.lower()), clean(value)) for key, value in members if key.lower() in aliases)
    return next((value for _, value in sorted(deciding.items()) if value is not None), None)


def tolerant(value: bytes | None) -> tuple[str | None, str | None]:
    top = load_one(decode(value), object_pairs_hook=Members, parse_float=Number, parse_int=Number)
    if not isinstance(top, Members):
        return None, None
    wrapped = [v for k, v in top if k == "data"][-1:]
    levels = [top, *(v for v in wrapped if isinstance(v, Members))]
    return tuple(next(filter(None, (field(level, aliases) for level in levels)), None)
                 for aliases in (KINGDOM_ALIASES, NAME_ALIASES))


def json_kind(text: str | None) -> str | None:
    if text is None:
        return None
    obj = load_one(text)
    if obj is _INVALID:
        return "invalid"
    return "object" if isinstance(obj, dict) else "other"


def invalid_reason(value: bytes | None) -> str | None:
    text = decode(value)
    if text is None:
        return "null_value"
    if text.strip() == "":
        return "empty_value"
    kind = json_kind(text)
    return {"invalid": "not_json", "other": "not_object"}.get(kind)


def truthy(v) -> bool:
    return bool(v)


_SKIP = object()


def _strict_text(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return '"NaN"'
    if isinstance(v, float) and v in (float("inf"), float("-inf")):
        return '"Infinity"' if v > 0 else '"-Infinity"'
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (list, dict, bool)) else str(v)


def strict(value: bytes | None):
    """First-generation fields under the lenient reading: single-quoted
    strings accepted, text after a complete value ignored."""
    text = decode(value)
    if text is None:
        return None, None
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        # The lenient reader also takes single-quoted strings.
        requoted = re.sub(r"'([^'\\\"]*)'", r'"\1"', text)
        try:
            obj, _ = json.JSONDecoder().raw_decode(requoted.lstrip(" \t\n\r"))
        except ValueError:
            return None, None
    if not isinstance(obj, dict):
        return None, None

    def first(*keys):
        for k in keys:
            t = _strict_text(obj.get(k))
            if t is not None:
                return t.lower().strip(" ")
        return None
    return first("dwc:kingdom", "kingdom"), first("dwc:scientificName", "scientificname")


def is_skip(v) -> bool:
    return v is _SKIP
