"""String column expressions: decoding, cleaning, window labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotally import config


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary message value as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(as_col(value).cast("string"))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, NBSP...)."""
    return F.btrim(as_col(c), F.lit(config.UNICODE_WHITESPACE))


def clean_value(c: Column | str, null_words: tuple[str, ...] = config.NULL_WORDS) -> Column:
    """Current cleaning rule: strip Unicode whitespace, lower-case, and turn
    empty strings and the words ``null``, ``none`` and ``nan`` into NULL.

    Inner whitespace, quote marks and Unicode forms are kept as they are.
    """
    cleaned = F.lower(strip_unicode_space(c))
    return F.when(~cleaned.isin(*null_words), cleaned)


def first_normalized(*cols: Column | str) -> Column:
    """First-generation rule: first non-null value, lower-cased, then stripped
    of U+0020 spaces only. Empty strings and sentinel words survive."""
    return F.trim(F.lower(F.coalesce(*[as_col(c) for c in cols])))


def window_label(ts: Column | str, fmt: str = config.DATED_LABEL) -> Column:
    """A window bound formatted as text in the session time zone."""
    return F.date_format(as_col(ts), fmt)
