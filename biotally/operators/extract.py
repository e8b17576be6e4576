"""From provider messages to occurrence rows.

Works unchanged on batch and streaming DataFrames. Message columns follow the
topic reader's layout: ``topic, partition, offset, timestamp, value``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally import config
from biotally.functions.json import alias_entries, exact_member, id_text, pick_alias, with_single_object
from biotally.functions.text import decode_utf8, first_normalized

OCCURRENCE_COLUMNS = ("source", "timestamp", "kingdom", "scientific_name")


def subscribe(messages: DataFrame, topics: Iterable[str] = config.PROVIDERS) -> DataFrame:
    """Keep only messages of the subscribed topics; others are never read."""
    return messages.where(F.col("topic").isin(list(topics)))


def decode_messages(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Topic becomes ``source``; the binary value becomes UTF-8 ``json_str``
    (invalid bytes replaced by U+FFFD); ``timestamp`` is kept, plus ``keep``."""
    return messages.select(
        F.col("topic").alias("source"),
        *[F.col(c) for c in keep],
        "timestamp",
        decode_utf8("value").alias("json_str"),
    )


def _fields_barrier(df: DataFrame, keep: list[str], *fields: Column) -> DataFrame:
    # Emitting the fields through a one-element generator stops the
    # optimizer from copying the JSON parse into a later filter on them.
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def extract_strict(decoded: DataFrame, text_col: str = "json_str", keep: Iterable[str] | None = None) -> DataFrame:
    """First-generation extraction: four exact, case-sensitive keys.

    Spark's lenient JSON reading applies: single quotes are accepted and text
    after a complete object is ignored; anything else gives nulls. Kingdom is
    ``dwc:kingdom`` else ``kingdom``, name ``dwc:scientificName`` else
    ``scientificname``, each lower-cased and stripped of U+0020 spaces only.
    Numbers are as that reader writes them: ``0.0005`` gives ``5.0e-4``.
    """
    keep = [c for c in decoded.columns if c != text_col] if keep is None else list(keep)
    keys = config.STRICT_KINGDOM_KEYS + config.STRICT_NAME_KEYS
    schema = ", ".join(f"`{k}` string" for k in keys)
    parsed = decoded.select(*keep, F.from_json(F.col(text_col), schema).alias("_p"))
    kingdom = first_normalized(*[F.col("_p")[k] for k in config.STRICT_KINGDOM_KEYS])
    name = first_normalized(*[F.col("_p")[k] for k in config.STRICT_NAME_KEYS])
    return _fields_barrier(parsed, keep, kingdom.alias("kingdom"), name.alias("scientific_name"))


def extract_fields(
    decoded: DataFrame,
    fields: Mapping[str, tuple[str, ...]],
    text_col: str = "json_str",
    keep: Iterable[str] | None = None,
    wrapper: str = config.WRAPPER_KEY,
    id_keys: Mapping[str, str] | None = None,
    objects_only: bool = False,
) -> DataFrame:
    """Current extraction of any fields, each a column name with its aliases:
    any key case, null sentinels, and one level of fallback into the object
    under ``wrapper``.

    The text must be exactly one JSON object (double-quoted strings, nothing
    after it). Values clean to their text, stripped of Unicode whitespace and
    lower-cased; empty, ``null``, ``none`` and ``nan`` count as missing. Each
    field takes the first alias with a value at the top level, else the first
    under ``wrapper``. Fields resolve independently, all from one parse.

    ``id_keys`` maps each ``source`` to the exact top-level key of its record
    ids and adds ``record_id``: a non-empty string or a number as written.
    ``objects_only`` leaves out rows whose text is not one JSON object.
    """
    keep = [c for c in decoded.columns if c != text_col] if keep is None else list(keep)
    # One pass over each object's keys keeps the few members any alias names.
    aliases = tuple(dict.fromkeys(a for names in fields.values() for a in names))
    keys = tuple((id_keys or {}).values())
    parsed = with_single_object(decoded.select(*keep, text_col), text_col, "_p", wrapper, aliases + keys)
    found = {"_top": alias_entries(F.col("_p.top"), aliases), "_wrapped": alias_entries(F.col("_p.wrapped"), aliases)}
    if objects_only:
        found["_object"] = F.col("_p.top").isNotNull()
    record_id = []
    if id_keys:
        key = F.coalesce(*[F.when(F.col("source") == source, F.lit(k)) for source, k in id_keys.items()])
        found |= {"_text": F.col(text_col), "_key": key, "_id": exact_member(F.col("_p.top"), key)}
        record_id = [id_text(F.col("_id"), F.col("_text"), F.col("_key"), keys).alias("record_id")]
    staged = parsed.select(*keep, *[c.alias(name) for name, c in found.items()])
    values = [F.coalesce(pick_alias(F.col("_top"), names), pick_alias(F.col("_wrapped"), names)).alias(field)
              for field, names in fields.items()]
    if not objects_only:
        return _fields_barrier(staged, keep, *record_id, *values)
    return _fields_barrier(staged, keep, *record_id, *values, F.col("_object")).where("_object").drop("_object")


def extract_tolerant(decoded: DataFrame, text_col: str = "json_str", keep: Iterable[str] | None = None) -> DataFrame:
    """Kingdom and scientific name by the current extraction."""
    return extract_fields(decoded, config.TOLERANT_FIELDS, text_col, keep)


def drop_unidentified(df: DataFrame) -> DataFrame:
    """Keep rows with a kingdom or a name; every report counts survivors."""
    return df.where(F.col("kingdom").isNotNull() | F.col("scientific_name").isNotNull())


def require_source(occurrences: DataFrame) -> DataFrame:
    """The four occurrence columns, rows with a source only."""
    return occurrences.select(*OCCURRENCE_COLUMNS).where(F.col("source").isNotNull())


def require_name(occurrences: DataFrame) -> DataFrame:
    """Rows with a scientific name only."""
    return occurrences.where(F.col("scientific_name").isNotNull())


def ingest_frame(messages: DataFrame, mode: str = "tolerant", topics: Iterable[str] = config.PROVIDERS) -> DataFrame:
    """Messages to landed occurrence rows: subscribe, decode, extract, drop
    unidentified. ``mode`` is ``tolerant`` (current) or ``strict`` (first
    generation)."""
    decoded = decode_messages(subscribe(messages, topics))
    if mode == "tolerant":
        fields = extract_tolerant(decoded, keep=["source", "timestamp"])
    elif mode == "strict":
        fields = extract_strict(decoded, keep=["source", "timestamp"])
    else:
        raise ValueError(f"unknown extraction mode {mode!r}; use 'tolerant' or 'strict'")
    return drop_unidentified(fields).select(*OCCURRENCE_COLUMNS)
