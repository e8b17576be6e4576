"""JSON column expressions built on Spark's own parser.

Spark's ``from_json`` stops after the first complete JSON value and ignores any
text after it. A payload counts as *one* JSON text only when it parses inside
two different wrappers:

* ``[`` text ``]`` must give an array of exactly one element, which rejects
  ``{..} {..}``, ``{..},{..}``, truncated text and trailing words; and
* ``{"v":`` text ``}`` must give a non-null ``v``, which rejects text that
  closes the first wrapper early, such as ``{..}] junk``.

Each wrapper is parsed once per payload; every field lookup then reads the
parsed values, so the extraction stays inside the JVM with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally import config
from biotally.functions.text import clean_value

# Strict JSON dialect: double-quoted strings only. Bare NaN / Infinity stay
# allowed (Spark's default), as numbers.
STRICT_JSON = {"allowSingleQuotes": "false"}
_CORRUPT = "_corrupt_record"
_STRICT_WITH_CORRUPT = {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT}


# Spark's parser rewrites numbers (0.0005 becomes 5.0E-4). Before parsing, each
# valid number outside strings is put into a string behind this mark, a code
# point that Unicode reserves for internal use; invalid numbers stay as they
# are, so the parser still rejects them.
_MARK = "\ufdd0"
_NUMBERS = (r'\G((?:[^"\d-]++|-(?!\d)|"(?:[^"\\]++|\\.)*+")*+)'
            r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?![\d.eE+-])")


def marked_numbers(text: Column) -> Column:
    """JSON text whose numbers survive parsing; :func:`as_written` undoes it."""
    return F.regexp_replace(text, _NUMBERS, f'$1"{_MARK}$2"')


def with_marked_fields(text: Column, keys: tuple[str, ...]) -> Column:
    """:func:`marked_numbers`, only for texts in which that can change the value
    of one of ``keys`` (in any case): it is a number with a fraction or an
    exponent, ``-0``, or an object or array, which may hold such numbers. Keys
    can also be written with escapes, so any escape of that kind counts too."""
    names = "|".join("".join(f"\\x{ord(c):02x}" if not c.isalnum() else c for c in key) for key in keys)
    matters = text.rlike(rf'(?i)"(?:{names})"\s*+:\s*+(?:[\[{{]|-0|-?\d++[.eE])') | text.contains("\\u00")
    return F.when(matters, marked_numbers(text)).otherwise(text)


def as_written(value: Column) -> Column:
    """A parsed value, or JSON text that the parser gave back, with the
    numbers as the original text writes them."""
    return F.regexp_replace(value, f'"{_MARK}([^"]*+)"|^{_MARK}', "$1")


def is_marked_number(value: Column) -> Column:
    return value.startswith(_MARK)


def _array_wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _object_wrapped(text: Column) -> Column:
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def with_single_object(df: DataFrame, text_col: str, out: str = "_p",
                       wrapper: str | None = config.WRAPPER_KEY, used: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``out``: the parse of ``text_col``, which must be exactly one JSON
    object, as ``struct<top: map<string,string>, wrapped: map<string,string>>``.

    ``top`` holds the object's members (NULL when the text is not one JSON
    object), ``wrapped`` the members of the object under the exact key
    ``wrapper`` (NULL unless that member holds an object). Nested values are
    kept as compact JSON text; numbers and booleans as their text, once
    :func:`as_written` has been applied to the values. That holds for the
    members that ``used`` names (in any case; by default all); others may have
    their numbers rewritten. The two
    wrapper parses are separate columns of one projection, so each runs once
    per row however often the result is used.
    """
    text = marked_numbers(F.col(text_col)) if used is None else with_marked_fields(F.col(text_col), used)
    # With partial results (Spark's default) a wrapper member that is not an
    # object only nulls that member, so one parse both checks the text and
    # types the member. Without them it would void the whole parse, so the
    # member gets a parse of its own.
    partial = df.sparkSession.conf.get("spark.sql.json.enablePartialResults", "true").lower() == "true"
    typed_here = bool(wrapper) and partial
    schema = (f"v struct<`{wrapper}`: map<string,string>>, {_CORRUPT} string" if typed_here
              else f"{_CORRUPT} string")
    columns = {
        "_as_array": F.from_json(_array_wrapped(text), "array<map<string,string>>", STRICT_JSON),
        "_as_object": F.from_json(_object_wrapped(text), schema, _STRICT_WITH_CORRUPT),
    }
    if wrapper and not typed_here:
        columns["_member"] = F.from_json(text, f"`{wrapper}` map<string,string>", STRICT_JSON)[wrapper]
    parsed = df.withColumns(columns)
    top = F.try_element_at(F.col("_as_array"), F.lit(1))
    closed = F.col("_as_object.v").isNotNull() if typed_here else F.col(f"_as_object.{_CORRUPT}").isNull()
    single = (F.size("_as_array") == 1) & top.isNotNull() & closed
    if not wrapper:
        wrapped = F.lit(None).cast("map<string,string>")
    else:
        wrapped = F.col("_as_object.v")[wrapper] if typed_here else F.col("_member")
    return parsed.withColumn(out, F.struct(F.when(single, top).alias("top"), F.when(single, wrapped).alias("wrapped"))) \
        .drop(*columns)


def with_json_kind(df: DataFrame, text_col: str, out: str = "json_kind") -> DataFrame:
    """Add ``out``: ``object``, ``other`` (one valid non-object JSON value) or
    ``invalid`` (not exactly one JSON text); NULL text gives NULL."""
    text = F.col(text_col)
    parsed = df.withColumns({
        "_as_array": F.from_json(_array_wrapped(text), "array<string>", STRICT_JSON),
        "_as_object": F.from_json(_object_wrapped(text), f"{_CORRUPT} string", _STRICT_WITH_CORRUPT),
    })
    valid = (F.size("_as_array") == 1) & F.col(f"_as_object.{_CORRUPT}").isNull()
    is_object = F.ltrim(text, F.lit(config.JSON_WHITESPACE)).startswith("{")
    kind = (F.when(text.isNull(), F.lit(None))
            .when(valid & is_object, F.lit("object"))
            .when(valid, F.lit("other"))
            .otherwise(F.lit("invalid")))
    return parsed.withColumn(out, kind).drop("_as_array", "_as_object")


def json_scalar_text(raw: Column) -> Column:
    """Text of a parsed member: numbers as written; Spark renders the bare
    JSON numbers NaN and Infinity as quoted words, which become the words a
    float prints as (``nan``, ``inf``, ``-inf``)."""
    return (F.when(raw == '"NaN"', F.lit("nan"))
            .when(raw == '"Infinity"', F.lit("inf"))
            .when(raw == '"-Infinity"', F.lit("-inf"))
            .otherwise(as_written(raw)))


def alias_entries(members: Column, aliases: tuple[str, ...]) -> Column:
    """The members whose key, lower-cased, is one of ``aliases``, in parse
    order, as ``array<struct<k, v>>`` with the lower-cased key. Computed once
    per object so each alias lookup scans only the few relevant entries."""
    wanted = [a.lower() for a in aliases]
    hits = F.filter(F.map_entries(members), lambda e: F.lower(e["key"]).isin(wanted))
    return F.transform(hits, lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v")))


def lookup_alias(entries: Column, alias: str) -> Column:
    """Value of ``alias`` in :func:`alias_entries` output; among keys equal
    ignoring case the entry parsed last wins, even when its value is null."""
    hits = F.filter(entries, lambda e: e["k"] == F.lit(alias.lower()))
    return F.try_element_at(hits, F.lit(-1))["v"]


def pick_alias(entries: Column, aliases: tuple[str, ...]) -> Column:
    """First alias whose value survives :func:`clean_value`, in priority order."""
    return F.coalesce(*[clean_value(json_scalar_text(lookup_alias(entries, a))) for a in aliases])


def pick_field(members: Column, aliases: tuple[str, ...]) -> Column:
    """Case-insensitive field lookup over one object's members (a map)."""
    return pick_alias(alias_entries(members, aliases), aliases)


def exact_member(members: Column, key: Column) -> Column:
    """The value of exactly ``key``; of repeated ones the last."""
    return F.try_element_at(F.filter(F.map_entries(members), lambda e: e["key"] == key), F.lit(-1))["value"]


def id_text(raw: Column, text: Column, key: Column, keys: tuple[str, ...]) -> Column:
    """A parsed member as an id: a non-empty string or a number as written.

    ``key`` is the member's name in each row, one of ``keys``. Other kinds of
    values read like strings that look like them, so only such values are
    parsed again from ``text``, by their kind."""
    def is_a(kind: str) -> Column:
        parsed = F.from_json(text, ", ".join(f"`{k}` {kind}" for k in keys), STRICT_JSON)
        return F.coalesce(*[F.when(key == k, parsed[k].isNotNull()) for k in keys], F.lit(False))

    other = (F.when(raw.isin("true", "false"), is_a("boolean"))
             .when(raw.startswith("{"), is_a("map<string,string>"))
             .when(raw.startswith("["), is_a("array<string>"))
             .otherwise(raw.isin("", '"NaN"', '"Infinity"', '"-Infinity"')))
    return F.when(~other, as_written(raw))


def escape_non_ascii(text: Column) -> Column:
    """JSON text with every non-ASCII character written as a ``\\uXXXX``
    escape (a surrogate pair above U+FFFF), as JSON writers that keep output
    ASCII do. Spark's JSON writer emits such characters as they are; texts
    without them are returned unchanged, so most rows skip the per-character
    work."""
    def escaped(c: Column) -> Column:
        units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
        pair = F.when(F.length(units) == 8, F.concat(F.lit("\\u"), F.substring(units, 5, 4))).otherwise(F.lit(""))
        return F.when(c.rlike("[^\\x00-\\x7F]"), F.concat(F.lit("\\u"), F.substring(units, 1, 4), pair)).otherwise(c)

    return F.when(text.rlike("[^\\x00-\\x7F]"), F.array_join(F.transform(F.split(text, ""), escaped), "")) \
        .otherwise(text)
