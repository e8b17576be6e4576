"""Reports that look at landed records by what they name: a register of
species, and kingdoms completed from other records of the same name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from biotally import config
from biotally.functions.text import clean_value
from biotally.sinks.files import stored

HOT_NAMES = 1000  # names at most whose kingdoms are sent to every task


def _most_frequent(value: str, count: str) -> Column:
    """The non-null value with the highest count; ties go to the first in code point order."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(count)).alias("n"), F.col(value).alias("value"))))["value"]


def complete_kingdoms(occ: DataFrame) -> DataFrame:
    """Every row with its cleaned kingdom; a missing one is taken from the other
    rows of the same cleaned name, where most of them have it, and ``filled``.

    Rows without a name neither give nor get a kingdom. Only rows that can be
    filled are joined. Names that many of them share, at most
    :data:`HOT_NAMES`, are looked up in place: each has at least its share of
    the rows, so there cannot be more. The others are shuffled by name.
    """
    name, kingdom = clean_value("scientific_name"), clean_value("kingdom")
    rows = occ.select("source", "timestamp", kingdom.alias("kingdom"), "scientific_name", name.alias("_name"))
    counted = rows.where("_name is not null").groupBy("_name", "kingdom").agg(F.count("*").alias("n"))
    known = stored(counted.groupBy("_name").agg(
        _most_frequent("kingdom", "n").alias("_found"), F.sum(F.when(F.col("kingdom").isNull(), F.col("n"))).alias("missing"))
        .where("_found is not null and missing > 0"), "kingdoms-by-name")
    share = (known.agg(F.sum("missing")).first()[0] or 0) / HOT_NAMES
    hot = known.where(F.col("missing") > share).select("_name", "_found")
    rare = known.where(F.col("missing") <= share).select("_name", F.col("_found").alias("_rare"))
    columns = ["source", "timestamp", "kingdom", "scientific_name"]
    as_it_is = rows.where("kingdom is not null or _name is null").select(*columns, F.lit(False).alias("filled"))
    looked_up = rows.where("kingdom is null and _name is not null").join(F.broadcast(hot), "_name", "left")
    in_place = looked_up.where("_found is not null").withColumn("kingdom", F.col("_found"))
    others = looked_up.where("_found is null").join(rare, "_name", "left").withColumn("kingdom", F.col("_rare"))
    filled = F.col("kingdom").isNotNull().alias("filled")
    return as_it_is.union(in_place.select(*columns, filled)).union(others.select(*columns, filled))


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode normalization form C."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def species_of(name: Column) -> Column:
    """The species of a cleaned and composed name: its first two words, where a hybrid sign belongs to the next word."""
    space = f"[{config.UNICODE_WHITESPACE}]+"
    return F.array_join(F.slice(F.split(F.regexp_replace(name, f"×{space}", "×"), space, 3), 1, 2), " ")


def with_species(names: DataFrame) -> DataFrame:
    """Add ``species`` to rows with a cleaned ``_name``; only names beyond ASCII leave the JVM to be composed."""
    beyond_ascii = F.col("_name").rlike("[^\\x00-\\x7F]")
    plain, other = names.where(~beyond_ascii), names.where(beyond_ascii)
    return plain.union(other.withColumn("_name", composed("_name"))).withColumn("species", species_of(F.col("_name")))


def species_records(occ: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, species, records)``: how many rows name each species, as :func:`species_register` reduces names."""
    names = stored(occ.groupBy("scientific_name", *keys).agg(F.count("*").alias("n"))
                   .withColumn("_name", clean_value("scientific_name")).where("_name is not null"), "counted-names")
    return with_species(names).groupBy(*keys, "species").agg(F.sum("n").alias("records"))


def species_richness(occ: DataFrame) -> DataFrame:
    """How diverse the records of each source are, and of all together (``source`` null):
    ``source, records, species, singletons, doubletons, chao1, shannon``.

    ``chao1`` estimates the number of species with those not recorded yet, from
    how many were recorded once or twice; ``shannon`` is the entropy of the
    species' shares in nats. Rows without a source count in the total only.
    """
    by_source = stored(species_records(occ, "source"), "species-by-source")
    overall = by_source.groupBy("species").agg(F.sum("records").alias("records")).select(
        F.lit(None).cast("string").alias("source"), "species", "records")
    n = F.col("records")
    found = by_source.where("source is not null").union(overall).groupBy("source").agg(
        F.sum(n).alias("records"), F.count("*").alias("species"), F.count_if(n == 1).alias("singletons"),
        F.count_if(n == 2).alias("doubletons"), F.sum(n * F.ln(n)).alias("_weighted"))
    unseen = F.col("singletons") * (F.col("singletons") - 1) / (2 * (F.col("doubletons") + 1))
    entropy = F.ln("records") - F.col("_weighted") / F.col("records")
    # Rounding must not take the entropy out of its range.
    return found.select("source", "records", "species", "singletons", "doubletons", (F.col("species") + unseen).alias("chao1"),
                        F.greatest(F.lit(0.0), F.least(entropy, F.ln("species"))).alias("shannon"))


def misspelled_species(occ: DataFrame) -> DataFrame:
    """Species one typing error away from one with more records:
    ``species, records, suggestion, suggestion_records``.

    An error is one character too many, missing or wrong, or two neighbours
    swapped. Of several suggestions the one with the most records counts, then
    the first in code point order.

    Each species is listed under what is left of it once the place of a possible
    error is taken out, with that place. Two species meet under a key exactly if
    they are one error apart there, so no pairs are compared, and each key needs
    its best member only. Keys are SHA-256 digests, as names may be long.
    """
    species = species_records(occ).select("species", "records", F.struct((-F.col("records")).alias("less"), "species").alias("me"))
    length = F.length("species")
    placed = species.select("*", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    at = F.col("at")
    before, two = F.substring("species", F.lit(1), at), F.substring("species", at + 1, F.lit(2))
    first, second = F.substring(two, 1, 1), F.substring(two, 2, 1)
    rest, after = F.substring("species", at + 2, length), F.substring("species", at + 3, length)

    def key(kind: str, *parts: Column) -> Column:
        return F.unhex(F.sha2(F.concat_ws("\0", F.lit(kind), *parts), 256))

    place = at.cast("string")
    entries = F.array(
        F.when(at == length, F.struct(F.lit("shorter").alias("role"), key("length", F.col("species")).alias("key"))),
        F.when(at < length, F.struct(F.lit("longer").alias("role"), key("length", F.concat(before, rest)).alias("key"))),
        F.when(at < length, F.struct(F.lit("equal").alias("role"), key("wrong", place, before, rest).alias("key"))),
        F.when((at < length - 1) & (first != second), F.struct(F.lit("equal").alias("role"), key(
            "swapped", place, before, F.least(first, second), F.greatest(first, second), after).alias("key"))))
    listed = placed.select("me", F.inline(F.filter(entries, lambda e: e.isNotNull())))

    def best(role: str) -> Column:
        return F.min(F.when(F.col("role") == role, F.col("me"))).over(Window.partitionBy("key"))

    other = F.when(F.col("role") == "shorter", best("longer")).when(F.col("role") == "longer", best("shorter")).otherwise(best("equal"))
    return (listed.select("me", other.alias("other")).where("other.less < me.less").groupBy("me").agg(F.min("other").alias("other"))
            .select("me.species", (-F.col("me.less")).alias("records"), F.col("other.species").alias("suggestion"),
                    (-F.col("other.less")).alias("suggestion_records")))


def species_register(occ: DataFrame) -> DataFrame:
    """One row per species, whatever the author, spelling or Unicode form of its
    names: ``species, kingdom, records, sources, spellings, first_seen,
    last_seen``. The kingdom is the one that most of its rows have.

    Rows are first counted by stored name, so that only distinct names are
    taken apart, and only those beyond ASCII leave the JVM to be composed.
    """
    names = stored(occ.groupBy("scientific_name", "source", "kingdom").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .withColumns({"_name": clean_value("scientific_name"), "kingdom": clean_value("kingdom")})
        .where("_name is not null"), "stored-names")
    reduced = with_species(names)
    # A row per species and kingdom first: the most frequent kingdom comes from the same pass as the totals.
    spelled = reduced.groupBy("species", "kingdom").agg(
        F.sum("n").alias("n"), F.collect_set("source").alias("sources"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    totals = spelled.groupBy("species").agg(
        _most_frequent("kingdom", "n").alias("kingdom"), F.sum("n").alias("records"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).cast("bigint").alias("sources"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    spellings = reduced.groupBy("species").agg(F.count_distinct("scientific_name").alias("spellings"))
    return totals.join(spellings, "species").select(
        "species", "kingdom", "records", "sources", "spellings", "first_seen", "last_seen")
