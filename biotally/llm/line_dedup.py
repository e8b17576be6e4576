"""Removal of passages of several lines that other documents repeat, with DataFrame functions only.

Lines are hashed, and the hashes alone decide where a chunk may end, so that a passage is cut in the same places
wherever it stands. Chunks that several documents hold are removed from all but the first of them, once the removed
lines have been compared byte by byte with those that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.llm.storage import free_name, stored

CHUNK_WORDS = 25  # a chunk is closed at the first possible line from so many words on
CHUNK_LINES = 16  # or after so many lines
LONG_LINE = 12  # a line of so many words may always end a chunk


def _chunks_from(lines: Column, seed: int) -> Column:
    """For every line, the chunk that begins there: ``(at, size, key, words)``, ``words`` per line.

    ``lines`` holds structs ``(hash, words, end)``. The key rolls over the hashes of the chunk's lines.
    """
    def add(chunk: Column, line: Column) -> Column:
        words = chunk["total"] + line["words"]
        longer = F.struct(F.xxhash64(chunk["key"], line["hash"]).alias("key"), words.alias("total"),
                          (chunk["size"] + 1).alias("size"), (line["end"] & (words >= CHUNK_WORDS)).alias("closed"))
        return F.when(chunk["closed"], chunk).otherwise(longer)

    empty = F.struct(F.lit(seed).cast("long").alias("key"), F.lit(0).alias("total"), F.lit(0).alias("size"),
                     F.lit(False).alias("closed"))

    def chunk(_: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), F.aggregate(F.slice(lines, at + 1, CHUNK_LINES), empty, add).alias("chunk"))

    whole = (F.filter(F.transform(lines, chunk),
                      lambda c: (c["chunk"]["total"] >= CHUNK_WORDS) | (c["chunk"]["size"] == CHUNK_LINES)))
    return F.transform(whole, lambda c: F.struct(
        c["at"].alias("at"), c["chunk"]["size"].alias("size"), c["chunk"]["key"].alias("key"),
        F.transform(F.slice(lines, c["at"] + 1, c["chunk"]["size"]), lambda x: x["words"]).alias("words")))


def line_chunks(docs: DataFrame) -> DataFrame:
    """Content-defined chunks ``(doc_id, key, first, words)`` of all texts; ``first`` counts lines from 0.

    A chunk begins at every line and ends where a boundary allows it, and another one ends at every line and begins at
    a boundary: a shared passage is thereby covered up to its edges, whatever surrounds it. A line is no boundary if
    its hash exceeds those of both neighbours and the line is short.
    """
    # A generator keeps the optimizer from repeating the array's expression for each of its elements.
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        F.when(F.trim(line) == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
        .alias("words")))
    hashed = docs.where("doc_id is not null and text is not null").select("doc_id", F.explode(F.array(lines)).alias("lines"))

    def end(line: Column, at: Column) -> Column:
        last = F.size("lines") - 1
        before = F.when(at > 0, F.get("lines", at - 1)["hash"])
        after = F.when(at < last, F.get("lines", at + 1)["hash"])
        peak = F.coalesce(line["hash"] > before, F.lit(True)) & F.coalesce(line["hash"] >= after, F.lit(True))
        return F.struct(line["hash"].alias("hash"), line["words"].alias("words"),
                        ((line["words"] >= LONG_LINE) | ~peak).alias("end"))

    ended = hashed.select("doc_id", F.explode(F.array(F.transform("lines", end))).alias("lines"))
    both = ended.select("doc_id", "lines", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).select(
        "doc_id", "back", F.explode(F.array(F.when(F.col("back"), F.reverse("lines")).otherwise(F.col("lines"))))
        .alias("lines"))
    chunks = both.select("doc_id", "back", F.size("lines").alias("count"),
                         F.explode(_chunks_from(F.col("lines"), 0)).alias("chunk"))
    first = F.when(F.col("back"), F.col("count") - F.col("chunk.at") - F.col("chunk.size")).otherwise(F.col("chunk.at"))
    return chunks.select("doc_id", F.xxhash64("chunk.key", "back").alias("key"), first.alias("first"),
                         F.when(F.col("back"), F.reverse("chunk.words")).otherwise(F.col("chunk.words")).alias("words"))


def repeated_runs(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """``(doc_id, runs)`` for documents with lines in repeated chunks; a run is ``(first, last, copied)``.

    Copied lines stand in an earlier document (one with a smaller ``doc_id``) too; shorter runs of them than
    ``min_words`` count as not copied.
    """
    chunks = line_chunks(docs)
    repeated = stored(chunks.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other"))
                      .where("keeper < other").select("key", "keeper"), "repeated-chunks")
    lines = (chunks.join(repeated, "key")
             .select("doc_id", "first", (F.col("doc_id") > F.col("keeper")).alias("copied"), F.posexplode("words"))
             .groupBy("doc_id", (F.col("first") + F.col("pos")).alias("line"))
             .agg(F.max("copied").alias("copied"), F.max("col").alias("words")))
    island = F.col("line") - F.row_number().over(Window.partitionBy("doc_id", "copied").orderBy("line"))
    return (lines.withColumn("island", island).groupBy("doc_id", "copied", "island")
            .agg(F.min("line").alias("first"), F.max("line").alias("last"), F.sum("words").alias("words"))
            .groupBy("doc_id").agg(F.collect_list(F.struct(
                "first", "last", (F.col("copied") & (F.col("words") >= min_words)).alias("copied"))).alias("runs")))


def drop_repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """``docs`` without passages of at least ``min_words`` words that stand in an earlier document as well.

    Every passage stays in the document with the smallest ``doc_id`` that has it. All rows and columns stay; only
    ``text`` changes, and a text that is nothing but repeated passages becomes empty. Rows with the same ``doc_id``
    count as one document; those without ``doc_id`` or text are neither compared nor changed. If a line that is to go
    has no equal among those that stay (hashes can collide), its document is left as it is.
    """
    found, spot = free_name(docs, "runs"), free_name(docs, "run_doc_id")
    runs = repeated_runs(docs, min_words).select(F.col("doc_id").alias(spot), F.col("runs").alias(found))
    marked = stored(docs.join(runs, docs["doc_id"] == runs[spot], "left").drop(spot), "marked-lines")

    def seen(at: Column) -> Column:
        return F.exists(found, lambda run: at.between(run["first"], run["last"]))

    def goes(at: Column) -> Column:
        return F.exists(found, lambda run: run["copied"] & at.between(run["first"], run["last"]))

    split = F.split("text", "\n", -1)
    lines = marked.where(F.col(found).isNotNull()).select("doc_id", F.explode(F.filter(F.transform(
        split, lambda line, at: F.struct(line.alias("line"), goes(at).alias("goes"), seen(at).alias("seen"))),
        lambda x: x["seen"])).alias("x")).select("doc_id", "x.line", "x.goes")
    lost = stored(lines.groupBy("line").agg(F.min("goes").alias("goes")).where("goes").select("line"), "unmatched-lines")
    shorter = F.array_join(F.filter(split, lambda line, at: ~goes(at)), "\n")
    changed = F.exists(found, lambda run: run["copied"])
    if not lost.isEmpty():
        doubtful = stored(lines.where("goes").join(lost, "line").select(F.col("doc_id").alias(spot)).distinct(), "doubtful")
        marked = marked.join(doubtful, marked["doc_id"] == doubtful[spot], "left")
        changed = changed & F.col(spot).isNull()
    return marked.withColumn("text", F.when(changed, shorter).otherwise(F.col("text"))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
