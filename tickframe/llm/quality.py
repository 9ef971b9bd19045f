"""Quality rules for documents: statistics of each text, and lines that too many documents share.

Menus, notices and templates betray themselves by standing in many documents of one host. Lines are
normalised and hashed, the distinct documents of each (host, line) are counted, lines above the limit are
removed, and documents with too little left are rejected. The limit is a share of the host's documents, so
that verdicts do not change as a host grows. Counting combines on the map side, so a line that every
document has costs a task one row.

Everything runs as DataFrame operations. Texts are read once: their statistics and line hashes are stored,
and counting and judging work on those. Texts are only stored along if the caller asks for clean_text.

Defined results: a null text counts as empty; a null host is a host of its own; a repeated row (same host,
id and text) counts as one document, and each of its copies gets the verdict of a single one. Rows with a
null id are judged like others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.expressions import WORD, let, word_list
from tickframe.session import cut_lineage, prepare

MOST_SHARING_PERCENT = 5        # documents of a host that may share a line
ALWAYS_MAY_SHARE = 5            # documents that may share a line however small the host
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50      # words in repeated three-word windows
MOST_REMOVED_PERCENT = 50       # words in removed lines
SYMBOLS = "[^#*$%&|<>]+"


def repeated_window_words(word_hashes: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(word_hashes) - 3),
                          lambda i: F.xxhash64(F.get(word_hashes, i), F.get(word_hashes, i + 1), F.get(word_hashes, i + 2)))

    def covered(found: Column) -> Column:
        # Equal windows become neighbours; their places, in order, cover three words each but for overlaps.
        order = F.sort_array(F.arrays_zip(found.alias("h"), F.sequence(F.lit(0), F.size(found) - 1).alias("i")))
        again = lambda s: F.filter(s, lambda e, i: e["h"].eqNullSafe(F.get(s, i - 1)["h"]) | e["h"].eqNullSafe(F.get(s, i + 1)["h"]))
        places = let(order, lambda s: F.sort_array(again(s)["i"]))
        return let(places, lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
                                                 F.lit(0), lambda s, x: s + x))

    repeats = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(word_hashes) < 4, 0).otherwise(repeats)


def word_statistics(text: Column) -> Column:
    """struct(n_words, word_chars, n_repeat_words) of a text."""
    return let(word_list(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), repeated_window_words).cast("long").alias("n_repeat_words")))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits, punctuation and spacing; null without letters."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))
    return let(plain, lambda p: F.when(p != "", F.xxhash64(p)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, host) with the statistics of each text, the key and number of words of each
    of its lines, and hashes of the host and of the whole row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    with_word = F.filter(lines, lambda x: x.rlike(WORD))
    return docs.select(
        "*", word_statistics(text).alias("of_words"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(with_word, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.transform(lines, line_key).alias("line_keys"),
        F.transform(lines, lambda x: F.regexp_count(x, F.lit(WORD))).alias("line_words"),
        F.xxhash64(F.col("host").isNull(), "host").alias("host_key"),
        F.xxhash64(F.col("doc_id").isNull(), "doc_id", text).alias("row_key"))


def shared_lines(measured: DataFrame, most: int = ALWAYS_MAY_SHARE, percent: float = MOST_SHARING_PERCENT) -> DataFrame:
    """(host_key, shared): keys of the lines that more than ``percent`` of a host's documents have, and more
    than ``most`` of them.

    A list holds at most 100 / ``percent`` times as many lines as the host's documents have on average.
    """
    once = measured.dropDuplicates(["host_key", "row_key"])
    sizes = once.groupBy("host_key").agg(F.count(F.lit(1)).alias("host_documents"))
    found = once.select("host_key", F.explode(F.array_distinct("line_keys")).alias("line")).where("line is not null")
    common = found.groupBy("host_key", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > most)
    return common.join(sizes, "host_key").where(100 * F.col("documents") > percent * F.col("host_documents")).groupBy(
        "host_key").agg(F.collect_list("line").alias("shared"))


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", clean_text: bool = True,
           most: int = ALWAYS_MAY_SHARE) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_removed_words, kept and, if asked for, clean_text (the text without its shared lines)."""
    prepare(docs.sparkSession)
    measured = measure(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))).drop("host")
    measured = cut_lineage(measured if clean_text else measured.drop("text"), "quality")
    judged = measured.join(shared_lines(measured, most), "host_key", "left").select(
        "*", "of_words.*", F.coalesce(F.array_intersect("line_keys", "shared"), F.array().cast("array<bigint>")).alias("gone"))
    is_gone = lambda i: F.coalesce(F.array_contains("gone", F.get("line_keys", i)), F.lit(False))
    removed = F.aggregate(F.filter("line_words", lambda n, i: is_gone(i)), F.lit(0).cast("long"), lambda s, n: s + n)
    judged = judged.withColumn("n_removed_words", F.when(F.size("gone") > 0, removed).otherwise(0))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = (F.col("n_words") - F.col("n_removed_words") < FEWEST_WORDS) | (
        100 * F.col("n_removed_words") > MOST_REMOVED_PERCENT * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
               "n_removed_words", (~failed & ~depleted).alias("kept")]
    if clean_text:
        left = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~is_gone(i)), "\n")
        columns.append(F.when(F.size("gone") > 0, left).otherwise(F.col("text")).alias("clean_text"))
    return judged.select(*columns)


def quality_of_documents(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every document; its source counts as its host."""
    return assess(prepare(spark).read.parquet(f"{folder}/documents.parquet"), clean_text=False)
