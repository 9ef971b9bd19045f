"""Collocations: phrases whose words stand together more often than their parts' frequencies suggest.

Counting every run of up to four words would shuffle many times the text, although nearly all runs are
rare. Frequent ones are found in two passes:

1. the corpus is dealt into a few shards. A phrase that occurs ``min_count`` times overall occurs at least
   ``min_count / SHARDS`` times in one of them, so each shard is mined completely at that lower count.
   A shard has as many tasks as it needs: they send the hashes of all their runs, at most as many equal
   ones as the lower count, sorted and stored as gaps (two bytes each), and ranges of hashes are counted,
2. what any shard found frequent sets bits in a bitmap of fixed size, which every task gets; the runs that
   meet set bits are counted exactly over the whole corpus, by their words.

A hash that two runs share can only add a candidate, which the second pass counts and drops. A corpus that
fills the bitmap lets more runs into the second pass; the result stays the same.

Defined results: texts are compared with A-Z in lower case; a null text has no words; a null language counts
as ``und``; repeated rows count as often as they stand there; words are joined by one space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.llm.repeated_passages import BITMAP_BITS, CELL_BITS, bit_places, pack, unpack
from tickframe.session import cut_lineage, prepare

SHARDS = 6
LONGEST = 4
RUNS_AT_ONCE = 3_000_000
SLICE_BYTES = 2 << 20           # of text whose phrases are counted together before they leave a task
BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])        # no phrase crosses one
GAPS = BREAKS | np.isin(np.arange(256), [ord(" "), ord("\t")])
_LOWER_BYTES = words.LOWER.astype(np.uint8)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(languages, language of each word, text bytes, words, [(width, hashes, first words)]) of slices of texts."""
    names = batch["lang"].dictionary_encode()
    codes, languages = names.indices.to_numpy(), names.dictionary.to_pylist()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages], dtype=np.uint64)
    for row, end, data, offsets in words.text_slices(batch["text"], SLICE_BYTES):
        found = words.split(data, offsets, separators=GAPS, letters=words.LOWER)
        language = np.repeat(codes[row:end], np.diff(found.first))
        piece = np.cumsum(BREAKS[data], dtype=np.int64)[found.starts]
        runs = []
        for width in range(1, LONGEST + 1):
            hashes, at = found.windows(width)
            whole = piece[at] == piece[at + width - 1]
            hashes, at = hashes[whole], at[whole]
            runs.append((width, words.mix(hashes ^ salts[language[at]]) if len(at) else hashes, at))
        yield languages, language, data, found, runs


def frequent_runs(docs: DataFrame, min_count: int, range_bits: int) -> np.ndarray:
    """Bitmap of the runs of words that are frequent in a shard of ``docs`` (lang, text)."""
    lower_count = -(-min_count // SHARDS)
    width = CELL_BITS - range_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS

        def ranges(parts: list[np.ndarray]) -> pa.RecordBatch:
            cells = np.sort(np.concatenate(parts))
            beyond = np.zeros(len(cells), dtype=bool)
            beyond[lower_count:] = cells[lower_count:] == cells[:-lower_count]
            cells = cells[~beyond]
            cuts = np.searchsorted(cells, np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(width))
            packed = [pack(cells[a:b] - (np.uint64(i) << np.uint64(width))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            return pa.RecordBatch.from_arrays([pa.array([shard] * len(packed), pa.int32()), pa.array(range(len(packed)), pa.int32()),
                                               pa.array(packed, pa.binary())], ["shard", "range", "cells"])

        parts, held = [], 0
        for batch in batches:
            for *_, runs in _runs(batch):
                parts += [hashes >> np.uint64(64 - CELL_BITS) for _, hashes, _ in runs]
                held += sum(len(hashes) for _, hashes, _ in runs)
                if held > RUNS_AT_ONCE:
                    yield ranges(parts)
                    parts, held = [], 0
        if held:
            yield ranges(parts)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([unpack(x.as_buffer()) for x in table["cells"]]))
        often = cells[lower_count - 1:][cells[lower_count - 1:] == cells[:len(cells) - lower_count + 1]]
        return pa.table({"range": table["range"][:1], "cells": pa.array([pack(words.distinct(often))], pa.binary())})

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        often = np.concatenate([unpack(x.as_buffer()) for x in table["cells"]]) + (np.uint64(key[0].as_py()) << np.uint64(width))
        bits = np.zeros(1 << (BITMAP_BITS - range_bits), dtype=bool)
        for place in bit_places(often, range_bits):
            bits[place & (len(bits) - 1)] = True
        return pa.table({"range": table["range"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = docs.mapInArrow(count, "shard int, range int, cells binary")
    found = counted.groupBy("shard", "range").applyInArrow(merge, "range int, cells binary")
    bitmap = np.zeros((1 << range_bits, 1 << (BITMAP_BITS - range_bits - 3)), dtype=np.uint8)
    for part, bits in found.groupBy("range").applyInArrow(unite, "range int, bits binary").collect():       # one bitmap of fixed size
        bitmap[part] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """(lang, phrase, n): exact counts of the runs of up to LONGEST words that occur ``min_count`` times or more
    in their language, and for each language an empty phrase with the number of its words."""
    range_bits = min(16, max(5, docs.rdd.getNumPartitions().bit_length()))
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, min_count, range_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for languages, language, data, found, runs in _runs(batch):
                totals = np.bincount(language, minlength=len(languages))
                langs, phrases, counts = [np.arange(len(languages))], [""] * len(languages), [totals]
                raw = _LOWER_BYTES[data].tobytes()
                for width, hashes, at in runs:
                    one, two = (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 for place in bit_places(hashes >> np.uint64(64 - CELL_BITS), range_bits))
                    on = np.flatnonzero(one & two)
                    on = on[np.argsort(hashes[on], kind="stable")]
                    heads = np.flatnonzero(np.append(True, hashes[on][1:] != hashes[on][:-1])) if len(on) else on
                    first = at[on[heads]]
                    langs.append(language[first])
                    counts.append(np.diff(np.append(heads, len(on))))
                    phrases += [b" ".join(raw[a:b].split()).decode() for a, b in zip(found.starts[first].tolist(), found.ends[first + width - 1].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()).take(pa.array(np.concatenate(langs), pa.int64())),
                                                  pa.array(phrases, pa.string()), pa.array(np.concatenate(counts).astype(np.int64))], ["lang", "phrase", "n"])

    found = docs.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase of 2 to LONGEST words that occurs a times is cut in two where its score is lowest: a against the
    occurrences l and r of its two parts, two parts that always stand together giving 1,000,000. A phrase that
    mostly (80% or more) occurs inside a longer frequent one is left out. n is the language's number of words.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = cut_lineage(phrase_counts(texts, min_count), "phrases")
    tokens = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("tokens", start, length), " ")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), tokens.alias("tokens"))

    cuts = phrases.select("lang", "phrase", "a", "tokens", F.explode(F.sequence(F.lit(1), F.size("tokens") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("tokens") - F.col("k")).alias("right"))
    side = lambda name, total: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(total))
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div cast(l + r as decimal(20,0))"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    # Every shorter phrase inside a longer one, with the longer one's count.
    width, place = F.col("width"), F.col("place")
    inner = phrases.where(F.size("tokens") > 2).select("lang", "a", "tokens", F.explode(F.sequence(F.lit(2), F.size("tokens") - 1)).alias("width")).select(
        "lang", "a", "tokens", "width", F.explode(F.sequence(F.lit(1), F.size("tokens") - width + 1)).alias("place"))
    inside = inner.groupBy("lang", part(place, width).alias("phrase")).agg(F.max("a").alias("longer"))

    kept = lowest.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * cut.a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", "n")        # one row per language
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def collocations_of_documents(spark, folder: str) -> DataFrame:
    """Each language's 2,000 strongest collocations in the whole ``documents`` table."""
    return collocations(prepare(spark).read.parquet(f"{folder}/documents.parquet"))
