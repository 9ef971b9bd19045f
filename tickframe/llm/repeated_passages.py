"""Removal of passages that repeat across documents, found by exact grouping of word windows.

Most windows of a corpus occur once, and shuffling them all would cost several times the input. A
count-min sketch sorts them out first:

1. every partition sends its windows' cells of one wide sketch row, sorted and stored as gaps (two
   bytes a window). Merged over partitions, a cell counts at least as often as each window in it.
2. cells counted twice or more set two bits each in a bitmap of fixed size, which every task gets. A
   window that occurs in two documents always meets set bits, so none is lost. If a corpus fills
   the bitmap, more windows pass than need to, and the result stays the same.
3. the windows that pass are grouped exactly, by their 64-bit hash: a window is removed from a
   document if it also starts in one with a smaller id.

Windows that very many documents share would still meet in one task there. The sketch shows the most
common ones of each range of cells. Their first documents are found beforehand, with smallest ids taken
before the shuffle, and go to every task, so these windows are judged where the texts are.

Defined results: a null text has no words; texts shorter than a window stay as they are; rows with a
null id are compared with nothing and stay as they are; texts that share an id are not compared with
each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.llm.expressions import free_name, with_text
from tickframe.session import cut_lineage, prepare

WIDTH = 13
CELL_BITS, BITMAP_BITS = 36, 28
ROWS_IN_A_BATCH = 1 << 17
COMMON = 64                     # sketch entries from which on a cell can count as common
COMMON_IN_A_RANGE, MOST_COMMON = 16, 100_000    # common cells of a range of the sketch, and windows judged without a shuffle
_GAP = 0xFFFF


def pack(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as 16-bit gaps; a wider gap takes several full steps first."""
    gaps = np.diff(cells, prepend=np.uint64(0))
    steps = (gaps // _GAP).astype(np.int64)
    out = np.full(len(gaps) + int(steps.sum()), _GAP, dtype=np.uint16)
    out[np.cumsum(steps + 1) - 1] = (gaps % _GAP).astype(np.uint16)
    return out.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, dtype=np.uint16)
    return np.cumsum(gaps, dtype=np.uint64)[gaps != _GAP]


def bit_places(cells: np.ndarray, shard_bits: int) -> list[np.ndarray]:
    """The two bits that stand for a cell, both in its shard's part of the bitmap."""
    width = BITMAP_BITS - shard_bits
    shard = (cells >> np.uint64(CELL_BITS - shard_bits)).astype(np.int64) << width
    return [shard | (words.mix(cells + np.uint64(salt)) >> np.uint64(64 - width)).astype(np.int64) for salt in (1, 1 << 40)]


def _window_hashes(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, window hashes, row of each, position of each in its text) of slices of texts."""
    for row, _, data, offsets in words.text_slices(texts):
        found = words.split(data, offsets)
        hashes, at = found.windows(width)
        rows = np.searchsorted(found.first, at, "right") - 1
        yield row, hashes, rows, at - found.first[rows]


def thin(cells: np.ndarray) -> np.ndarray:
    """Of each run of equal cells the 1st, 2nd, 4th, 8th and so on: repeats still show, and the longer the run, the more."""
    new = np.append(True, cells[1:] != cells[:-1])
    place = np.arange(1, len(cells) + 1)
    rank = place - np.maximum.accumulate(np.where(new, place - 1, 0))
    return cells[rank & (rank - 1) == 0]


def find(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the sorted ``known`` ones, and where there."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, at


def repeated_cells(docs: DataFrame, width: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap of the sketch cells that two or more windows of ``docs`` (doc_id, text) share, and the most common cells.

    Cells are merged in 2**shard_bits ranges.
    """
    shard_width = CELL_BITS - shard_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shards(parts: list[np.ndarray]) -> pa.RecordBatch:
            cells = thin(np.sort(np.concatenate(parts)))
            cuts = np.searchsorted(cells, np.arange((1 << shard_bits) + 1, dtype=np.uint64) << np.uint64(shard_width))
            packed = [pack(cells[a:b] - (np.uint64(i) << np.uint64(shard_width))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            return pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], ["shard", "cells"])

        parts, held = [], 0
        for batch in batches:
            for _, hashes, _, _ in _window_hashes(batch["text"], width):
                parts.append(hashes >> np.uint64(64 - CELL_BITS))
                held += len(hashes)
                if held > 3_000_000:
                    yield shards(parts)
                    parts, held = [], 0
        if parts:
            yield shards(parts)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([unpack(x.as_buffer()) for x in table["cells"]]))
        repeated, times = np.unique(cells[1:][cells[1:] == cells[:-1]], return_counts=True)
        repeated += np.uint64(key[0].as_py()) << np.uint64(shard_width)
        top = np.argsort(-times, kind="stable")[:COMMON_IN_A_RANGE]
        common = repeated[top[times[top] >= COMMON]]
        bits = np.zeros(1 << (BITMAP_BITS - shard_bits), dtype=bool)
        for place in bit_places(repeated, shard_bits):
            bits[place & (len(bits) - 1)] = True
        return pa.table({"shard": table["shard"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "common": pa.array([common.tobytes()], pa.binary())})

    counted = docs.where("doc_id is not null").mapInArrow(count, "shard int, cells binary")
    bitmap = np.zeros((1 << shard_bits, 1 << (BITMAP_BITS - shard_bits - 3)), dtype=np.uint8)
    common = [np.empty(0, dtype=np.uint64)]
    for shard, bits, cells in counted.groupBy("shard").applyInArrow(merge, "shard int, bits binary, common binary").collect():
        bitmap[shard] = np.frombuffer(bits, dtype=np.uint8)
        common.append(np.frombuffer(cells, dtype=np.uint64))
    return bitmap.ravel(), np.sort(np.concatenate(common))


def common_windows(docs: DataFrame, width: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, first document of each): the most frequent windows of these sketch cells, at most MOST_COMMON, sorted."""
    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row a window for the whole task, however often it occurs.
        windows, first, times = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, hashes, rows, _ in _window_hashes(batch["text"], width):
                on = np.flatnonzero(find(hashes >> np.uint64(64 - CELL_BITS), cells)[0])
                if len(on):
                    windows, first = np.append(windows, hashes[on]), np.append(first, ids[row + rows[on]])
                    times = np.append(times, np.ones(len(on), dtype=np.int64))
                    order = np.lexsort((first, windows))
                    starts = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
                    windows, first, times = windows[order][starts], first[order][starts], np.add.reduceat(times[order], starts)
        yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(first), pa.array(times)], ["window", "first", "n"])

    if not len(cells):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    found = docs.where("doc_id is not null").mapInArrow(first_of_each, "window long, first long, n long").groupBy("window").agg(
        F.min("first").alias("first"), F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "window").limit(MOST_COMMON).collect()
    windows, first = np.array([r.window for r in rows], dtype=np.int64).view(np.uint64), np.array([r["first"] for r in rows], dtype=np.int64)
    order = np.argsort(windows)
    return windows[order], first[order]


def text_tag(text: Column) -> Column:
    """32 bits that tell texts with the same id apart."""
    return F.coalesce(F.crc32(text), F.lit(0))


def repeated_windows(docs: DataFrame, width: int) -> tuple[DataFrame, Broadcast]:
    """(doc_id, tag, positions): where windows start that also start in a document with a smaller id.

    The most common windows are not among them; they come as (windows, first document of each).
    """
    # As many ranges as the input has partitions, so that a task's share of the sketch stays even.
    shard_bits = min(16, max(5, docs.rdd.getNumPartitions().bit_length()))
    repeated, cells = repeated_cells(docs, width, shard_bits)
    context = docs.sparkSession.sparkContext
    bitmap, common = context.broadcast(repeated), context.broadcast(common_windows(docs, width, cells))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy() << 32
            for row, hashes, rows, positions in _window_hashes(batch["text"], width):
                one, two = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 for at in bit_places(hashes >> np.uint64(64 - CELL_BITS), shard_bits))
                on = np.flatnonzero(one & two)
                on = on[~find(hashes[on], common.value[0])[0]]
                for i in range(0, len(on), ROWS_IN_A_BATCH):
                    part = on[i:i + ROWS_IN_A_BATCH]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[part].view(np.int64)), pa.array(ids[row + rows[part]]), pa.array(tags[row + rows[part]] | positions[part])],
                        ["window", "doc_id", "place"])

    # A place is the text's tag and the position in it: one number, so that rows stay short.
    tagged = docs.where("doc_id is not null").withColumn("tag", text_tag(F.col("text")))
    found = tagged.mapInArrow(pick, "window long, doc_id long, place long")
    first = found.groupBy("window").agg(F.min("doc_id").alias("first"))
    return found.join(first, "window").where("doc_id > first").groupBy("doc_id", F.shiftrightunsigned("place", 32).alias("tag")).agg(
        F.collect_list(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("positions")), common


def _cut(texts: pa.Array, positions: pa.Array, ids: np.ndarray, common: tuple[np.ndarray, np.ndarray], width: int) -> pa.Array:
    """Texts without the words that lie in a window starting at one of the positions, or in a common one of an earlier document."""
    out = {name: [] for name in ("text", "n_words", "n_removed", "kept_sha256")}
    for row, end, data, offsets in words.text_slices(texts):
        found = words.split(data, offsets)
        gone = np.zeros(len(found.hashes) + 1, dtype=np.int64)
        lists = positions.slice(row, end - row)
        at = lists.flatten().to_numpy() + np.repeat(found.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
        if len(common[0]):
            hashes, starts = found.windows(width)
            known, place = find(hashes, common[0])
            starts, first = starts[known], common[1][place[known]]
            at = np.concatenate([at, starts[ids[row + np.searchsorted(found.first, starts, "right") - 1] > first]])
        np.add.at(gone, at, 1)
        np.subtract.at(gone, at + width, 1)
        gone, raw = np.cumsum(gone[:-1]) > 0, data.tobytes()
        for i in range(end - row):
            a, b = found.first[i], found.first[i + 1]
            kept = np.flatnonzero(~gone[a:b]) + a
            starts = found.starts[kept].tolist()
            joined = b" ".join([raw[s:e] for s, e in zip(starts, found.ends[kept].tolist())])
            text = raw[offsets[i]:offsets[i + 1]]
            if len(kept) < b - a:
                nexts = np.append(found.starts[a + 1:b], offsets[i + 1])[kept - a]
                text = b"".join([raw[s:e] for s, e in zip(starts, nexts.tolist())])
            for name, value in zip(out, (text.decode(), b - a, b - a - len(kept), hashlib.sha256(joined).hexdigest())):
                out[name].append(value)
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(out.values(), kinds)], list(out))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   result: str = "kept_text") -> DataFrame:
    """``docs`` with a further column ``result``: struct(text, n_words, n_removed, kept_sha256).

    A word is removed if it lies in a window of ``width`` words that also starts in a document with a
    smaller id, judged on the input. A removed word goes with the white space after it, so what is
    left keeps its lines; a text that loses nothing stays unchanged. The digest is of the kept words
    joined by one space.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found, common = repeated_windows(texts, width)
    rows = docs.join(found, (docs[id_col].cast("long") == found["doc_id"]) & (text_tag(docs[text_col]) == found["tag"]), "left")

    @F.arrow_udf("text string, n_words long, n_removed long, kept_sha256 string")
    def cut(texts: pa.Array, positions: pa.Array, ids: pa.Array) -> pa.Array:
        return _cut(texts, positions, ids.to_numpy(), common.value, width)

    # A row without an id counts as the first of all, so it loses nothing.
    own_id = F.coalesce(docs[id_col].cast("long"), F.lit(-1 << 63))
    return rows.select(*[docs[c] for c in docs.columns], cut(docs[text_col], found["positions"], own_id).alias(result))


def repeated_passage_report(spark, folder: str) -> DataFrame:
    """How much of each document in ``documents`` repeats an earlier one, and a digest of the rest."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text")).select("doc_id", "kept_text.n_words", "kept_text.n_removed", "kept_text.kept_sha256")


def without_repeats(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; every document stays, maybe with an empty text."""
    name = free_name(docs, "kept_text")
    cut = remove_repeats(docs, result=name)
    return cut.select(*with_text(docs, F.when(docs["text"].isNotNull(), cut[name]["text"])))
