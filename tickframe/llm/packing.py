"""Packing tokenised documents into as few training sequences of fixed length as possible.

A document longer than a sequence is cut into full sequences and one shorter piece, its first. How the
pieces go together is decided on the histogram of their lengths, which has at most as many entries as a
sequence has tokens, however large the corpus is:

1. a configuration is a set of lengths that fit into one sequence; how often to use each is a linear
   program over all configurations. It is solved by multiplicative weights: each step prices the
   lengths, takes the configuration of highest value (a knapsack, by dynamic programming), uses it until
   one of its lengths is used up, and lowers the price of the lengths it used,
2. the solution's fractions are rounded down, and the few pieces left over, less than one sequence for
   each configuration, are filled in one configuration at a time,
3. every piece is numbered among those of its length, and its number tells its sequence and place.
   Numbers come from counts over slices of each length, so no task has to see all pieces of a length.

Defined results: a null or empty text is its end token alone; rows with a null id, and rows that share an
id, are packed each by itself; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import cut_lineage, prepare

CAPACITY = 1024                 # tokens in a sequence
END_ID = 2                      # closes each document
SLICES = 4096                   # of the pieces of each length
STEP = 0.05                     # how fast the price of a length falls while it is used up
LARGE = 0.3                     # how much more a token of the longest pieces is worth at first
# The vocabulary's pattern for cutting a text into words before they are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANK_BITS = 45                  # a length and a number below 2**45 make one search key


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_file: str | None = None,
                 capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens, cut into pieces of at most
    ``capacity``; with ``keep_ids`` also token_ids. ``ranks_file`` is a vocabulary of byte pairs by rank."""
    with open(ranks_file or default_ranks(), "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            rows, places, starts, pieces = [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids), capacity)]
                rows += [row] * len(cuts)
                places += range(len(cuts))
                starts += cuts
                pieces += np.split(ids, cuts[1:])
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array([len(x) for x in pieces], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in pieces], pa.int64())]
            if keep_ids:
                columns.append(pa.array([x.astype(np.int32) for x in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", token_ids array<int>" if keep_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def best_filling(values: np.ndarray, counts: np.ndarray) -> dict[int, int]:
    """The most valuable set of pieces that fits into a sequence, as {length: how many}.

    A length may be used as often as ``counts`` has it. Its copies are offered in groups of 1, 2, 4, ...,
    so each length costs a few passes over the capacities.
    """
    capacity = len(counts) - 1
    groups = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        left, size = min(int(counts[length]), capacity // length), 1
        while left:
            size = min(size, left)
            groups.append((length, size))
            left, size = left - size, 2 * size
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(groups), capacity + 1), dtype=bool)
    for i, (length, size) in enumerate(groups):
        width = length * size
        with_group = best[:capacity + 1 - width] + values[length] * size
        taken[i, width:] = with_group > best[width:]
        best[width:] = np.maximum(best[width:], with_group)
    filling: dict[int, int] = {}
    room = capacity
    for i in range(len(groups) - 1, -1, -1):
        if taken[i, room]:
            length, size = groups[i]
            filling[length] = filling.get(length, 0) + size
            room -= length * size
    return filling


def solve_program(counts: np.ndarray) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often each is used, in fractions; together they use every length up."""
    size = np.arange(len(counts))
    price = size * (1 + LARGE * size / (len(counts) - 1))
    weight, left, used = np.ones(len(counts)), counts.astype(float), []
    while (left >= 0.5).any():
        filling = best_filling(price * weight, np.where(left >= 0.5, np.ceil(left), 0))
        lengths, copies = np.array(list(filling)), np.array(list(filling.values()))
        times = (left[lengths] / copies).min()
        weight[lengths] *= np.exp(-STEP * times * copies / counts[lengths])
        left[lengths] = np.where(left[lengths] / copies <= times, 0.0, left[lengths] - times * copies)
        used.append((filling, times))
    return used


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Configurations ({length: copies}) and how many sequences get each; ``counts[n]`` pieces have length n."""
    left, plan = counts.astype(np.int64), []
    for filling, times in solve_program(counts):
        whole = min(int(times + 1e-6), *(int(left[n]) // k for n, k in filling.items()))
        if whole:
            plan.append((filling, whole))
            for n, k in filling.items():
                left[n] -= whole * k
    price = np.arange(len(counts)) * (1 + LARGE * np.arange(len(counts)) / (len(counts) - 1))
    while left.any():
        filling = best_filling(price, left)
        times = min(int(left[n]) // k for n, k in filling.items())
        plan.append((filling, times))
        for n, k in filling.items():
            left[n] -= times * k
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (search key, first sequence, copies, offset), sorted: where the pieces of a length go."""
    rows, next_rank, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            rank = next_rank.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, sequence, copies, offset))
            next_rank[length] = rank + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a stored table with doc_id, piece, length and ids_crc32) with sequence_id and offset."""
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SLICES))
    sliced = pieces.withColumn("slice", part)
    sizes = cut_lineage(sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():         # at most one row per token of a sequence
        counts[length] = n
    slots = _slots(plan_sequences(counts))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        key, sequence, copies, offset = slots[np.searchsorted(slots[:, 0], (length << RANK_BITS) + rank, "right") - 1].T
        turn = rank - (key & ((1 << RANK_BITS) - 1))
        return pa.StructArray.from_arrays([pa.array(sequence + turn // copies), pa.array(offset + turn % copies * length)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = sliced.withColumn("rank", F.row_number().over(inside) - 1).join(before, ["length", "slice"])
    placed = ranked.withColumn("place", F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("rank")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, **options) -> DataFrame:
    """One row per piece of a document with its sequence and place; ``options`` are those of token_pieces."""
    prepare(docs.sparkSession)
    return pack(cut_lineage(token_pieces(docs, capacity=capacity, **options), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids, doc_ids, offsets): the training sequences of pieces that kept their token_ids.

    Where documents begin is known from ``offsets``, so attention can be kept within each.
    """
    rows = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias("rows"))
    return rows.select("sequence_id", F.flatten("rows.token_ids").alias("token_ids"), F.col("rows.doc_id").alias("doc_ids"),
                       F.col("rows.offset").alias("offsets"))


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table goes when it is packed into sequences of 1,024 tokens."""
    return pack_documents(prepare(spark).read.parquet(f"{folder}/documents.parquet"))
