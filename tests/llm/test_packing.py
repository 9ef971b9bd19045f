"""Packing against the tokenizer library and the least possible number of sequences, on made-up texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import packing

CAPACITY = 64


def made_up_rows(n: int = 300) -> list[tuple]:
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "Packing", "of", "été", "x1,", "\n\n"], k=rng.choice([3, 10, 40, 200]))) for _ in range(n)]
    odd = [None, "", "  ", "a<|endoftext|>b", "\U0001f642" * 30, "y" * 20000, " " * 3000, texts[0], texts[0]]
    return [(i, text, "kept out") for i, text in enumerate(texts + odd)] + [(0, texts[0], ""), (None, "no id", "")]


def test_pieces_equal_the_tokenizers_and_fill_few_sequences(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    packed = packing.pack_documents(docs, CAPACITY, keep_ids=True).cache()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, total = Counter(), 0
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        first = len(ids) % CAPACITY or CAPACITY
        for piece, start in enumerate([0, *range(first, len(ids), CAPACITY)]):
            part = ids[start:start + CAPACITY] if start else ids[:first]
            expected[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    found = packed.drop("token_ids").collect()
    assert Counter(tuple(r)[:5] for r in found) == expected

    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= CAPACITY and len(ends) <= 1.01 * total / CAPACITY + 2
    whole = packing.sequences(packed).collect()
    assert {r.sequence_id: len(r.token_ids) for r in whole} == ends
    assert sum(len(r.doc_ids) for r in whole) == len(found)


def test_an_empty_table_has_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_plan_uses_every_piece_once_and_beats_pairs_that_do_not_fit():
    for counts in ([0, 0, 0, 5, 0, 0, 7, 0, 0, 0, 2], [0, 9], [0] * 6 + [4] + [0] * 4, [0, 1000003, 0, 999, 0, 77, 12345, 0, 3, 0, 5]):
        plan = packing.plan_sequences(np.array(counts))
        used = Counter()
        for filling, times in plan:
            assert sum(n * k for n, k in filling.items()) < len(counts)
            used.update({n: k * times for n, k in filling.items()})
        assert [used[n] for n in range(len(counts))] == counts
    # Lengths 6 and 4 fill a sequence of 10 exactly, two by two.
    assert sum(times for _, times in packing.plan_sequences(np.array([0, 0, 0, 0, 50, 0, 50, 0, 0, 0, 0]))) == 50


def test_places_are_right_for_large_numbers_of_one_length(spark):
    pieces = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(3).cast("long").alias("length"), F.lit(1).cast("long").alias("ids_crc32"))
    packed = packing.pack(pieces, 10).groupBy("sequence_id").agg(F.collect_set("offset").alias("offsets"), F.count("*").alias("n")).collect()
    assert len(packed) == 1667 and sorted(r.n for r in packed)[:2] == [2, 3] and all(len(r.offsets) == r.n for r in packed)
