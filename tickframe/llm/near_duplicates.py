"""Near-duplicate documents: SetSketch registers find candidates, whole shingle sets decide.

Each document becomes the set of its distinct word shingles. A SetSketch keeps, per register, the
smallest of exponentially distributed hashes, truncated to a power of a base near 1; such minima
merge, and two sets agree in a register about as often as they overlap. Groups of registers (bands)
are bucket keys. The work is arranged so that large groups of copies never meet in one task and
pairs within a group are never listed:

1. documents with equal sets are reduced to the one with the smallest id,
2. in every bucket each document is compared with the smallest id there (a star, not all pairs);
   the registers' joint likelihood drops hopeless pairs, whole sets decide the others,
3. the links' connected components are formed; buckets that still hold several components are
   searched for links between them, the few documents outside the bucket's main component against
   blocks of all others, returning at most one link for a document, component and block,
4. components are formed again over both kinds of links.

Defined results: texts are compared with A-Z in lower case; a text with fewer words than a shingle
has its whole sequence as the one shingle; without words a document is linked with nothing; rows
with a null id are kept and belong to no component; texts that share an id share the links found for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import words
from tickframe.llm.components import connected_components
from tickframe.llm.expressions import free_name
from tickframe.session import cut_lineage, prepare

BANDS, ROWS = 25, 6                     # finds a pair of similarity 0.8 with probability 0.9995
BASE, RATE, HIGHEST = 1.001, 20.0, (1 << 16) - 1
BLOCK = 2048                            # documents of a bucket that meet as many others in one task
SHINGLES_OF_ONE = 500                   # a longer text counts as several documents there
MARGIN = 0.2                            # five deviations of the likelihood estimate at 0.8

_seeds = np.random.default_rng(7).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
MULTIPLIERS, SHIFTS = _seeds[0] | 1, _seeds[1]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in words.text_slices(texts):
        found = words.split(data, offsets, letters=words.LOWER)
        hashes, at = found.windows(width)
        cuts, whole = np.searchsorted(at, found.first), found.whole()
        for i, n in enumerate(np.diff(found.first)):
            yield words.distinct(hashes[cuts[i]:cuts[i + 1]]) if n >= width else whole[i:i + (n > 0)]


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers: the truncated logarithm of each register's smallest exponential hash."""
    smallest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    low = shingles.astype(np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(smallest, (low[i:i + 4096, None] * MULTIPLIERS + SHIFTS).min(axis=0), out=smallest)
    value = -np.log1p(-(smallest + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def bucket_keys(registers: np.ndarray) -> np.ndarray:
    """The bucket of each sketch in each band."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(registers), BANDS))
    for row in range(ROWS):
        keys = words.mix(keys * np.uint64(65599) + registers[:, row::ROWS])
    return keys.astype(np.int64)


def likeliest_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity that makes the registers' larger, smaller and equal counts of two sketches likeliest."""
    grid = np.linspace(0.0, 1.0, 101)[None, :]
    share = (n_a / (n_a + n_b))[:, None]
    grid = grid * np.minimum(share / (1 - share), (1 - share) / share)
    above = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    greater, less = above(share - (1 - share) * grid), above((1 - share) - share * grid)
    counts = [(a > b).sum(axis=1), (a < b).sum(axis=1), (a == b).sum(axis=1)]
    chances = [greater, less, 1 - greater - less]
    fit = sum(n[:, None] * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, chances))
    return grid[np.arange(len(fit)), fit.argmax(axis=1)]


def similar(common: np.ndarray | int, n_a: np.ndarray | int, n_b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * common >= percent * (n_a + n_b - common)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(doc_id, n_shingles, signature, registers, buckets); the last three are null without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures = [], []
            registers = np.zeros((batch.num_rows, BANDS * ROWS), dtype=np.uint16)
            for i, shingles in enumerate(shingle_sets(batch.column(1), width)):
                sizes.append(len(shingles))
                signatures.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                if len(shingles):
                    registers[i] = registers_of(shingles)
            keys = bucket_keys(registers)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), words.binary_rows(registers),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "signature", "registers", "buckets"])

    schema = "doc_id long, n_shingles long, signature binary, registers binary, buckets array<long>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(sketch, schema)


def _verified(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among pairs (a, b) that carry both documents' texts, registers and set sizes."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = lambda name: np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
            n_a, n_b = (batch[name].to_numpy().astype(float) for name in ("n_a", "n_b"))
            likely = likeliest_similarity(side("registers_a"), side("registers_b"), n_a, n_b) >= percent / 100 - MARGIN
            rest = batch.filter(pa.array(likely))
            linked = [similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)
                      for x, y in zip(shingle_sets(rest["text_a"], width), shingle_sets(rest["text_b"], width))]
            yield rest.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(verify, "a long, b long")


def _links_between(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the documents of a bucket that different components hold, block by block.

    A group has the documents outside the main component of one block (``few``) and all of another. Two
    documents are compared in the first bucket that they share, and once there; a document gets at most one
    link to each other component.
    """

    def search(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        few, many = (table.filter(pc.equal(table["few"], side)) for side in (True, False))
        found = []
        if len(few) and len(many):
            ids, groups, outside = (many[name].to_numpy() for name in ("doc_id", "component", "outside"))
            keys = [bucket_keys(np.frombuffer(b"".join(side["registers"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)) for side in (few, many)]
            sets = list(shingle_sets(many["text"], width))
            sizes = np.array([len(x) for x in sets])
            every = np.concatenate(sets)
            known = words.distinct(every)
            at = np.searchsorted(known, every)
            heads = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            for doc, group, buckets, own in zip(few["doc_id"].to_numpy(), few["component"].to_numpy(), keys[0], shingle_sets(few["text"], width)):
                first = buckets[(keys[1] == buckets).argmax(axis=1)]
                open_pairs = (groups != group) & (first == key[0].as_py()) & (~outside | (ids > doc))
                if not open_pairs.any():
                    continue
                shared = np.zeros(len(known) + 1, dtype=np.int64)
                place = np.searchsorted(known, own)
                shared[place[known[np.minimum(place, len(known) - 1)] == own]] = 1
                common = np.add.reduceat(shared[at], heads)
                hits = np.flatnonzero(similar(common, len(own), sizes, percent) & open_pairs)
                found += [(doc, ids[hits[i]]) for i in np.unique(groups[hits], return_index=True)[1]]
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return rows.groupBy("bucket", "few_block", "many_block").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id reachable over links,
    itself included) and kept (whether it is that smallest id).

    Two documents are linked if their shared shingles are at least ``percent`` of all their shingles.
    """
    prepare(docs.sparkSession)
    every = cut_lineage(sketches(docs, id_col, text_col, width), "sketches")
    first = every.where("signature is not null and doc_id is not null").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    distinct = every.join(first.select("doc_id"), "doc_id", "left_semi")

    weight = 1 + F.col("n_shingles") / SHINGLES_OF_ONE
    members = distinct.select("doc_id", weight.alias("weight"), F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = cut_lineage(members.join(hubs, "bucket"), "buckets")
    pairs = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    involved = members.select("doc_id").distinct().join(every.select("doc_id", "n_shingles", "registers"), "doc_id")
    involved = cut_lineage(texts.join(involved, "doc_id"), "candidates")
    side = lambda name: involved.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"),
                                        F.col("registers").alias(f"registers_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    links = cut_lineage(_verified(pairs.join(side("a"), "a").join(side("b"), "b"), width, percent), "links")
    grouped = cut_lineage(connected_components(links), "components")

    placed = members.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    main = placed.where("size > 2").groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight")).groupBy("bucket").agg(
        F.ceil(F.sum("weight") / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("components"), F.max_by("component", F.struct("n", "component")).alias("main"))
    mixed = placed.join(main.where("components > 1"), "bucket").join(involved.select("doc_id", "text", "registers"), "doc_id")
    block, others = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    side = lambda few: mixed.withColumn("outside", F.col("component") != F.col("main")).where("outside" if few else "true").select(
        "bucket", (block if few else others).alias("few_block"), (others if few else block).alias("many_block"),
        F.lit(few).alias("few"), "doc_id", "component", "outside", "text", "registers")
    more = cut_lineage(_links_between(side(True).unionByName(side(False)), width, percent), "links")

    lifted = more
    for name in ("a", "b"):
        lifted = lifted.join(grouped.select(F.col("node").alias(name), F.col("component").alias("c")), name, "left").withColumn(
            name, F.coalesce("c", name)).drop("c")
    merged = connected_components(lifted)
    final = grouped.join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left").select(
        "node", F.coalesce("whole", "component").alias("component"))
    alone = merged.join(grouped, "node", "left_anti").select("node", "component")
    final = first.join(final.unionByName(alone), first["doc_id"] == F.col("node"), "left").select(
        "signature", F.coalesce("component", "doc_id").alias("component"))
    return every.join(final, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table by two-word shingles."""
    return near_duplicates(prepare(spark).read.parquet(f"{folder}/documents.parquet"), width=2)


def drop_near_duplicates(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class (five-word shingles), all columns kept.
    Of rows with the same id and text, one stays."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("near_copy_id"))
    distinct = docs.join(copies, docs["doc_id"].cast("long") == copies["near_copy_id"], "left_anti")
    turn = free_name(docs, "turn")
    hashable = [docs[name] for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    same_row = Window.partitionBy(docs["doc_id"], F.xxhash64(docs["text"])).orderBy(F.xxhash64(*hashable))
    return distinct.withColumn(turn, F.row_number().over(same_row)).where(F.col(turn) == 1).drop(turn)
