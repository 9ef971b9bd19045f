"""Exact top-k search by inner product: columnar branch and bound over blocks of vectors.

Vectors are packed into blocks in vertical layout, one run of values for each dimension. A query adds
up its products dimension group by dimension group. What the remaining dimensions can still add is at
most the product of both vectors' remaining lengths, so candidates whose best case is below the k-th
best worst case are dropped, and the rest is compacted before the next group.

Blocks of queries meet blocks of vectors in the cells of a grid: each vector block goes to every
column of a row, each query block to every row of a column. A task keeps k results for each of its
queries and returns them once, so neither side has to fit in one place.

Defined results: components count as floor(scale * x), x as double. Vectors that are null or hold a
null or non-finite component take no part, nor do rows with a null id; missing components of a shorter
vector are 0. Ties go to the smaller id. Results are exact while scores stay below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import prepare

BLOCK, QUERY_BLOCK = 4096, 256
GROUP = 16                      # dimensions added between two prunings


def _blocks(rows: DataFrame, scale: float, size: int) -> DataFrame:
    """(dims, ids, vectors) of up to ``size`` vectors (id, vector), dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths = part["vector"].value_lengths().to_numpy()
                filled = np.arange(max(lengths.max(), 1)) < lengths[:, None]
                values = np.zeros(filled.shape)
                values[filled] = np.floor(scale * part["vector"].flatten().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([filled.shape[1]], pa.int32()), pa.array([part["id"].to_numpy().tobytes()]), pa.array([values.T.astype(np.float32 if np.abs(values).max() < 1 << 24 else float).tobytes()])],
                    ["dims", "ids", "vectors"])

    return rows.mapInArrow(pack, "dims int, ids binary, vectors binary")


def _unpack(dims: int, ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    values = np.frombuffer(vectors, np.float32 if len(vectors) == 4 * dims * len(ids) else float).reshape(dims, len(ids))
    return ids, np.concatenate([values, np.zeros((width - dims, len(ids)))]).astype(float)


def _lengths_left(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector from each group of dimensions on, rounded up; 0 after the last."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, len(vectors), GROUP), axis=0)
    left = np.sqrt(squares[::-1].cumsum(axis=0)[::-1]) * (1 + 1e-9)
    return np.concatenate([left, np.zeros((1, vectors.shape[1]))])


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(scores, ids) for each query of all vectors that can be among its k best and reach ``least``."""
    left, query_left = _lengths_left(vectors), _lengths_left(queries)
    first = queries[:GROUP].T @ vectors[:GROUP]
    for i, own in enumerate(query_ids):
        alive = np.flatnonzero(ids != own)
        total = first[i, alive]
        for group in range(1, len(left)):
            slack = query_left[group, i] * left[group, alive]
            floor = least[i]
            if len(alive) > k:
                floor = max(floor, np.partition(total - slack, len(alive) - k)[len(alive) - k])
            on = total + slack >= floor
            alive, total = alive[on], total[on]
            if group < len(left) - 1:
                at = slice(group * GROUP, (group + 1) * GROUP)
                total = total + queries[at, i] @ vectors[at, alive]
        yield total, ids[alive]


def nearest(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            scale: float = 256.0) -> DataFrame:
    """(query_id, rank from 1, vec_id, score): each query's k vectors with the largest inner product,
    itself left out."""

    def usable(rows: DataFrame) -> DataFrame:
        finite: Column = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    spark = prepare(vectors.sparkSession)
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, math.isqrt(cells // 50))       # queries are a few hundredths of the vectors
    rows = math.ceil(cells / columns)
    spot = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = _blocks(usable(vectors), scale, BLOCK).select("*", spot(rows).alias("row"), every(columns).alias("column"))
    left = _blocks(usable(queries), scale, QUERY_BLOCK).select(
        F.col("dims").alias("query_dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        spot(columns).alias("column"), every(rows).alias("row"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for pair in batch.to_pylist():
                width = max(pair["dims"], pair["query_dims"])
                ids, values = _unpack(pair["dims"], pair["ids"], pair["vectors"], width)
                query_ids, asked = _unpack(pair["query_dims"], pair["query_ids"], pair["queries"], width)
                known = best.setdefault(pair["query_ids"], [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids))
                least = np.array([scores[-1] if len(scores) == k else -np.inf for scores, _ in known])
                for i, (scores, found) in enumerate(best_of_block(asked, query_ids, values, ids, k, least)):
                    scores, found = np.append(known[i][0], scores), np.append(known[i][1], found)
                    order = np.lexsort((found, -scores))[:k]
                    known[i] = scores[order], found[order]
        for query_ids, results in best.items():
            counts = [len(scores) for scores, _ in results]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.frombuffer(query_ids, np.int64), counts)), pa.array(np.concatenate([x for _, x in results])),
                 pa.array(np.concatenate([x for x, _ in results]).astype(np.int64))], ["query_id", "vec_id", "score"])

    pairs = left.join(right, ["row", "column"]).select("query_dims", "query_ids", "queries", "dims", "ids", "vectors")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = prepare(spark).read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
