"""Exact k-nearest-neighbour search within each ticker, the majority vote, and the choice of k.

A ticker's rows (one a trading day) go to one task once, and come out as one row per test row with
lists of its neighbours. Inside, NumPy compares blocks of test rows with chunks of training rows, so
a distance matrix has a bounded size. A matrix product first tells which pairs can be among the
nearest; only those get exact distances.

Distances are sums of squared differences accumulated feature by feature in vector order,
then square-rooted, so they are reproducible bit for bit; ties are broken by the earlier
training date.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_K = 29
TEST_BLOCK = 512
TRAIN_CHUNK = 8192
# Relative to the squared lengths of two rows, more than rounding can change their squared distance.
ROUNDING = 1e-13

LIST_SCHEMA = ("ticker string, date date, price_rise int, n_train bigint, neighbor_dates array<date>, "
               "distances array<double>, labels array<int>, votes array<int>")
NEIGHBOR_COLUMNS = ["ticker", "date", "rank", "neighbor_date", "distance", "neighbor_label"]


def _by_date(table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
    """One ticker's rows in date order, and their features as a matrix."""
    rows = table.combine_chunks().to_batches()[0]
    day = rows["date"].cast(pa.int32()).fill_null(2**31 - 1).to_numpy(zero_copy_only=False)
    rows = rows.take(pa.array(np.argsort(day, kind="stable")))
    return rows, rows["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _nearest(dist: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the ``k`` smallest distances per row, by distance then by column.

    Columns are training rows in date order, so the column tie-break is the earlier date. A
    linear-time partition finds each row's k-th smallest distance; every column strictly below
    it is in, and the remaining places go to the earliest columns equal to it.
    """
    n = dist.shape[1]
    if k >= n:
        return np.argsort(dist, axis=1, kind="stable")[:, :k]
    kth = np.partition(dist, k - 1, axis=1)[:, k - 1:k]
    below = dist < kth
    ties = np.cumsum(dist == kth, axis=1)
    room = k - below.sum(axis=1, keepdims=True)
    chosen = below | ((dist == kth) & (ties <= room))
    cols = np.nonzero(chosen)[1].reshape(dist.shape[0], k)
    order = np.argsort(np.take_along_axis(dist, cols, axis=1), axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1)


def _closest(xt: np.ndarray, xn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, distances) of the ``k`` rows of ``xn`` nearest to each row of ``xt``."""
    size_t, size_n = (xt * xt).sum(axis=1), (xn * xn).sum(axis=1)
    # Squared distances less size_t, as they are at most; a row's k nearest are none above its k-th of these.
    rough = size_n * (1.0 + ROUNDING) - 2.0 * (xt @ xn.T)
    most = np.partition(rough, k - 1, axis=1)[:, k - 1] + 2.0 * ROUNDING * size_t
    row, column = np.nonzero(~(rough - 2.0 * ROUNDING * size_n > most[:, None]))
    square = np.zeros(len(row))
    for asked, known in zip(np.ascontiguousarray(xt.T), np.ascontiguousarray(xn.T)):
        square += (asked[row] - known[column]) ** 2
    distance = np.sqrt(square)
    order = np.lexsort((distance, row))
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return column[order].reshape(-1, k), distance[order].reshape(-1, k)


def _search(xt: np.ndarray, xn: np.ndarray, k: int, train_chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """``_closest`` chunk by chunk. Rows of ``xn`` are in date order, so earlier columns win ties."""
    at, distance = np.empty((len(xt), 0), dtype=int), np.empty((len(xt), 0))
    for start in range(0, len(xn), train_chunk):
        chunk = xn[start:start + train_chunk]
        new_at, new_distance = _closest(xt, chunk, min(k, len(chunk)))
        at, distance = np.hstack([at, start + new_at]), np.hstack([distance, new_distance])
        if start:
            best = _nearest(distance, min(k, distance.shape[1]))
            at, distance = np.take_along_axis(at, best, axis=1), np.take_along_axis(distance, best, axis=1)
    return at, distance


def neighbor_lists(split: DataFrame, k: int = MAX_K, test_block: int = TEST_BLOCK,
                   train_chunk: int = TRAIN_CHUNK) -> DataFrame:
    """One row per test row with its ``k`` nearest training rows (all, if fewer), nearest first.

    Input: (ticker, date, features, label, is_test). Rows without a label are compared with all
    labelled rows of their ticker, test rows included. Output: ticker, date, price_rise (the row's
    label), n_train (rows it was compared with) and the lists neighbor_dates, distances, labels and
    votes (rises so far). Tickers without training rows have none.
    """

    def search(table: pa.Table) -> pa.Table:
        rows, x = _by_date(table)
        labelled = rows["label"].is_valid().to_numpy(zero_copy_only=False)
        is_test = rows["is_test"].to_numpy(zero_copy_only=False).astype(bool)
        label = rows["label"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int32)
        parts = []
        for asked, known in ((labelled & is_test, labelled & ~is_test), (~labelled, labelled)):
            asked, known = np.flatnonzero(asked), np.flatnonzero(known)
            asked = asked if len(known) else asked[:0]
            for start in range(0, max(len(asked), 1), test_block):
                block = asked[start:start + test_block]
                at, distance = _search(x[block], x[known], k, train_chunk) if len(block) else (np.empty((0, 0), dtype=int), np.empty((0, 0)))
                own, near = rows.take(pa.array(block)), known[at]
                ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * near.shape[1], pa.int32())
                listed = lambda values: pa.ListArray.from_arrays(ends, values)
                parts.append(pa.table({
                    "ticker": own["ticker"], "date": own["date"], "price_rise": own["label"].cast(pa.int32()),
                    "n_train": pa.array(np.full(len(block), len(known), dtype=np.int64)),
                    "neighbor_dates": listed(rows["date"].take(pa.array(near.ravel()))), "distances": listed(pa.array(distance.ravel())),
                    "labels": listed(pa.array(label[near].ravel())),
                    "votes": listed(pa.array(np.cumsum(label[near], axis=1, dtype=np.int32).ravel()))}))
        return pa.concat_tables(parts)

    return split.select("ticker", "date", "features", "label", "is_test").groupBy("ticker").applyInArrow(search, LIST_SCHEMA)


def neighbor_candidates(split: DataFrame, k: int = MAX_K, test_block: int = TEST_BLOCK,
                        train_chunk: int = TRAIN_CHUNK) -> DataFrame:
    """``neighbor_lists`` with a row for each neighbour: ticker, date, rank, neighbor_date, distance,
    neighbor_label, votes (rises among ranks 1..rank), price_rise and n_train."""
    lists = F.arrays_zip("neighbor_dates", "distances", "labels", "votes")
    found = neighbor_lists(split, k, test_block, train_chunk).select("ticker", "date", "price_rise", "n_train", F.posexplode(lists))
    return found.select(
        "ticker", "date", (F.col("pos") + 1).alias("rank"), F.col("col.neighbor_dates").alias("neighbor_date"),
        F.col("col.distances").alias("distance"), F.col("col.labels").alias("neighbor_label"), F.col("col.votes").alias("votes"),
        "price_rise", "n_train")


def nearest_neighbors(split: DataFrame, k: int = MAX_K, test_block: int = TEST_BLOCK,
                      train_chunk: int = TRAIN_CHUNK) -> DataFrame:
    """For each test row, its ``k`` nearest training rows of the same ticker (all of them when
    the ticker has fewer), ties by the earlier training date. Input: (ticker, date, features,
    label, is_test). Output: (ticker, date, rank, neighbor_date, distance, neighbor_label)."""
    return neighbor_candidates(split, k, test_block, train_chunk).select(*NEIGHBOR_COLUMNS)


def majority(votes: F.Column, k: F.Column) -> F.Column:
    """Unweighted majority vote: 1 when more than half of the k labels are 1; a tie gives 0."""
    return (F.lit(2) * votes > k).cast("int")


def predict_knn(candidates: DataFrame, k: int) -> DataFrame:
    """Class of each test row by the vote of its ``k`` nearest training rows, for tickers with
    at least ``k`` training rows. Input: ``neighbor_candidates``. Output: (k, ticker, date,
    price_rise, predicted)."""
    return (candidates.where((F.col("rank") == k) & (F.col("n_train") >= k))
            .select(F.lit(k).cast("int").alias("k"), "ticker", "date", "price_rise",
                    majority(F.col("votes"), F.lit(k)).alias("predicted")))


def sweep_predictions(lists: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """Predictions of every test row at every k from 1 to ``max_k`` for tickers with at least
    ``max_k`` training rows: (ticker, date, k, price_rise, predicted). The running vote count
    over neighbour rank gives every k at once. Rows without a label have none. Input: ``neighbor_lists``."""
    return (lists.where((F.col("n_train") >= max_k) & F.col("price_rise").isNotNull())
            .select("ticker", "date", "price_rise", F.posexplode(F.slice("votes", 1, max_k)).alias("pos", "vote"))
            .select("ticker", "date", (F.col("pos") + 1).alias("k"), "price_rise", majority(F.col("vote"), F.col("pos") + 1).alias("predicted")))


def chosen_predictions(lists: DataFrame, best: DataFrame) -> DataFrame:
    """Predictions at each ticker's own k: (ticker, date, price_rise, predicted). Input: ``neighbor_lists``
    and (ticker, best_k); tickers without a k have no rows."""
    k = F.col("best_k")
    return lists.join(best.where(k.isNotNull()).select("ticker", "best_k"), "ticker").where(F.col("n_train") >= k).select(
        "ticker", "date", "price_rise", majority(F.element_at("votes", k), k).alias("predicted"))


def select_k(sweep: DataFrame) -> DataFrame:
    """Walk k upward from (f1, auc) = (0, 0) and accept k only when its f1 and auc both
    strictly beat the last accepted pair; the last accepted k wins. Order-dependent by
    design, not an argmax. A null auc is never accepted. Input: (ticker, k, f1, auc)."""
    steps = F.array_sort(F.collect_list(F.struct("k", "f1", "auc")))
    start = F.struct(F.lit(None).cast("int").alias("k"), F.lit(0.0).alias("f1"),
                     F.lit(0.0).alias("auc"))

    def step(acc, x):
        better = F.coalesce((x["f1"] > acc["f1"]) & (x["auc"] > acc["auc"]), F.lit(False))
        return F.when(better, F.struct(x["k"].alias("k"), x["f1"].alias("f1"), x["auc"].alias("auc"))
                      ).otherwise(acc)

    best = sweep.groupBy("ticker").agg(F.aggregate(steps, start, step).alias("best"))
    return best.select("ticker", F.col("best.k").cast("int").alias("best_k"),
                       F.when(F.col("best.k").isNotNull(), F.col("best.f1")).alias("f1"),
                       F.when(F.col("best.k").isNotNull(), F.col("best.auc")).alias("auc"))


def _projection(seed: int, d: int) -> np.ndarray:
    v = np.random.default_rng(seed).standard_normal(d)
    return v / np.linalg.norm(v)


def approximate_predictions(split: DataFrame, k: int = 5, tables: int = 4, reach: int = 32,
                            d: int = 22, seed: int = 7) -> DataFrame:
    """Approximate k-nearest-neighbour votes with a bounded number of candidates per row.

    Each of ``tables`` random unit directions orders a ticker's rows by their projection;
    the candidates of a test row are the training rows among its ``reach`` neighbours on
    either side in each ordering. Exact distances to at most ``2 * reach * tables``
    candidates pick the ``k`` nearest, then the usual majority vote applies. Candidates are
    positions within the ticker's rows, which go to one task once; no pair leaves it. A row
    without any candidate gets its ticker's more frequent class. Output: (ticker, date,
    price_rise, predicted, n_candidates).
    """
    directions = [_projection(seed + t, d) for t in range(tables)]

    def vote(table: pa.Table) -> pa.Table:
        rows, x = _by_date(table)
        n, is_test = len(rows), rows["is_test"].to_numpy(zero_copy_only=False).astype(bool)
        label = np.append(rows["label"].to_numpy(zero_copy_only=False), 0)
        # Position n stands for no candidate: it is infinitely far away.
        known, far = np.append(~is_test, False), np.hstack([x.T, np.full((d, 1), np.inf)])
        orders = []
        for direction in directions:
            order = np.argsort(sum(a * x[:, j] for j, a in enumerate(direction)), kind="stable")
            place = np.empty(n, dtype=int)
            place[order] = np.arange(n)
            orders.append((np.concatenate([np.full(reach, n), order, np.full(reach, n)]), place))
        usual = int(2 * label[known].sum() > known.sum())
        test = np.flatnonzero(is_test) if known.any() else np.empty(0, dtype=int)
        predicted, found = np.empty(len(test), dtype=np.int32), np.empty(len(test), dtype=np.int64)
        for start in range(0, len(test), TEST_BLOCK):
            block = test[start:start + TEST_BLOCK]
            at = np.hstack([order[place[block][:, None] + np.arange(2 * reach + 1)] for order, place in orders])
            at = np.sort(np.where(known[at], at, n), axis=1)
            at[:, 1:][at[:, 1:] == at[:, :-1]] = n          # found through several directions
            square = np.zeros(at.shape)
            for j in range(d):
                square += (x[block, j, None] - far[j][at]) ** 2
            best = np.take_along_axis(at, _nearest(np.sqrt(square), min(k, at.shape[1])), axis=1)
            some = (at < n).sum(axis=1)
            votes = np.where(best < n, label[best], 0).sum(axis=1)
            predicted[start:start + TEST_BLOCK] = np.where(some > 0, 2 * votes > np.minimum(some, k), usual)
            found[start:start + TEST_BLOCK] = some
        own = rows.take(pa.array(test))
        return pa.table({"ticker": own["ticker"], "date": own["date"], "price_rise": own["label"].cast(pa.int32()),
                         "predicted": pa.array(predicted), "n_candidates": pa.array(found)})

    rows = split.where("ticker is not null").select("ticker", "date", "features", "label", "is_test")
    return rows.groupBy("ticker").applyInArrow(vote, "ticker string, date date, price_rise int, predicted int, n_candidates bigint")
