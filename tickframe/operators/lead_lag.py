"""Which tickers' moves today go with a ticker's move on its next bar.

All ordered pairs compete. Tickers are dealt into groups, and each pair of groups is one task, so a ticker's
changes are sent twice for each group. There are few groups, however many tickers: what is sent then grows with the
tickers, not with their pairs. Within a task, the correlations of a block of tickers with another come from six matrix
products over their days, and only each ticker's best leaders leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null, safe_div, series_window
from tickframe.session import cut_lineage

BLOCK_TICKERS = 128             # tickers that are compared at a time
GROUPS = 12                     # 144 pairs of groups
GROUP_TICKERS = 4096            # more tickers than a task should hold make more groups
LEAST_DAYS = 100
LEADERS = 10


def bar_changes(panel: DataFrame) -> DataFrame:
    """(ticker, day, change, next_change): relative changes of adj_close to a bar and to the one after it."""
    w = series_window()
    price = finite_or_null("adj_close")
    good = panel.select("ticker", "date", F.when(price > 0, price).alias("price"))
    moved = good.withColumn("change", finite_or_null(safe_div(F.col("price"), F.lag("price").over(w)) - 1.0))
    return moved.select("ticker", F.unix_date("date").alias("day"), "change", F.lead("change").over(w).alias("next_change"))


def correlations(followers: tuple[np.ndarray, np.ndarray], leaders: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(days, correlation) of every follower with every leader over the days that both have.

    Each side is (values, present) with a column per ticker; missing values are 0. Pairs with a side that does
    not vary have no correlation (NaN).
    """
    (x, has_x), (y, has_y) = followers, leaders
    n = has_x.T @ has_y
    sum_x, sum_y, square_x, square_y = x.T @ has_y, has_x.T @ y, (x * x).T @ has_y, has_x.T @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x.T @ y - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    return n, np.where((spread_x > 1e-11 * square_x) & (spread_y > 1e-11 * square_y), found, np.nan)


def ticker_groups(tickers: int, block_tickers: int = BLOCK_TICKERS) -> int:
    """Into how many groups so many tickers are dealt."""
    return max(1, min(GROUPS, -(-tickers // block_tickers)), -(-tickers // GROUP_TICKERS))


def lead_lag(panel: DataFrame, leaders: int = LEADERS, least_days: int = LEAST_DAYS, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Per ticker the ``leaders`` others with the strongest correlation: ticker, rank, leader, n_days, correlation."""
    changes = bar_changes(panel).where("change is not null or next_change is not null")
    series = cut_lineage(changes.groupBy("ticker").agg(F.collect_list(F.struct("day", "change", "next_change")).alias("days")), "changes")
    groups = ticker_groups(series.count(), block_tickers)
    own, others = F.pmod(F.xxhash64("ticker"), F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    side = lambda name, a, b: series.select(a.alias("group"), b.alias("leader_group"), F.lit(name).alias("side"), "ticker",
                                            F.col(f"days.{name}").alias("value"), F.col("days.day").alias("day"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().to_batches()[0]
        day, value = rows["day"].values.to_numpy(), rows["value"].values.to_numpy(zero_copy_only=False)
        day_at, value_at = rows["day"].offsets.to_numpy(), rows["value"].offsets.to_numpy()
        place = np.cumsum(np.bincount(day - day.min()) > 0) - 1         # of each day among those that occur
        name, side_of = rows["ticker"].to_pylist(), rows["side"].to_pylist()

        def matrix(block: list[int]) -> tuple[np.ndarray, np.ndarray]:
            values, present = np.zeros((place[-1] + 1, len(block))), np.zeros((place[-1] + 1, len(block)))
            for column, i in enumerate(block):
                own = value[value_at[i]:value_at[i + 1]]
                known = ~np.isnan(own)
                at = place[day[day_at[i]:day_at[i + 1]][known] - day.min()]
                # Measured from their mean, near-equal changes keep their digits; correlations stay the same.
                values[at, column] = own[known] - (own[known].mean() if known.any() else 0.0)
                present[at, column] = 1.0
            return values, present

        follow, lead = (sorted((i for i in range(len(rows)) if side_of[i] == kind), key=name.__getitem__) for kind in ("next_change", "change"))
        names, out = np.array([name[i] for i in lead], dtype=object), []
        for start in range(0, len(follow) if lead else 0, block_tickers):
            block = follow[start:start + block_tickers]
            followers = matrix(block)
            parts = [correlations(followers, matrix(lead[i:i + block_tickers])) for i in range(0, len(lead), block_tickers)]
            n, found = (np.hstack(part) for part in zip(*parts))
            for i, row in enumerate(block):
                strength = np.where((n[i] >= least_days) & (names != name[row]), np.round(np.abs(found[i]), 12), np.nan)
                best = [j for j in np.argsort(-strength, kind="stable")[:leaders] if not np.isnan(strength[j])]
                out += [(name[row], names[j], int(n[i, j]), float(found[i, j])) for j in best]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64())
        return pa.table([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)], names=["ticker", "leader", "n_days", "correlation"])

    found = side("next_change", own, others).unionByName(side("change", others, own)).groupBy("group", "leader_group").applyInArrow(
        compare, "ticker string, leader string, n_days long, correlation double")
    order = Window.partitionBy("ticker").orderBy(F.round(F.abs("correlation"), 12).desc(), "leader")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders).select("ticker", "rank", "leader", "n_days", "correlation")
