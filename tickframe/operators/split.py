"""Per-ticker hold-out splits.

Both splits give every ticker exactly ceil(share * n) test rows, computed with window
functions over the ticker's rows (no sampling, so sizes are exact and membership does not
depend on partitioning, row order or other tickers).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEST_SHARE = 0.4
SEED = 123


def test_count(n: F.Column, share: float = TEST_SHARE) -> F.Column:
    """ceil(share * n) in exact integer arithmetic (no floating-point rounding at the edge)."""
    ratio = Fraction(share).limit_denominator(1_000_000)
    num, den = ratio.numerator, ratio.denominator
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def shuffle_key(seed: int, by: str = "ticker", order: str = "date") -> F.Column:
    """Seeded pseudo-random order of a ticker's rows: the hex MD5 of 'seed|ticker|yyyy-MM-dd'."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(by), F.date_format(order, "yyyy-MM-dd")))


def train_test_split(df: DataFrame, share: float = TEST_SHARE, seed: int = SEED, by: str = "ticker",
                     order: str = "date") -> DataFrame:
    """Seeded, shuffled, unstratified split: ``is_test`` for the first ceil(share * n) rows of
    each ticker in hash order (ties by date)."""
    w = Window.partitionBy(by).orderBy(shuffle_key(seed, by, order), order)
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    return df.withColumn("is_test", F.row_number().over(w) <= test_count(n, share))


def chronological_split(df: DataFrame, share: float = TEST_SHARE, by: str | list[str] = "ticker",
                        order: str = "date") -> DataFrame:
    """Time-ordered split: the latest ceil(share * n) rows of each ticker are test rows, so
    every training row precedes every test row."""
    w = Window.partitionBy(by).orderBy(F.col(order).desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    return df.withColumn("is_test", F.row_number().over(w) <= test_count(n, share))


def split_sizes(features: DataFrame, label: str = "price_rise", share: float = TEST_SHARE,
                by: str = "ticker") -> DataFrame:
    """Per ticker: feature rows, rises and split sizes (the groups to model)."""
    counts = features.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.sum(F.col(label)).cast("bigint").alias("n_rises"))
    return counts.select(
        by, F.col("n_rows").cast("bigint").alias("n_rows"), "n_rises",
        test_count(F.col("n_rows"), share).alias("n_test"),
        (F.col("n_rows") - test_count(F.col("n_rows"), share)).cast("bigint").alias("n_train"),
    )
