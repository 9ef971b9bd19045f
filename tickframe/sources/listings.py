"""Exchange listings and the universe of tickers to screen.

Symbols are compared exactly: 'ABCD' and 'ABCD ' (trailing space) or 'abcd' are different
symbols. The listing and file-ticker sets hold one row per symbol, so they are small next to
the price data; membership tests are semi joins that adaptive execution broadcasts when the
measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_symbols(listings: DataFrame) -> DataFrame:
    """The symbol column of the listings, one row per listing row, unchanged."""
    return listings.select("symbol", "exchange")


def union_listings(*listings: DataFrame) -> DataFrame:
    """Distinct symbols over all listings (both exchanges; repeats appear once)."""
    frames = [df.select("symbol") for df in listings]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.distinct()


def match_universe(file_tickers: DataFrame, symbols: DataFrame) -> DataFrame:
    """Tickers that have a price file and are listed: exact, case-sensitive match."""
    return file_tickers.join(symbols.withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")


def universe_coverage(listings: DataFrame, file_tickers: DataFrame) -> DataFrame:
    """One row counting how the listings and the price files overlap."""
    per_symbol = listings.groupBy("symbol").agg(
        F.count_distinct("exchange").alias("n_exchanges"))
    both = per_symbol.withColumnRenamed("symbol", "ticker").withColumn("listed", F.lit(True)).join(
        file_tickers.withColumn("has_file", F.lit(True)), "ticker", "full")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    has_file = F.coalesce(F.col("has_file"), F.lit(False))
    return both.agg(
        F.count_if(listed).cast("bigint").alias("n_listed"),
        F.count_if(listed & (F.col("n_exchanges") > 1)).cast("bigint").alias("n_dual_listed"),
        F.count_if(has_file).cast("bigint").alias("n_files"),
        F.count_if(listed & has_file).cast("bigint").alias("n_matched"),
        F.count_if(listed & ~has_file).cast("bigint").alias("n_listed_no_file"),
        F.count_if(has_file & ~listed).cast("bigint").alias("n_file_unlisted"),
    )
