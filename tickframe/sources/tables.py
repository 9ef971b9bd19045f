"""Readers for the stored tables the jobs work on.

All tables are parquet. Readers select only the columns a job needs so the scan's
``ReadSchema`` stays narrow, and leave filters to the callers so Catalyst can push them
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import prepare, table_path

BAR_COLUMNS = [
    "bar_id", "ticker", "date", "open", "high", "low", "close", "volume", "ex_dividend",
    "split_ratio", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume", "source",
    "loaded_at",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The raw log of bar versions: several versions per (ticker, date), re-sent copies included."""
    return read_table(spark, root, "bars")


def read_context_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "context_series")


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist").select("ticker")


def read_price_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text of per-ticker CSV price files, one row per line (file_name, line_no, line)."""
    return read_table(spark, root, "price_file_lines").select("file_name", "line_no", "line")


def read_symbols(spark: SparkSession, path: str, column: str = "Symbol") -> DataFrame:
    """One symbol column of a screener CSV download with a header row, as ``symbol``.

    Symbols are kept exactly as written (no trimming, no case change).
    """
    return (
        spark.read.option("header", True).option("inferSchema", False).csv(path)
        .select(F.col(column).cast("string").alias("symbol"))
    )
