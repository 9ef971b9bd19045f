"""From the vendor's log of bar versions to the current daily panel, plus feed-quality views.

A (ticker, date) may be delivered many times: intraday provisional bars, end-of-day bars,
late backfills and restatements, and exact re-sends of a row. The current bar is the version
with the latest ``loaded_at`` (ties: greatest ``bar_id``).

All reductions here are hash aggregations keyed by (ticker, date), so the heavy raw log is
combined map-side before it is shuffled and a ticker with very many versions (an active
symbol with intraday updates) never lands in one task as a whole: its versions spread over
as many reducers as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import is_non_finite, nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "ex_dividend", "split_ratio",
                 "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
ADJUSTED_COLUMNS = ["adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
PANEL_COLUMNS = ["ticker", "date", *PRICE_COLUMNS, "source", "loaded_at", "bar_id"]


def _version_struct(df: DataFrame) -> F.Column:
    # loaded_at first, then bar_id: max/min over this struct picks the current/first version.
    rest = [c for c in PRICE_COLUMNS + ["source"] if c in df.columns]
    return F.struct("loaded_at", "bar_id", *rest)


def merge_bar_versions(bars: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """One row per distinct (ticker, date): the version with the latest loaded_at, ties by the
    greatest bar_id. Re-sent copies are identical, so they never change the pick. Values are
    copied unchanged except that NaN becomes null (unless ``nan_as_null`` is false)."""
    picked = (
        bars.groupBy("ticker", "date")
        .agg(F.max(_version_struct(bars)).alias("v"))
    )
    cols = []
    for c in PRICE_COLUMNS:
        if c in bars.columns:
            value = F.col(f"v.{c}")
            cols.append((nan_to_null(value) if nan_as_null else value).alias(c))
    if "source" in bars.columns:
        cols.append(F.col("v.source").alias("source"))
    return picked.select(
        "ticker", "date", *cols,
        F.col("v.loaded_at").alias("loaded_at"), F.col("v.bar_id").alias("bar_id"),
    )


def non_finite_counts(bars: DataFrame, columns: list[str] = ADJUSTED_COLUMNS) -> DataFrame:
    """Per ticker, how many current bars hold NaN, +inf or -inf in each column (values every
    later step treats as missing). Nulls already present are not counted."""
    panel = merge_bar_versions(bars.select("ticker", "date", "loaded_at", "bar_id", *columns),
                               nan_as_null=False)
    return panel.groupBy("ticker").agg(
        *[F.count_if(is_non_finite(c)).cast("bigint").alias(c) for c in columns]
    )


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per-ticker feed-quality counts over the raw log and over the current panel."""
    raw = bars.select("ticker", "date", "bar_id", "loaded_at", "high", "low", "adj_close")
    # Re-sent copies collapse at the first level; the second level sees one row per version.
    per_version = raw.groupBy("ticker", "date", "bar_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("loaded_at").alias("loaded_at"),
        nan_to_null(F.first("high")).alias("high"), nan_to_null(F.first("low")).alias("low"),
        F.first("adj_close").alias("adj_close"),
    )
    per_day = per_version.groupBy("ticker", "date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("loaded_at", "bar_id", "high", "low", "adj_close")).alias("cur"),
    )
    cur_adj = F.col("cur.adj_close")
    return per_day.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("n_resent"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("n_revised_days"),
        F.count_if(cur_adj.isNull() | F.isnan(cur_adj)).cast("bigint").alias("n_null_adj_close"),
        F.count_if(F.col("cur.high") < F.col("cur.low")).cast("bigint").alias("n_high_below_low"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


QUARANTINE_REASONS = ["null_close", "nonpositive_price", "high_below_low", "weekend_date",
                      "unclean_ticker"]


def quarantine_reason(panel: DataFrame) -> F.Column:
    """The first validity check a current bar fails, or null when it passes all of them."""
    prices = ["open", "high", "low", "close", "adj_open", "adj_high", "adj_low", "adj_close"]
    nonpositive = F.lit(False)
    for c in prices:
        nonpositive = nonpositive | F.coalesce(F.col(c) <= 0, F.lit(False))
    high_below_low = (F.coalesce(F.col("high") < F.col("low"), F.lit(False))
                      | F.coalesce(F.col("adj_high") < F.col("adj_low"), F.lit(False)))
    return (
        F.when(F.col("close").isNull() | F.col("adj_close").isNull(), "null_close")
        .when(nonpositive, "nonpositive_price")
        .when(high_below_low, "high_below_low")
        .when(F.dayofweek("date").isin(1, 7), "weekend_date")
        .when(F.col("ticker") != F.upper(F.trim(F.col("ticker"))), "unclean_ticker")
    )


def quarantine_bad_bars(panel: DataFrame) -> DataFrame:
    """Current bars failing a validity check, with the first failing reason."""
    return (
        panel.withColumn("reason", quarantine_reason(panel))
        .where(F.col("reason").isNotNull())
        .select("ticker", "date", "bar_id", "reason")
    )


def late_bar_corrections(bars: DataFrame) -> DataFrame:
    """(ticker, date) keys with more than one distinct version: first and current side by side."""
    versions = bars.select("ticker", "date", "bar_id", "loaded_at", "adj_close")
    key = F.struct("loaded_at", "bar_id", "adj_close")
    per_day = versions.groupBy("ticker", "date").agg(
        F.count_distinct("bar_id").alias("n_versions"),
        F.min(key).alias("first"),
        F.max(key).alias("cur"),
    )
    return (
        per_day.where(F.col("n_versions") > 1)
        .select(
            "ticker", "date", F.col("n_versions").cast("bigint").alias("n_versions"),
            nan_to_null(F.col("first.adj_close")).alias("first_adj_close"),
            nan_to_null(F.col("cur.adj_close")).alias("current_adj_close"),
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("cur.loaded_at").alias("current_loaded_at"),
            F.datediff(F.to_date(F.col("cur.loaded_at")), F.col("date")).cast("int").alias("delay_days"),
        )
    )
