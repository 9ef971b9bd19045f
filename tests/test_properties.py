"""Laws of the feature pipeline: row order, partition count and other tickers do not matter,
and the forecasting variant never looks ahead."""

import os

from pyspark.sql import functions as F

from tickframe.operators.market import market_context
from tickframe.operators.versions import ADJUSTED_COLUMNS, merge_bar_versions
from tickframe.plans.features import bar_features, forecast_features
from tickframe.sources import tables


def rows(df):
    return sorted(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_features_ignore_order_and_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bars = tables.read_bars(spark, root)
    ctx = market_context(tables.read_context_series(spark, root))
    a = bar_features(merge_bar_versions(bars.repartition(1)), ctx)
    b = bar_features(merge_bar_versions(bars.repartition(7, "bar_id").orderBy(F.rand(3))), ctx)
    assert rows(a) == rows(b)


def test_tickers_are_independent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bars = tables.read_bars(spark, root)
    ctx = market_context(tables.read_context_series(spark, root))
    some = [r.ticker for r in bars.select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    alone = bar_features(merge_bar_versions(bars.where(F.col("ticker").isin(some))), ctx)
    together = bar_features(merge_bar_versions(bars), ctx).where(F.col("ticker").isin(some))
    assert rows(alone) == rows(together)


def test_forecast_features_never_look_ahead(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    panel = merge_bar_versions(tables.read_bars(spark, root)).select("ticker", "date", *ADJUSTED_COLUMNS)
    ctx = market_context(tables.read_context_series(spark, root))
    cut = "2020-06-30"
    early = forecast_features(panel.where(F.col("date") <= cut), ctx)
    full = forecast_features(panel, ctx).where(F.col("date") < cut)
    # Rows before the cut keep their features once later bars arrive; only the label of the
    # last row before the cut (whose next bar was missing) may appear anew.
    assert rows(early.where(F.col("date") < cut)) == rows(full.join(
        early.where(F.col("date") < cut).select("ticker", "date"), ["ticker", "date"]).select(*early.columns))
