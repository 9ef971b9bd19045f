"""Market-wide daily series (broad index, volatility index, bill rate) and their attachment to
the per-ticker panel.

The context has at most one row per calendar date, so its size is bounded by the length of the
history (about 365 rows a year), not by the number of tickers or bars. That bound is what
makes broadcasting it to the panel join safe at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null, safe_div
from tickframe.operators.scaling import rate_to_fraction

BROAD = "MKT_BROAD"
VOLATILITY = "MKT_VOLATILITY"
RATE = "TBILL_3M"
CONTEXT_COLUMNS = ["mkt_broad", "mkt_volatility", "tbill_3m"]


def daily_series(context: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One value per (series_code, date): the mean of the date's non-null observations, null
    when all of them are null. Codes are matched exactly."""
    df = context.select("series_code", "obs_date", "value")
    if codes is not None:
        df = df.where(F.col("series_code").isin(*codes))
    return df.groupBy("series_code", F.col("obs_date").alias("date")).agg(
        F.avg(finite_or_null("value")).alias("value"))


def scan_series(context: DataFrame, code: str, start=None, end=None) -> DataFrame:
    """One named daily series in an inclusive date range: (series_code, date, value)."""
    df = context.where(F.col("series_code") == code)
    if start is not None:
        df = df.where(F.col("obs_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("obs_date") <= F.lit(end).cast("date"))
    return daily_series(df)


def rate_fraction(context: DataFrame, code: str = RATE) -> DataFrame:
    """The bill rate per date as a fraction instead of percent."""
    return daily_series(context, [code]).select("date", rate_to_fraction("value").alias("rate"))


def align_series(context: DataFrame, left: str = BROAD, right: str = VOLATILITY,
                 names=("mkt_broad", "mkt_volatility")) -> DataFrame:
    """Two daily series side by side on the union of their dates (null where one is absent)."""
    daily = daily_series(context, [left, right])
    return daily.groupBy("date").agg(
        F.first(F.when(F.col("series_code") == left, F.col("value")), ignorenulls=True).alias(names[0]),
        F.first(F.when(F.col("series_code") == right, F.col("value")), ignorenulls=True).alias(names[1]),
    )


def minmax_series(daily: DataFrame, value: str = "value", out: str = "scaled") -> DataFrame:
    """Scale each series to 0-1 over its whole history; a constant series becomes null.

    The window is partitioned by series code: a handful of partitions, each bounded by the
    number of dates in the history.
    """
    whole = Window.partitionBy("series_code")
    ext = daily.withColumns({"__lo": F.min(value).over(whole), "__hi": F.max(value).over(whole)})
    lo, hi = F.col("__lo"), F.col("__hi")
    return ext.withColumn(out, F.when(hi != lo, safe_div(F.col(value) - lo, hi - lo))).drop("__lo", "__hi")


def market_context(context: DataFrame) -> DataFrame:
    """Scaled market context: one row per date of the broad or volatility index.

    Each index is scaled over all its dates; the bill rate is converted to a fraction, scaled
    over its own dates and attached on the exact date (rate-only dates do not appear).
    Nothing is filled.
    """
    daily = daily_series(context, [BROAD, VOLATILITY, RATE])
    daily = daily.withColumn(
        "value", F.when(F.col("series_code") == RATE, rate_to_fraction("value")).otherwise(F.col("value")))
    scaled = minmax_series(daily)
    code = F.col("series_code")
    wide = scaled.groupBy("date").agg(
        F.max((code == BROAD) | (code == VOLATILITY)).alias("__index_day"),
        F.first(F.when(code == BROAD, F.col("scaled")), ignorenulls=True).alias("mkt_broad"),
        F.first(F.when(code == VOLATILITY, F.col("scaled")), ignorenulls=True).alias("mkt_volatility"),
        F.first(F.when(code == RATE, F.col("scaled")), ignorenulls=True).alias("tbill_3m"),
    )
    return wide.where("__index_day").select("date", *CONTEXT_COLUMNS)


def join_context(panel: DataFrame, context: DataFrame) -> DataFrame:
    """Attach market columns dated exactly on each bar's date; no row added or lost.

    Not an as-of join: a context value dated on a day without a bar never appears. The
    context side is broadcast (one row per date, see the module note).
    """
    return panel.join(F.broadcast(context), on="date", how="left")


def asof_context(panel: DataFrame, context: DataFrame) -> DataFrame:
    """Each bar's latest scaled market values known by its date, and their ages in calendar days.

    The series are filled forward over one row per calendar date, of bars and observations alike; that small
    table is then broadcast to the panel, so the panel is neither shuffled nor sorted.
    """
    scaled = minmax_series(daily_series(context, [BROAD, VOLATILITY, RATE])).where("scaled is not null")
    names = {BROAD: ("mkt_broad", "broad_age"), VOLATILITY: ("mkt_volatility", "volatility_age"), RATE: ("tbill_3m", "rate_age")}
    seen = lambda code: F.max(F.when(F.col("series_code") == code, F.struct("date", "scaled"))).alias(names[code][0])
    days = scaled.unionByName(panel.select("date").distinct(), allowMissingColumns=True).groupBy(F.col("date").alias("day")).agg(*map(seen, names))
    known = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({name: F.last(name, ignorenulls=True).over(known) for name, _ in names.values()})
    joined = panel.join(F.broadcast(days), F.col("date") == F.col("day"), "left")
    return joined.select("ticker", "date", *[F.col(f"{name}.scaled").alias(name) for name, _ in names.values()],
                         *[F.datediff("day", f"{name}.date").alias(age) for name, age in names.values()])
