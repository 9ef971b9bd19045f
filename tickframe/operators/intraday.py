"""Indicators over every delivered bar version of a ticker, as one long series through the day.

A very active ticker has far more versions than trading days, so its series is cut into segments that
different tasks work on. A segment also gets the rows just before it: enough for every rolling frame, and
for exponential means enough that older rows weigh less than a rounding error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null, forward_filled
from tickframe.operators import indicators as ind
from tickframe.session import cut_lineage

SEGMENT_ROWS = 20_000
BEFORE_ROWS = 600               # the slowest mean keeps 25/27 of a weight per row: e**-46 after these
COLUMNS = ["bar_id", "ticker", "date", "loaded_at", "adj_close", "sma_5", "sma_20", "sma_100", "macd",
           "bb_lower_band", "bb_upper_band", "rsi"]


def live_versions(bars: DataFrame) -> DataFrame:
    """Versions loaded on their own trading day (UTC), each once however often it was sent."""
    live = bars.where(F.to_date("loaded_at") == F.col("date"))
    return live.select("bar_id", "ticker", "date", "loaded_at", finite_or_null("adj_close").alias("adj_close")).dropDuplicates(["bar_id"])


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (stored) with ``place``: 0, 1, ... within each ticker by loaded_at and bar_id.

    Rows are numbered within each hour and hours by their counts, so no task sorts a whole ticker.
    """
    rows = rows.withColumn("hour", F.date_trunc("hour", "loaded_at"))
    earlier = Window.partitionBy("ticker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("ticker", "hour").agg(F.count(F.lit(1)).alias("n")).select(
        "ticker", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("ticker", "hour").orderBy("loaded_at", "bar_id")) - 1
    return rows.withColumn("inside", inside).join(before, ["ticker", "hour"]).withColumn("place", F.col("before") + F.col("inside")).drop("hour", "before", "inside")


def intraday_indicators(bars: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per live bar version with its moving averages, MACD, Bollinger bands and RSI."""
    placed = numbered(cut_lineage(live_versions(bars), "live_versions"))
    own = F.floor(F.col("place") / segment_rows)
    # A row is also wanted by the next segments that start within BEFORE_ROWS rows after it.
    last = F.floor((F.col("place") + BEFORE_ROWS) / segment_rows)
    rows = placed.withColumn("own", own).withColumn("segment", F.explode(F.sequence(own, last)))
    rows = rows.withColumn("series", F.struct("ticker", "segment"))

    at = {"by": "series", "order": "place"}
    found = ind.ewm(ind.sma(rows, "adj_close", **at), "adj_close", (12, 26), **at)
    found = ind.rsi(ind.bollinger(found, "adj_close", **at), "adj_close", **at).where(F.col("segment") == F.col("own"))

    # Rows without a price keep the last MACD, which may lie any number of segments back.
    found = found.withColumn("macd", F.when(F.col("adj_close").isNotNull(), F.col("ewm_12") - F.col("ewm_26")))
    found = cut_lineage(found.select(*COLUMNS, "segment", "place"), "intraday")
    ends = found.groupBy("ticker", "segment").agg(F.max_by("macd", F.when(F.col("macd").isNotNull(), F.col("place"))).alias("end"))
    earlier = Window.partitionBy("ticker").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("ticker", "segment", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("ticker", "segment").orderBy("place")
    filled = found.join(ends, ["ticker", "segment"]).withColumn("macd", F.coalesce(forward_filled("macd", inside), F.col("carried")))
    return filled.select(*COLUMNS)
