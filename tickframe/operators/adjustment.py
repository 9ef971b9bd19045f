"""Split- and dividend-adjusted prices, worked out from raw bars.

A split or dividend lowers the price from its day on without changing what a holder owns. Adjusted
prices divide every earlier bar by the factors of all later events, so that changes between bars are
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div

PRICES = ["open", "high", "low", "close"]


def event_factor() -> F.Column:
    """split_ratio * (1 + ex_dividend / close); a missing or non-positive part changes nothing."""
    split = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(1.0)
    paid = (F.col("ex_dividend") > 0) & (F.col("close") > 0)
    return split * F.when(paid, 1.0 + safe_div(F.col("ex_dividend"), F.col("close"))).otherwise(1.0)


def rebuild_adjusted_prices(panel: DataFrame) -> DataFrame:
    """Adjusted prices and volume of each bar, and the rebuilt close over the vendor's adj_close.

    One window over each ticker's days; the last bar keeps its raw prices.
    """
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = panel.withColumn("__event", event_factor()).withColumn(
        "__factor", F.coalesce(F.product("__event").over(later), F.lit(1.0)))
    adjusted = {f"adj_{c}": safe_div(F.col(c), F.col("__factor")) for c in PRICES}
    return rows.select("ticker", "date", *[value.alias(name) for name, value in adjusted.items()],
                       (F.col("volume") * F.col("__factor")).alias("adj_volume"),
                       safe_div(adjusted["adj_close"], F.col("adj_close")).alias("vendor_ratio"))
