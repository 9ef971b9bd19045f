"""The feature table: scaled prices, the direction label, thirteen indicators and the market
context, cleaned for model fitting.

Physical plan: the panel is joined to the broadcast context (no shuffle of the panel), shuffled
once on ``ticker``, and sorted once per ticker; every indicator, the forward fill and the
scaling are window expressions over that one sort. No Python runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import (
    finite_or_null, forward_filled, full_frame, mean_from_totals, running, running_totals,
    safe_div, series_window,
)
from tickframe.operators import indicators as ind
from tickframe.operators.market import CONTEXT_COLUMNS, join_context

ADJUSTED_PRICES = ["adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
FILE_PRICES = ["open", "high", "low", "close", "volume"]
INDICATOR_COLUMNS = [
    "sma_5", "sma_20", "sma_100", "ewm_5", "ewm_12", "ewm_26", "macd", "bb_lower_band",
    "bb_upper_band", "k_indicator", "k_signal", "k_crossover", "rsi",
]
EWM_SPANS = (5, 12, 26)


def feature_names(prices: list[str] = ADJUSTED_PRICES, change: str = "adj_close_pct_chg") -> list[str]:
    """The 22 model features in vector order."""
    return [*prices, change, *INDICATOR_COLUMNS, *CONTEXT_COLUMNS]


def raw_features(panel: DataFrame, context: DataFrame, prices: list[str] = ADJUSTED_PRICES,
                 close: str = "adj_close", change: str = "adj_close_pct_chg",
                 label: str = "price_rise", horizon: int = 0, scaling: str = "full",
                 by: str | list[str] = "ticker", keep_last: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every panel row with its features and label, before filling and dropping.

    ``scaling="full"`` scales each price column over the ticker's whole history;
    ``"expanding"`` uses only the history up to each row (no look-ahead). ``horizon=0``
    labels a bar by its own move; ``horizon=1`` by the next bar's move, dropping each
    ticker's last bar, or with ``keep_last`` leaving it without a label. Infinite values are
    already null. ``by`` names the column or columns that tell series apart; ``keep`` names further
    panel columns to carry along.

    The same definitions as the single-indicator operators, grouped into a few projections by
    dependency depth so the plan stays shallow.
    """
    if scaling not in ("full", "expanding"):
        raise ValueError("scaling must be 'full' or 'expanding'")
    block = ind.ewm_block_rows(EWM_SPANS)
    keys = [by] if isinstance(by, str) else list(by)
    df = join_context(panel.select(*keys, "date", *prices, *keep), context)
    df = ind.add_blocks(df, block, by, "date")
    w = series_window(by, [ind.BLOCK_COL, "date"])
    w_blk = Window.partitionBy(*keys, ind.BLOCK_COL).orderBy("date")
    whole = Window.partitionBy(*keys)
    x = F.col(close)

    # Extremes first, as columns: each window aggregate is then evaluated once per row.
    frame = whole if scaling == "full" else running(w)
    level = {}
    for c in prices:
        level[f"__lo_{c}"] = F.min(finite_or_null(c)).over(frame)
        level[f"__hi_{c}"] = F.max(finite_or_null(c)).over(frame)
    df = df.withColumns(level)
    level = {}
    for c in prices:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        level[c] = F.when(hi != lo, safe_div(finite_or_null(c) - lo, hi - lo))
    if horizon:
        level["__label_close"] = finite_or_null(close)
    df = df.withColumns(level)

    label_src = F.col("__label_close") if horizon else x
    total, count = running_totals(x, w)
    df = df.withColumns({
        "__cs": total,
        "__cn": count,
        "__pad": forward_filled(x, w),
        "__lpad": forward_filled(label_src, w),
        "__chg": x - F.lag(x, 1).over(w),
        "sma_5": full_frame(F.avg, x, w, 5),
        "__dev": full_frame(F.stddev_samp, x, w, 21),
        "__lo": full_frame(F.min, x, w, 14),
        "__hi": full_frame(F.max, x, w, 14),
        "__p": F.row_number().over(w_blk) - 1,
    })

    pad, lpad, chg = F.col("__pad"), F.col("__lpad"), F.col("__chg")
    mid = mean_from_totals("__cs", "__cn", w, 21)
    level = {
        change: safe_div(pad, F.lag(pad, 1).over(w)) - F.lit(1.0),
        "sma_20": mean_from_totals("__cs", "__cn", w, 20),
        "sma_100": mean_from_totals("__cs", "__cn", w, 100),
        "bb_lower_band": mid - F.lit(ind.BOLLINGER_WIDTH) * F.col("__dev"),
        "bb_upper_band": mid + F.lit(ind.BOLLINGER_WIDTH) * F.col("__dev"),
        "k_indicator": F.when(F.col("__hi") != F.col("__lo"),
                              safe_div(x - F.col("__lo"), F.col("__hi") - F.col("__lo"))),
        "__gain": F.when(chg > 0, chg).when(chg.isNotNull(), F.lit(0.0)),
        "__loss": F.when(chg < 0, -chg).when(chg.isNotNull(), F.lit(0.0)),
    }
    if horizon:
        level[label] = F.coalesce(F.lead(lpad, 1).over(w) > lpad, F.lit(False)).cast("int")
        level["__has_next"] = F.lead(F.lit(1), 1).over(w).isNotNull()
    else:
        level[label] = F.coalesce(lpad > F.lag(lpad, 1).over(w), F.lit(False)).cast("int")
    present = x.isNotNull()
    for s in EWM_SPANS:
        grow = F.pow(F.lit(ind.decay(s)), -F.col("__p"))
        level[f"__sx{s}"] = F.sum(x * grow).over(running(w_blk))
        level[f"__sw{s}"] = F.sum(F.when(present, grow).otherwise(F.lit(0.0))).over(running(w_blk))
    df = df.withColumns(level)

    last_row = F.col("__p") == block - 1
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    level = {
        "k_signal": full_frame(F.avg, "k_indicator", w, 3),
        "__g": full_frame(F.avg, "__gain", w, 14),
        "__l": full_frame(F.avg, "__loss", w, 14),
    }
    for s in EWM_SPANS:
        level[f"__ex{s}"] = F.last(F.when(last_row, F.coalesce(F.col(f"__sx{s}"), F.lit(0.0))),
                                   ignorenulls=True).over(before)
        level[f"__ew{s}"] = F.last(F.when(last_row, F.col(f"__sw{s}")), ignorenulls=True).over(before)
    df = df.withColumns(level)

    level = {
        "k_crossover": F.col("k_indicator") - F.col("k_signal"),
        "rsi": safe_div(F.col("__g"), F.col("__g") + F.col("__l")),
    }
    for s in EWM_SPANS:
        tail = F.lit(ind.decay(s) ** block)
        num = F.col(f"__sx{s}") + tail * F.coalesce(F.col(f"__ex{s}"), F.lit(0.0))
        den = F.col(f"__sw{s}") + tail * F.coalesce(F.col(f"__ew{s}"), F.lit(0.0))
        level[f"__raw{s}"] = F.when(present, num / den)
    df = df.withColumns(level)

    df = df.withColumns({f"ewm_{s}": F.last(F.col(f"__raw{s}"), ignorenulls=True).over(running(w))
                         for s in EWM_SPANS})
    if horizon and keep_last:
        df = df.withColumn(label, F.when(F.col("__has_next"), F.col(label)))
    elif horizon:
        df = df.where("__has_next")
    names = feature_names(prices, change)
    out = {c: finite_or_null(c) for c in names if c != "macd"}
    out["macd"] = finite_or_null(F.col("ewm_12") - F.col("ewm_26"))
    df = df.withColumns(out)
    return df.select(*keys, "date", *names, label, *keep, ind.BLOCK_COL)


def fill_forward(df: DataFrame, columns: list[str], by: str | list[str] = "ticker",
                 order: str | list[str] = "date") -> DataFrame:
    """Replace each column by its last non-null value at or before the row, within the group."""
    w = series_window(by, order)
    return df.withColumns({c: forward_filled(c, w) for c in columns})


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop("any", subset=columns)


def forward_filled_features(panel: DataFrame, context: DataFrame, **kw) -> DataFrame:
    """Raw features filled forward within each ticker, before incomplete rows are dropped."""
    prices = kw.get("prices", ADJUSTED_PRICES)
    change = kw.get("change", "adj_close_pct_chg")
    label = kw.get("label", "price_rise")
    by = kw.get("by", "ticker")
    names = feature_names(prices, change)
    raw = raw_features(panel, context, **kw)
    filled = fill_forward(raw, names, by, [ind.BLOCK_COL, "date"])
    keys = [by] if isinstance(by, str) else list(by)
    return filled.select(*keys, "date", *names, label, *kw.get("keep", ()))


def build_features(panel: DataFrame, context: DataFrame, prices: list[str] = ADJUSTED_PRICES,
                   close: str = "adj_close", change: str = "adj_close_pct_chg",
                   label: str = "price_rise", horizon: int = 0, scaling: str = "full",
                   by: str | list[str] = "ticker", keep_last: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned feature table: raw features, filled forward, rows with a missing feature
    dropped. A ticker with under 100 bars or a constant scaled column has no rows."""
    names = feature_names(prices, change)
    filled = forward_filled_features(panel, context, prices=prices, close=close, change=change,
                                     label=label, horizon=horizon, scaling=scaling, by=by, keep_last=keep_last,
                                     keep=keep)
    out = drop_incomplete(filled, names)
    return out.withColumn(label, F.col(label).cast("int"))


def bar_features(panel: DataFrame, context: DataFrame, **kw) -> DataFrame:
    """Features of the current bar panel (adjusted prices, same-day label)."""
    return build_features(panel, context, **kw)


def file_features(panel: DataFrame, context: DataFrame) -> DataFrame:
    """Features of the per-ticker price files (unadjusted prices, same-day label)."""
    return build_features(panel, context, prices=FILE_PRICES, close="close", change="close_pct_chg")


def forecast_features(panel: DataFrame, context: DataFrame, keep_last: bool = False, **kw) -> DataFrame:
    """Features without look-ahead: expanding scaling and the next-day label. With ``keep_last``
    each ticker's last bar stays, with a null label."""
    return build_features(panel, context, label="price_rise_next", horizon=1, scaling="expanding",
                          keep_last=keep_last, **kw)


def feature_vectors(features: DataFrame, names: list[str] | None = None,
                    label: str = "price_rise", by: str = "ticker", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack the features of each row into a fixed-order ``array<double>`` with its label;
    ``keep`` names further columns to carry along."""
    names = names or feature_names()
    return features.select(by, "date", F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                           F.col(label).cast("int").alias("label"), *keep)
