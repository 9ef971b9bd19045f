"""Technical indicators on a panel of daily series, evaluated per series in time order.

Every indicator is a window expression over ``Window.partitionBy(by).orderBy(order)``: the
panel is shuffled once on the series key and each series is sorted once, after which all
indicators stream through the sorted rows. Windows count rows, not calendar days, and a
rolling result is null until its frame holds ``n`` non-missing values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import (
    forward_filled, full_frame, mean_from_totals, running, running_totals, safe_div,
    series_window,
)

BOLLINGER_WIDTH = 1.96
# Trailing means over more rows than this use running totals instead of a sliding frame.
LONG_WINDOW = 10


def padded(df: DataFrame, col: str, out: str, by: str = "ticker", order: str = "date") -> DataFrame:
    """``col`` padded forward: the last non-null value at or before each row."""
    return df.withColumn(out, forward_filled(col, series_window(by, order)))


def pct_change(df: DataFrame, col: str, out: str, by: str = "ticker", order: str = "date") -> DataFrame:
    """p(t) / p(t-1) - 1 on the forward-padded series p.

    Null on the first row, before the first value, and when p(t-1) = 0 (an infinite or
    undefined change).
    """
    w = series_window(by, order)
    p = forward_filled(col, w)
    tmp = f"__pad_{out}"
    df = df.withColumn(tmp, p)
    prev = F.lag(tmp, 1).over(w)
    return df.withColumn(out, safe_div(F.col(tmp), prev) - F.lit(1.0)).drop(tmp)


def direction_label(df: DataFrame, col: str, out: str = "price_rise", horizon: int = 0,
                    by: str = "ticker", order: str = "date") -> DataFrame:
    """1 when the padded series rose into the labelled bar, else 0; never null.

    ``horizon=0`` labels each bar by its own move (p(t) > p(t-1)). ``horizon=1`` labels a
    bar by the next bar's move (p(t+1) > p(t)), the target for real forecasting; each
    series' last bar then has no label and is dropped.
    """
    w = series_window(by, order)
    tmp = f"__pad_{out}"
    df = df.withColumn(tmp, forward_filled(col, w))
    if horizon == 0:
        rose = F.col(tmp) > F.lag(tmp, 1).over(w)
        return df.withColumn(out, F.coalesce(rose, F.lit(False)).cast("int")).drop(tmp)
    if horizon == 1:
        nxt = F.lead(tmp, 1).over(w)
        has_next = F.lead(F.lit(1), 1).over(w).isNotNull()
        df = df.withColumn("__has_next", has_next).withColumn(
            out, F.coalesce(nxt > F.col(tmp), F.lit(False)).cast("int"))
        return df.where("__has_next").drop(tmp, "__has_next")
    raise ValueError("horizon must be 0 or 1")


def sma(df: DataFrame, col: str, windows=(5, 20, 100), prefix: str = "sma_",
        by: str = "ticker", order: str = "date") -> DataFrame:
    """Trailing simple moving averages over ``n`` rows for each ``n`` in ``windows``."""
    w = series_window(by, order)
    short = [n for n in windows if n <= LONG_WINDOW]
    long_ = [n for n in windows if n > LONG_WINDOW]
    out = df.withColumns({f"{prefix}{n}": full_frame(F.avg, col, w, n) for n in short})
    if long_:
        total, count = running_totals(col, w)
        out = out.withColumns({"__cs": total, "__cn": count})
        out = out.withColumns({f"{prefix}{n}": mean_from_totals("__cs", "__cn", w, n)
                               for n in long_}).drop("__cs", "__cn")
    return out


def rolling_std(df: DataFrame, col: str, n: int = 21, out: str = "std_21",
                by: str = "ticker", order: str = "date") -> DataFrame:
    """Trailing sample standard deviation (divisor n - 1); a flat frame gives 0."""
    return df.withColumn(out, full_frame(F.stddev_samp, col, series_window(by, order), n))


def bollinger(df: DataFrame, col: str, n: int = 21, width: float = BOLLINGER_WIDTH,
              by: str = "ticker", order: str = "date") -> DataFrame:
    """Outer Bollinger bands: trailing mean plus or minus ``width`` sample deviations."""
    w = series_window(by, order)
    mid = full_frame(F.avg, col, w, n)
    dev = full_frame(F.stddev_samp, col, w, n)
    df = df.withColumns({"__bb_mid": mid, "__bb_dev": dev})
    return df.withColumns({
        "bb_lower_band": F.col("__bb_mid") - F.lit(width) * F.col("__bb_dev"),
        "bb_upper_band": F.col("__bb_mid") + F.lit(width) * F.col("__bb_dev"),
    }).drop("__bb_mid", "__bb_dev")


def rolling_extrema(df: DataFrame, col: str, n: int = 14, low: str = "low_14",
                    high: str = "high_14", by: str = "ticker", order: str = "date") -> DataFrame:
    """Trailing minimum and maximum over ``n`` rows."""
    w = series_window(by, order)
    return df.withColumns({low: full_frame(F.min, col, w, n), high: full_frame(F.max, col, w, n)})


def stochastic(df: DataFrame, col: str, n: int = 14, smooth: int = 3,
               by: str = "ticker", order: str = "date") -> DataFrame:
    """Close-only stochastic oscillator: %K in 0-1 over ``n`` rows, its ``smooth``-row mean
    (the signal) and their difference (the crossover)."""
    w = series_window(by, order)
    df = df.withColumns({"__lo": full_frame(F.min, col, w, n), "__hi": full_frame(F.max, col, w, n)})
    lo, hi = F.col("__lo"), F.col("__hi")
    df = df.withColumn("k_indicator", F.when(hi != lo, safe_div(F.col(col) - lo, hi - lo)))
    df = df.withColumn("k_signal", full_frame(F.avg, "k_indicator", w, smooth))
    return df.withColumn("k_crossover", F.col("k_indicator") - F.col("k_signal")).drop("__lo", "__hi")


def gain_loss(df: DataFrame, col: str, by: str = "ticker", order: str = "date") -> DataFrame:
    """First difference (not padded) split into non-negative gain and loss; null stays null."""
    w = series_window(by, order)
    df = df.withColumn("change", F.col(col) - F.lag(col, 1).over(w))
    ch = F.col("change")
    return df.withColumns({
        "gain": F.when(ch > 0, ch).when(ch.isNotNull(), F.lit(0.0)),
        "loss": F.when(ch < 0, -ch).when(ch.isNotNull(), F.lit(0.0)),
    })


def rsi(df: DataFrame, col: str, n: int = 14, out: str = "rsi", by: str = "ticker",
        order: str = "date") -> DataFrame:
    """Relative strength index in 0-1 from simple ``n``-row means of gains and losses.

    1 when the frame has no losses, 0 when it has no gains, null on a flat frame.
    """
    w = series_window(by, order)
    change = F.col(col) - F.lag(col, 1).over(w)
    df = df.withColumn("__chg", change)
    ch = F.col("__chg")
    df = df.withColumns({
        "__gain": F.when(ch > 0, ch).when(ch.isNotNull(), F.lit(0.0)),
        "__loss": F.when(ch < 0, -ch).when(ch.isNotNull(), F.lit(0.0)),
    })
    g = full_frame(F.avg, "__gain", w, n)
    l_ = full_frame(F.avg, "__loss", w, n)
    df = df.withColumns({"__g": g, "__l": l_})
    return df.withColumn(out, safe_div(F.col("__g"), F.col("__g") + F.col("__l"))).drop(
        "__chg", "__gain", "__loss", "__g", "__l")


# Exponential means ---------------------------------------------------------------------------
#
# The adjusted exponential mean is  sum_i d^i x[t-i] / sum_i d^i  over non-null x, with
# d = 1 - 2/(span+1). Spark has no recursive window, and one running sum of x * d^-t overflows
# after a few thousand rows. Instead each series is cut into blocks of B rows with d^B below
# e^-40. Inside a block the running sums of x * d^-p and of d^-p (p = position in the block)
# stay finite, and the block before contributes its total scaled by d^B. Older blocks weigh
# less than e^-40 relative to the newest value and are dropped. A null row's mean equals the
# mean at the last non-null row (all weights shrink alike), so it is carried forward.

_DECAY_HORIZON = 40.0   # ln of the relative weight below which older blocks are dropped
_MAX_EXPONENT = 600.0   # ln of the largest in-block scale factor d^-p allowed


def decay(span: int) -> float:
    """Per-row weight factor d = 1 - 2 / (span + 1) of an exponential mean."""
    return 1.0 - 2.0 / (span + 1.0)


_decay = decay


def _block_rows(spans) -> int | None:
    """One block length that works for every span, or None when no single one does."""
    need = max(math.ceil(_DECAY_HORIZON / -math.log(_decay(s))) for s in spans)
    fastest = max(-math.log(_decay(s)) for s in spans)
    return need if need * fastest <= _MAX_EXPONENT else None


BLOCK_COL = "__blk"


def ewm_block_rows(spans) -> int | None:
    """Rows per block for the exponential means of ``spans``, or None when the spans are too
    far apart to share one block length."""
    return _block_rows(tuple(spans))


def add_blocks(df: DataFrame, block: int, by: str | list[str] = "ticker", order: str = "date") -> DataFrame:
    """Number each series' rows in blocks of ``block`` rows (``BLOCK_COL``).

    Ordering a series by (block, date) gives the same rows as ordering by date, so a
    pipeline that orders every window that way needs a single sort.
    """
    r = F.row_number().over(series_window(by, order)) - 1
    return df.withColumn(BLOCK_COL, F.floor(r / block))


def ewm(df: DataFrame, col: str, spans=(5, 12, 26), prefix: str = "ewm_", by: str = "ticker",
        order: str = "date") -> DataFrame:
    """Adjusted exponential moving averages for each span, from each series' first row.

    ``order`` is the time column. When the frame already carries ``BLOCK_COL`` (see
    ``add_blocks``) with a block length fitting ``spans``, it is reused.
    """
    spans = tuple(spans)
    block = _block_rows(spans)
    if block is None:
        for s in spans:
            df = ewm(df, col, (s,), prefix, by, order)
        return df
    own = BLOCK_COL not in df.columns
    if own:
        df = add_blocks(df, block, by, order)
    w_blk = Window.partitionBy(by, BLOCK_COL).orderBy(order)
    w_ser = Window.partitionBy(by).orderBy(BLOCK_COL, order)
    df = df.withColumn("__p", F.row_number().over(w_blk) - 1)
    present = F.col(col).isNotNull()
    sums = {}
    for s in spans:
        d = _decay(s)
        grow = F.pow(F.lit(d), -F.col("__p"))
        sums[f"__sx{s}"] = F.sum(F.col(col) * grow).over(running(w_blk))
        sums[f"__sw{s}"] = F.sum(F.when(present, grow).otherwise(F.lit(0.0))).over(running(w_blk))
    df = df.withColumns(sums)
    ends = {}
    last_row = F.col("__p") == block - 1
    prev_frame = w_ser.rowsBetween(Window.unboundedPreceding, -1)
    for s in spans:
        # coalesce: an all-null block must still mark its end, or an older block would be
        # picked up with the wrong weight.
        ends[f"__ex{s}"] = F.last(F.when(last_row, F.coalesce(F.col(f"__sx{s}"), F.lit(0.0))),
                                  ignorenulls=True).over(prev_frame)
        ends[f"__ew{s}"] = F.last(F.when(last_row, F.col(f"__sw{s}")), ignorenulls=True).over(prev_frame)
    df = df.withColumns(ends)
    raw = {}
    for s in spans:
        tail = F.lit(_decay(s) ** block)
        num = F.col(f"__sx{s}") + tail * F.coalesce(F.col(f"__ex{s}"), F.lit(0.0))
        den = F.col(f"__sw{s}") + tail * F.coalesce(F.col(f"__ew{s}"), F.lit(0.0))
        raw[f"__raw{s}"] = F.when(present, num / den)
    df = df.withColumns(raw)
    df = df.withColumns({
        f"{prefix}{s}": F.last(F.col(f"__raw{s}"), ignorenulls=True).over(running(w_ser))
        for s in spans
    })
    helpers = ["__p"] + [f"__{k}{s}" for s in spans for k in ("sx", "sw", "ex", "ew", "raw")]
    if own:
        helpers.append(BLOCK_COL)
    return df.drop(*helpers)


def macd(df: DataFrame, fast: str = "ewm_12", slow: str = "ewm_26", out: str = "macd") -> DataFrame:
    """MACD line: the fast minus the slow exponential mean. No signal line or histogram."""
    return df.withColumn(out, F.col(fast) - F.col(slow))


def latest_snapshot(df: DataFrame, col: str, by: str = "ticker", order: str = "date") -> DataFrame:
    """Each series' most recent row with its 5/20/100-bar means and RSI (no filling)."""
    df = rsi(sma(df, col, by=by, order=order), col, by=by, order=order)
    df = df.withColumn("__last", F.max(order).over(Window.partitionBy(by)))
    return df.where(F.col(order) == F.col("__last")).select(by, order, "sma_5", "sma_20", "sma_100", "rsi")
