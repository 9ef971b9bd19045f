"""Indicators on hand-sized series, against values worked out by hand or with pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators import indicators as ind
from tickframe.operators.scaling import minmax_by_group, minmax_expanding


def series(spark, values, ticker="T"):
    rows = [(ticker, pd.Timestamp("2020-01-01").date() + pd.Timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, date date, x double")


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx(a, b, tol=1e-6):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=tol)), (a, b)


def test_sma_needs_a_full_frame(spark):
    df = ind.sma(series(spark, [1, 2, None, 4, 5, 6]), "x", windows=(2,))
    approx(column(df, "sma_2"), [None, 1.5, None, None, 4.5, 5.5])


def test_ewm_skips_missing_values_but_ages_weights(spark):
    df = ind.ewm(series(spark, [None, 1, None, 3]), "x", spans=(5,))
    approx(column(df, "ewm_5"), [None, 1.0, 1.0, 2.384615])


def test_ewm_matches_pandas_on_a_long_series(spark):
    rng = np.random.default_rng(3)
    values = rng.random(5000)
    values[rng.random(5000) < 0.05] = np.nan
    vals = [None if np.isnan(v) else float(v) for v in values]
    df = ind.ewm(series(spark, vals), "x")
    expected = pd.Series(values)
    for span in (5, 12, 26):
        want = expected.ewm(span=span, adjust=True, ignore_na=False).mean().to_numpy()
        got = np.array(column(df, f"ewm_{span}"), dtype=float)
        assert np.all(np.isfinite(got))
        assert np.max(np.abs(got - want)) < 1e-9


def test_change_and_label_pad_gaps(spark):
    df = ind.pct_change(series(spark, [1, None, 2, 0, 0, 1]), "x", "chg")
    df = ind.direction_label(df, "x", "rise")
    approx(column(df, "chg"), [None, 0.0, 1.0, -1.0, None, None])
    assert column(df, "rise") == [0, 0, 1, 0, 0, 1]


def test_next_day_label_drops_the_last_bar(spark):
    df = ind.direction_label(series(spark, [1, 2, 2, 1, 3]), "x", "nxt", horizon=1)
    assert column(df, "nxt") == [1, 0, 0, 1]


@pytest.mark.parametrize("values,last", [(list(range(1, 16)), 1.0), (list(range(15, 0, -1)), 0.0),
                                          ([5.0] * 15, None)])
def test_rsi_extremes(spark, values, last):
    df = ind.rsi(series(spark, [float(v) for v in values]), "x")
    got = column(df, "rsi")
    assert got[:14] == [None] * 14
    assert got[14] == last


def test_hand_sized_series(spark):
    closes = [10, 12, 11, 8, 9, 9, 13]
    df = minmax_by_group(series(spark, [float(c) for c in closes]), ["x"])
    approx(column(df, "x"), [0.4, 0.8, 0.6, 0.0, 0.2, 0.2, 1.0])
    df = ind.sma(df, "x", windows=(3,))
    df = ind.rolling_std(df, "x", 3, "std_3")
    df = ind.ewm(df, "x", spans=(5,))
    approx(column(df, "sma_3"), [None, None, 0.6, 0.466667, 0.266667, 0.133333, 0.466667])
    approx(column(df, "std_3"), [None, None, 0.2, 0.416333, 0.305505, 0.115470, 0.461880])
    approx(column(df, "ewm_5"), [0.4, 0.64, 0.621053, 0.363077, 0.300474, 0.263759, 0.524429])


def test_constant_series_scales_to_null(spark):
    df = minmax_by_group(series(spark, [3.0] * 5), ["x"])
    assert column(df, "x") == [None] * 5


def test_expanding_scaling_never_looks_ahead(spark):
    base = [5.0, 7.0, 6.0, 9.0, 1.0]
    short = column(minmax_expanding(series(spark, base), ["x"]), "x")
    longer = column(minmax_expanding(series(spark, base + [100.0, -5.0]), ["x"]), "x")
    assert short == longer[:5]
    approx(short, [None, 1.0, 0.5, 1.0, 0.0])


def test_stochastic_and_gain_loss(spark):
    vals = [float(v) for v in [1, 3, 2, 5, 4, 6, 2, 8, 7, 9, 3, 4, 10, 2, 6, 5]]
    df = ind.gain_loss(ind.stochastic(series(spark, vals), "x"), "x")
    pdf = pd.Series(vals)
    lo, hi = pdf.rolling(14).min(), pdf.rolling(14).max()
    k = (pdf - lo) / (hi - lo)
    approx(column(df, "k_indicator"), [None if math.isnan(v) else v for v in k])
    sig = k.rolling(3).mean()
    approx(column(df, "k_signal"), [None if math.isnan(v) else v for v in sig])
    assert column(df, "gain")[:3] == [None, 2.0, 0.0]
    assert column(df, "loss")[:3] == [None, 0.0, 1.0]


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, [1.0, 2.0, 3.0, 2.0, 5.0], "A")
    b = series(spark, [10.0, 0.0, 30.0, 20.0, 50.0], "B")
    both = ind.ewm(minmax_by_group(a.unionByName(b), ["x"]), "x", spans=(5,))
    alone = ind.ewm(minmax_by_group(a, ["x"]), "x", spans=(5,))
    assert column(both.where(F.col("ticker") == "A"), "ewm_5") == column(alone, "ewm_5")
