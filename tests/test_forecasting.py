"""Next-bar forecasts, the monthly backtest, the pooled model and adjusted prices, on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from tickframe.operators.adjustment import rebuild_adjusted_prices
from tickframe.operators.logistic import fit_pooled, newton_fit
from tickframe.plans.features import feature_names

NAMES = feature_names()
START = dt.date(2020, 1, 15)


@pytest.fixture(scope="module")
def table(spark):
    """(rows by ticker, feature table): random features; each ticker's last bar has no label yet."""
    rng = np.random.default_rng(4)
    rows = {}
    for ticker, n in (("AA", 90), ("BB", 70)):
        x = rng.random((n, len(NAMES)))
        y = (x[:, 0] + 0.4 * rng.standard_normal(n) > 0.5).astype(int)
        rows[ticker] = (x, y)
    flat = [(t, START + dt.timedelta(days=i), *map(float, x[i]), int(y[i]) if i < len(x) - 1 else None)
            for t, (x, y) in rows.items() for i in range(len(x))]
    flat += [("ONE", START + dt.timedelta(days=i), *[float(i)] * len(NAMES), 1 if i < 4 else None) for i in range(5)]
    schema = f"ticker string, date date, {', '.join(f'{c} double' for c in NAMES)}, price_rise_next int"
    return rows, spark.createDataFrame(flat, schema).repartition(3).cache()


def chance(theta, x):
    return 1 / (1 + np.exp(-(theta[0] + x @ theta[1:])))


def test_pooled_fit_equals_a_fit_in_one_place(spark):
    rng = np.random.default_rng(9)
    x = rng.random((400, 3)) * [1, 10, 0.1]
    y = (x[:, 0] + 0.5 * rng.standard_normal(400) > 0.5).astype(int)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "features array<double>, label int").repartition(5)
    assert np.allclose(fit_pooled(rows, 3), newton_fit(x, y.astype(float)), atol=1e-6)
    assert fit_pooled(rows.where("label = 1"), 3) is None


def test_adjusted_prices_undo_splits_and_dividends(spark):
    rows = [("A", START, 100.0, 2.0, None, 100.0), ("A", START + dt.timedelta(days=1), 50.0, 2.0, 0.0, 50.0),
            ("A", START + dt.timedelta(days=2), 40.0, None, 10.0, 0.0)]
    panel = spark.createDataFrame(rows, "ticker string, date date, close double, split_ratio double, ex_dividend double, adj_close double")
    panel = panel.selectExpr("*", "close as open", "close as high", "close as low", "8D as volume")
    got = [(r.adj_close, r.adj_volume, r.vendor_ratio) for r in rebuild_adjusted_prices(panel).orderBy("date").collect()]
    assert got == [(40.0, 20.0, 0.4), (40.0, 10.0, 0.8), (40.0, 8.0, None)]
