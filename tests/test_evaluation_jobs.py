"""Whole evaluation jobs against a plain pandas evaluation, on made-up prices."""

import hashlib
import json
import math
import os
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tickframe import jobs

BARS = 190
CONTEXT = ("MKT_BROAD", "MKT_VOLATILITY", "TBILL_3M")
METRICS = ["auc", "f1", "accuracy", "precision", "recall", "ks_stat", "ks_pvalue"]


def test_dates(ticker: str, dates: list[date]) -> set[date]:
    ordered = sorted(dates, key=lambda d: hashlib.md5(f"123|{ticker}|{d.isoformat()}".encode()).hexdigest())
    return set(ordered[:math.ceil(0.4 * len(dates))])


test_dates.__test__ = False


def made_up_prices() -> tuple[pd.DataFrame, pd.DataFrame]:
    rng = np.random.default_rng(4)
    days = [date(2015, 1, 1) + timedelta(days=i) for i in range(BARS)]
    bars = []
    for ticker in ("AAA", "BBB", "UPS"):
        moves = rng.normal(0, 0.02, BARS)
        if ticker == "UPS":             # falls on test days only, so its training rows hold one class
            falls = test_dates(ticker, days[99:])
            moves = np.array([-0.01 if d in falls and i % 2 else 0.01 + 0.001 * (i % 7) for i, d in enumerate(days)])
        close = 50 * np.exp(np.cumsum(moves))
        for d, c in zip(days, close):
            bars.append((ticker, d, c * rng.uniform(0.98, 1.02), c * 1.03, c * 0.97, float(c), float(rng.integers(1000, 9000))))
    context = [(code, d, float(rng.uniform(1, 9)), "percent" if code == "TBILL_3M" else "index_points") for code in CONTEXT for d in days]
    return (pd.DataFrame(bars, columns=["ticker", "date", "open", "high", "low", "close", "volume"]),
            pd.DataFrame(context, columns=["series_code", "obs_date", "value", "unit"]))


def plain_features(bars: pd.DataFrame, context: pd.DataFrame) -> pd.DataFrame:
    """The 22 features and the label of one ticker's bars in date order."""
    scaled = lambda x: (x - x.min()) / (x.max() - x.min())
    f = pd.DataFrame({c: scaled(bars[c]) for c in ("open", "high", "low", "close", "volume")})
    x = f["close"]
    f["change"] = (x / x.shift() - 1).replace([np.inf, -np.inf], np.nan)
    for n in (5, 20, 100):
        f[f"sma_{n}"] = x.rolling(n).mean()
    for n in (5, 12, 26):
        f[f"ewm_{n}"] = x.ewm(span=n).mean()
    f["macd"] = f["ewm_12"] - f["ewm_26"]
    f["lower"], f["upper"] = (x.rolling(21).mean() + side * 1.96 * x.rolling(21).std() for side in (-1, 1))
    low, high = x.rolling(14).min(), x.rolling(14).max()
    f["k"] = (x - low) / (high - low)
    f["k_signal"] = f["k"].rolling(3).mean()
    f["crossover"] = f["k"] - f["k_signal"]
    gain, loss = x.diff().clip(lower=0).rolling(14).mean(), (-x.diff()).clip(lower=0).rolling(14).mean()
    f["rsi"] = gain / (gain + loss)
    for code in CONTEXT:
        series = context[context.series_code == code].set_index("obs_date")["value"]
        f[code] = bars["date"].map(scaled(series)).to_numpy()
    f["label"], f["date"] = (x > x.shift()).astype(int), bars["date"]
    return f.ffill().dropna()


def plain_metrics(y: np.ndarray, predicted: np.ndarray) -> dict:
    (tn, fp), (fn, tp) = [[int(((y == a) & (predicted == b)).sum()) for b in (0, 1)] for a in (0, 1)]
    n, h = len(y), abs(fp - fn)
    # Paths of n steps up and n down that never reach a distance of h: the exact distribution of the KS distance.
    ways = {0: 1}
    for _ in range(2 * n):
        ways = {d: ways.get(d - 1, 0) + ways.get(d + 1, 0) for d in range(-h + 1, h)}
    ratio = lambda a, b: a / b if b else 0.0
    return {"confusion_matrix": [[tn, fp], [fn, tp]], "auc": (tp / (tp + fn) + tn / (tn + fp)) / 2 if tp + fn and tn + fp else None,
            "f1": ratio(2 * tp, 2 * tp + fp + fn), "accuracy": 100 * (tp + tn) / n, "precision": 100 * ratio(tp, tp + fp),
            "recall": 100 * ratio(tp, tp + fn), "ks_stat": h / n, "ks_pvalue": 1 - ways.get(0, 0) / math.comb(2 * n, n) if h else 1.0}


def plain_report(bars: pd.DataFrame, context: pd.DataFrame) -> dict[tuple, dict]:
    """{(model, ticker): metrics and best_hyperparameter}."""
    report = {}
    for ticker, own in bars.groupby("ticker"):
        f = plain_features(own.sort_values("date").reset_index(drop=True), context)
        test = f["date"].isin(test_dates(ticker, list(f["date"]))).to_numpy()
        x, y = f.drop(columns=["label", "date"]).to_numpy(), f["label"].to_numpy()
        if 0 < y[~test].mean() < 1:
            a, theta = np.column_stack([np.ones((~test).sum()), x[~test]]), np.zeros(23)
            penalty = np.diag([0.0] + [1.0] * 22)
            for _ in range(100):
                p = 1 / (1 + np.exp(-a @ theta))
                theta -= np.linalg.solve(penalty + (a.T * (p * (1 - p))) @ a, penalty @ theta + a.T @ (p - y[~test]))
            report["Logistic_reg", ticker] = plain_metrics(y[test], (theta[0] + x[test] @ theta[1:] > 0).astype(int)) | {"best_hyperparameter": None}
        order = np.argsort(np.sqrt(((x[test][:, None] - x[~test][None]) ** 2).sum(axis=2)), axis=1, kind="stable")
        best, f1, auc = None, 0.0, 0.0
        for k in range(1, 30):
            found = plain_metrics(y[test], (2 * y[~test][order[:, :k]].sum(axis=1) > k).astype(int))
            if found["auc"] is not None and found["f1"] > f1 and found["auc"] > auc:
                best, f1, auc = found | {"best_hyperparameter": k}, found["f1"], found["auc"]
        if best:
            report["KNN", ticker] = best
    return report


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> tuple[str, pd.DataFrame, pd.DataFrame]:
    """A folder of tables made from the made-up prices, as adjusted bars and as price files."""
    folder = str(tmp_path_factory.mktemp("market"))
    bars, context = made_up_prices()
    stored = bars.assign(bar_id=range(len(bars)), source="eod", ex_dividend=0.0, split_ratio=1.0, loaded_at=datetime(2020, 1, 1))
    for name in ("open", "high", "low", "close", "volume"):
        stored[f"adj_{name}"] = stored[name]
    files = [(f"{ticker}.csv", i + 1, line) for ticker, own in bars.groupby("ticker")
             for i, line in enumerate(["date,open,high,low,close,volume", *own.drop(columns="ticker").astype({"date": str}).to_csv(index=False, header=False).split()])]
    listings = pd.DataFrame({"symbol": ["AAA", "BBB", "UPS", "ZZZ"], "exchange": "NYSE", "company_name": "made up", "last_sale": 1.0,
                             "market_cap": "n/a", "ipo_year": 2000, "sector": "x", "industry": "y"})
    for name, table in {"bars": stored, "context_series": context, "watchlist": pd.DataFrame({"ticker": ["AAA", "UPS", "AAA", "NONE"]}), "listings": listings,
                        "price_file_lines": pd.DataFrame(files, columns=["file_name", "line_no", "line"])}.items():
        for column in ("loaded_at",):
            if column in table:
                table[column] = table[column].astype("datetime64[us]")
        table.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    return folder, bars, context


def assert_same(rows: list, expected: dict[tuple, dict]) -> None:
    assert {(r.model, r.ticker) for r in rows} == set(expected)
    for r in rows:
        own = expected[r.model, r.ticker]
        assert r.best_hyperparameter == own["best_hyperparameter"]
        assert [list(x) for x in r.confusion_matrix] == own["confusion_matrix"]
        assert [r[m] for m in METRICS] == pytest.approx([own[m] for m in METRICS])


def test_watchlist_report_equals_a_plain_evaluation(spark, market):
    folder, bars, context = market
    expected = plain_report(bars[bars.ticker != "BBB"], context)
    assert set(expected) == {("Logistic_reg", "AAA"), ("KNN", "AAA"), ("KNN", "UPS")}       # one training class: no logistic row
    assert_same(jobs.evaluate_watchlist(spark, folder).collect(), expected)
    written = jobs.write_performance_report(spark, folder).collect()
    as_lists = [(r.model, r.ticker, json.loads(r.confusion_matrix) if isinstance(r.confusion_matrix, str) else [list(x) for x in r.confusion_matrix]) for r in written]
    assert sorted(as_lists) == sorted((*key, own["confusion_matrix"]) for key, own in expected.items())


def test_universe_screen_equals_a_plain_evaluation_and_ranks_it(spark, market):
    folder, bars, context = market
    expected = plain_report(bars, context)
    rows = jobs.screen_universe(spark, folder).collect()
    assert_same(rows, expected)
    best_first = lambda keys: sorted(keys, key=lambda key: (-expected[key]["f1"], -expected[key]["auc"], *key))
    overall = best_first(expected)
    for r in rows:
        assert r.model_rank_overall == overall.index((r.model, r.ticker)) + 1
        assert r.model_rank == best_first(key for key in expected if key[0] == r.model).index((r.model, r.ticker)) + 1


def test_periods_use_their_own_data_only(spark, market):
    folder, bars, context = market
    start, end = date(2015, 1, 11), date(2015, 7, 1)
    own = bars[bars.date.between(start, end) & (bars.ticker != "BBB")]
    rows = jobs.evaluate_watchlist_by_period(spark, folder, ((str(start), str(end)), ("2001-01-01", "2001-12-31"))).collect()
    assert {(r.start_date, r.end_date) for r in rows} == {(start, end)}
    assert_same(rows, plain_report(own, context[context.obs_date.between(start, end)]))
