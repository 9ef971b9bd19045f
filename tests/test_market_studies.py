"""As-of context, intraday indicators, regimes, lead-lag pairs, score ranking and top picks against plain versions."""

import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators import evaluation, intraday, lead_lag, market, regimes
from tickframe.operators.logistic import newton_fit
from tickframe.plans.features import feature_names
from tickframe.plans.models import feature_ablation

START = date(2020, 1, 1)


def day(i: int) -> date:
    return START + timedelta(days=i)


def made_up_panel(spark, tickers: int, days: int, seed: int = 1):
    """Random prices with gaps, nulls, infinite and negative values; the last two tickers are equal."""
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(tickers):
        price = 20 * np.exp(np.cumsum(np.random.default_rng(min(t, tickers - 2)).normal(0, 0.02, days)))
        odd = {5: None, 9: float("nan"), 12: float("inf"), 20: -1.0}
        rows += [(f"T{t}", day(i), odd.get(i, float(p)) if t % 2 else float(p)) for i, p in enumerate(price) if t == tickers - 1 or t == tickers - 2 or rng.random() > 0.05]
    rows += [("FLAT", day(i), 7.0) for i in range(days)] + [("NEW", day(3), 1.0)]
    return spark.createDataFrame(rows, "ticker string, date date, adj_close double"), rows


def test_asof_context_takes_the_latest_known_value(spark):
    rng = np.random.default_rng(2)
    seen = [(code, day(i), None if rng.random() < 0.3 else float(rng.uniform(1, 9)), "") for code in ("MKT_BROAD", "MKT_VOLATILITY", "TBILL_3M")
            for i in range(3, 40) if rng.random() < 0.4]
    context = spark.createDataFrame(seen, "series_code string, obs_date date, value double, unit string")
    panel = spark.createDataFrame([(t, day(i)) for t in "ab" for i in range(0, 60, 1 + (t == "b"))], "ticker string, date date")
    found = market.asof_context(panel, context).collect()
    assert len(found) == panel.count()
    for code, value, age in (("MKT_BROAD", "mkt_broad", "broad_age"), ("MKT_VOLATILITY", "mkt_volatility", "volatility_age"), ("TBILL_3M", "tbill_3m", "rate_age")):
        known = {d: x for c, d, x, _ in seen if c == code and x is not None}
        low, high = min(known.values()), max(known.values())
        for r in found:
            last = max((d for d in known if d <= r.date), default=None)
            assert r[age] == (None if last is None else (r.date - last).days)
            assert r[value] == (None if last is None else pytest.approx((known[last] - low) / (high - low)))
    assert market.asof_context(panel, context.limit(0)).where("mkt_broad is null and rate_age is null").count() == panel.count()


@pytest.mark.parametrize("segment_rows", [20_000, 700])
def test_intraday_indicators_are_the_same_however_a_series_is_cut(spark, segment_rows):
    rng = np.random.default_rng(3)
    rows, now = [], datetime(2020, 1, 1, 0, 0, 1)
    for i in range(3000):
        now += timedelta(seconds=int(rng.integers(0, 400)))
        price = None if rng.random() < 0.01 or 1400 <= i < 2300 else float("nan") if i % 500 == 7 else float(rng.uniform(10, 20))
        rows.append((i, "BUSY" if i % 30 else "QUIET", now.date(), now, price))
    late = [(10_000 + i, "BUSY", date(2020, 1, 1), datetime(2020, 1, 5), 1e6) for i in range(9)]
    bars = spark.createDataFrame(rows + rows[::7] + late, "bar_id long, ticker string, date date, loaded_at timestamp, adj_close double")
    found = intraday.intraday_indicators(bars, segment_rows).toPandas().sort_values("bar_id").set_index("bar_id")
    assert len(found) == len(rows)
    for ticker in ("BUSY", "QUIET"):
        own = [r for r in rows if r[1] == ticker]
        x = pd.Series([r[4] for r in own], index=[r[0] for r in own], dtype=float)
        change = x.diff()
        gain, loss = change.clip(lower=0).rolling(14).mean(), (-change).clip(lower=0).rolling(14).mean()
        expected = {"adj_close": x, "sma_5": x.rolling(5).mean(), "sma_20": x.rolling(20).mean(), "sma_100": x.rolling(100).mean(),
                    "macd": x.ewm(span=12).mean() - x.ewm(span=26).mean(), "bb_lower_band": x.rolling(21).mean() - 1.96 * x.rolling(21).std(),
                    "bb_upper_band": x.rolling(21).mean() + 1.96 * x.rolling(21).std(), "rsi": gain / (gain + loss)}
        for name, values in expected.items():
            np.testing.assert_allclose(found.loc[x.index, name].astype(float), values, rtol=0, atol=1e-9, err_msg=name)


def test_regimes_equal_an_enumeration_of_all_state_sequences():
    rng = np.random.default_rng(5)
    move = np.array([[0.9, 0.1], [0.3, 0.7]])
    log_density = rng.normal(0, 2, (2, 9))
    paths = list(itertools.product((0, 1), repeat=9))
    logs = np.array([math.log(0.5) + sum(log_density[s, t] for t, s in enumerate(p)) + sum(math.log(move[a, b]) for a, b in zip(p, p[1:])) for p in paths])
    chance = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
    state, moves = regimes.state_probabilities(move, np.exp(log_density))
    np.testing.assert_allclose(state[1], [sum(c for c, p in zip(chance, paths) if p[t]) for t in range(9)], atol=1e-12)
    for a, b in itertools.product((0, 1), repeat=2):
        assert moves[a, b] == pytest.approx(sum(c * sum(step == (a, b) for step in zip(p, p[1:])) for c, p in zip(chance, paths)))
    assert tuple(regimes.likeliest_states(move, log_density)) == paths[int(logs.argmax())]


def test_regimes_find_the_turbulent_days(spark):
    rng = np.random.default_rng(6)
    wild = np.array([400 <= i < 600 for i in range(1000)])
    price = np.exp(np.cumsum(rng.normal(0, np.where(wild, 0.05, 0.005))))
    rows = [("A", day(i), float(p) if i % 90 else None) for i, p in enumerate(price)] + [("FLAT", day(i), 3.0) for i in range(50)] + [("ONE", day(0), 3.0)]
    found = regimes.price_regimes(spark.createDataFrame(rows, "ticker string, date date, adj_close double")).toPandas().sort_values("date")
    assert set(found.ticker) == {"A"} and len(found) == 998           # the first day has no price, the second no return
    assert (found.turbulent.to_numpy() == wild[2:]).mean() > 0.98
    assert ((found.turbulent_probability > 0.5) == (found.turbulent == 1)).mean() > 0.99


def test_lead_lag_equals_pairwise_correlations(spark):
    panel, rows = made_up_panel(spark, 14, 160)
    found = lead_lag.lead_lag(panel, leaders=4, block_tickers=5).toPandas().sort_values(["ticker", "rank"])
    price = pd.DataFrame(rows, columns=["ticker", "date", "price"])
    price["price"] = price.price.where(np.isfinite(price.price.astype(float)) & (price.price > 0)).astype(float)
    changes, nexts = {}, {}
    for ticker, own in price.sort_values("date").groupby("ticker"):
        change = own.set_index("date").price.pct_change(fill_method=None)
        changes[ticker], nexts[ticker] = change, change.shift(-1)
    for ticker, own in changes.items():
        pairs = []
        for leader in changes:
            both = pd.concat([nexts[ticker], changes[leader]], axis=1, join="inner").dropna()
            if leader != ticker and len(both) >= 100 and both.iloc[:, 0].std() > 0 and both.iloc[:, 1].std() > 0:
                pairs.append((-round(abs(both.corr().iloc[0, 1]), 10), leader, len(both), both.corr().iloc[0, 1]))
        got = found[found.ticker == ticker]
        assert list(got.leader) == [x[1] for x in sorted(pairs)[:4]] and list(got.n_days) == [x[2] for x in sorted(pairs)[:4]]
        np.testing.assert_allclose(got.correlation, [x[3] for x in sorted(pairs)[:4]], atol=1e-10)
    assert lead_lag.lead_lag(panel.limit(0)).count() == 0


def test_lead_lag_deals_tickers_into_few_groups():
    # A ticker's changes are sent twice for each group, so more tickers must not mean more groups.
    assert [lead_lag.ticker_groups(n) for n in (0, 100, 300, 5_000, 40_000)] == [1, 1, 3, 12, 12]
    assert lead_lag.ticker_groups(400_000) == 98


def test_auc_equals_a_count_of_pairs(spark):
    rng = np.random.default_rng(8)
    rows = [(f"T{i % 4}", float(rng.integers(0, 12)) / 4 - 1, int(i % 4 < 3 and rng.random() < 0.4)) for i in range(400)]
    scored = spark.createDataFrame(rows, "ticker string, score double, price_rise int").withColumn("predicted", (F.col("score") > 0).cast("int"))
    found = {(r.scope, r.ticker): r for r in evaluation.probability_auc(scored.repartition(5)).collect()}
    assert set(found) == {("ticker", f"T{i}") for i in range(4)} | {("all", None)}
    for (_, ticker), r in found.items():
        own = [x for x in rows if ticker in (None, x[0])]
        rises, others = [s for _, s, y in own if y], [s for _, s, y in own if not y]
        assert (r.n_rises, r.n_others) == (len(rises), len(others))
        share = lambda wins: pytest.approx(sum(wins) / len(wins)) if wins else None
        assert r.auc == share([(a > b) + (a == b) / 2 for a in rises for b in others])
        assert r.hard_auc == share([((a > 0) > (b > 0)) + ((a > 0) == (b > 0)) / 2 for a in rises for b in others])
    assert evaluation.probability_auc(scored.limit(0)).where("scope = 'ticker'").count() == 0


def test_ablation_refits_without_each_feature(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(80, 3))
    y = (x[:, 1] + 0.3 * rng.normal(size=80) > 0).astype(int)
    rows = [("A", x[i].tolist(), int(y[i]), i % 3 == 0) for i in range(80)] + [("B", [0.0] * 3, 1, i % 3 == 0) for i in range(9)]
    found = feature_ablation(spark.createDataFrame(rows, "ticker string, features array<double>, label int, is_test boolean"), ["a", "b", "c"]).collect()
    test = np.arange(80) % 3 == 0
    assert [(r.ticker, r.feature, r.n_test) for r in found] == [("A", name, 27) for name in "abc"]
    for i, r in enumerate(found):
        for kept, loss, accuracy in (([0, 1, 2], r.log_loss, r.accuracy), ([j for j in range(3) if j != i], r.log_loss_without, r.accuracy_without)):
            theta = newton_fit(x[~test][:, kept], y[~test].astype(float))
            p = 1 / (1 + np.exp(-theta[0] - x[test][:, kept] @ theta[1:]))
            assert loss == pytest.approx(-np.log(np.where(y[test] == 1, p, 1 - p)).mean())
            assert accuracy == pytest.approx(100 * ((p > 0.5) == y[test]).mean())
    assert found[1].log_loss_without > found[1].log_loss + 0.2
