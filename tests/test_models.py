"""Nearest neighbours against brute force, the vote and k rules, and the logistic fit."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators import knn
from tickframe.operators.logistic import fit_logistic, newton_fit, predict_logistic


def make_split(spark, n_per_ticker=(60, 45), d=22, seed=1, dup=True):
    rng = np.random.default_rng(seed)
    rows = []
    for t, n in zip(["AA", "BB"], n_per_ticker):
        base = rng.random((n, d))
        if dup:
            base[5] = base[3]          # identical vectors: distance ties broken by date
            base[7] = base[3]
        for i in range(n):
            rows.append((t, dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(v) for v in base[i]],
                         int(rng.random() < 0.5), bool(i % 3 == 0)))
    return spark.createDataFrame(rows, "ticker string, date date, features array<double>, label int, is_test boolean")


def brute_force(pdf, k):
    out = []
    for t, g in pdf.groupby("ticker"):
        test, train = g[g.is_test], g[~g.is_test].sort_values("date")
        xn = np.stack(train.features.to_numpy())
        for _, r in test.iterrows():
            sq = np.zeros(len(train))
            for j in range(xn.shape[1]):
                sq += (r.features[j] - xn[:, j]) ** 2
            dist = np.sqrt(sq)
            order = sorted(range(len(train)), key=lambda i: (dist[i], train.date.iloc[i]))[:k]
            for rank, i in enumerate(order, 1):
                out.append((t, r.date, rank, train.date.iloc[i], dist[i], int(train.label.iloc[i])))
    return sorted(out)


@pytest.mark.parametrize("blocks", [(512, 2048), (4, 7)])
def test_neighbors_match_brute_force(spark, blocks):
    split = make_split(spark)
    got = knn.nearest_neighbors(split, 29, *blocks).orderBy("ticker", "date", "rank").collect()
    want = brute_force(split.toPandas(), 29)
    assert len(got) == len(want)
    for g, w in zip(sorted(tuple(r) for r in got), want):
        assert g[:4] == w[:4] and abs(g[4] - w[4]) < 1e-12 and g[5] == w[5]


def test_small_ticker_returns_all_training_rows(spark):
    split = make_split(spark, (12, 9))
    got = knn.nearest_neighbors(split, 29).groupBy("ticker", "date").count()
    counts = {r.ticker: r["count"] for r in got.collect()}
    assert counts == {"AA": 8, "BB": 6}


def test_tied_vote_is_class_zero(spark):
    candidates = spark.createDataFrame(
        [("T", dt.date(2020, 1, 9), 1, dt.date(2020, 1, 1), 0.1, 1, 1, 1, 2),
         ("T", dt.date(2020, 1, 9), 2, dt.date(2020, 1, 2), 0.2, 0, 1, 1, 2)],
        "ticker string, date date, rank int, neighbor_date date, distance double, neighbor_label int, "
        "votes int, price_rise int, n_train bigint")
    assert knn.predict_knn(candidates, 2).collect()[0].predicted == 0
    assert knn.predict_knn(candidates, 1).collect()[0].predicted == 1
    assert knn.predict_knn(candidates, 3).count() == 0       # fewer than k training rows


def test_votes_match_brute_force(spark):
    split = make_split(spark)
    cand = knn.neighbor_candidates(split, 29, 4, 7).toPandas()
    want = pd.DataFrame(brute_force(split.toPandas(), 29),
                        columns=["ticker", "date", "rank", "nd", "dist", "label"])
    want["votes"] = want.sort_values("rank").groupby(["ticker", "date"])["label"].cumsum()
    merged = cand.merge(want, on=["ticker", "date", "rank"])
    assert len(merged) == len(want) == len(cand)
    assert (merged.votes_x == merged.votes_y).all()


def test_select_k_is_order_dependent(spark):
    sweep = spark.createDataFrame([("T", 1, 0.6, 0.6), ("T", 2, 0.9, 0.6), ("T", 3, 0.7, 0.7),
                                   ("U", 1, 0.5, None), ("V", 1, 0.0, 0.4)],
                                  "ticker string, k int, f1 double, auc double")
    best = {r.ticker: r for r in knn.select_k(sweep).collect()}
    assert best["T"].best_k == 3 and best["T"].f1 == 0.7
    assert best["U"].best_k is None and best["U"].f1 is None
    assert best["V"].best_k is None


def objective(theta, x, y, c=1.0):
    z = theta[0] + x @ theta[1:]
    s = np.where(y > 0, 1.0, -1.0)
    return 0.5 * theta[1:] @ theta[1:] + c * np.logaddexp(0, -s * z).sum()


def test_newton_reaches_the_optimum():
    rng = np.random.default_rng(0)
    x = rng.random((300, 22))
    x[:, 5] = rng.standard_normal(300) * 50      # a wild feature, like the daily change
    y = (x[:, 0] + 0.1 * rng.standard_normal(300) > 0.5).astype(float)
    theta = newton_fit(x, y)
    z = theta[0] + x @ theta[1:]
    p = 1 / (1 + np.exp(-z))
    grad = np.concatenate([[0.0], theta[1:]]) + np.concatenate([[1.0 * (p - y).sum()], x.T @ (p - y)])
    assert np.max(np.abs(grad)) < 1e-6
    for _ in range(20):
        assert objective(theta, x, y) <= objective(theta + rng.normal(0, 1e-3, 23), x, y)


def test_fit_and_predict_per_ticker(spark):
    rng = np.random.default_rng(5)
    rows = []
    for t in ["AA", "BB"]:
        for i in range(80):
            f = rng.random(3).tolist()
            rows.append((t, dt.date(2020, 1, 1) + dt.timedelta(days=i), f, int(f[0] > 0.5)))
    rows.append(("CC", dt.date(2020, 1, 1), [0.1, 0.2, 0.3], 1))   # one class only: no model
    df = spark.createDataFrame(rows, "ticker string, date date, features array<double>, label int")
    models = {r.ticker: r for r in fit_logistic(df).collect()}
    assert set(models) == {"AA", "BB"}
    pdf = df.where(F.col("ticker") == "AA").toPandas()
    theta = newton_fit(np.stack(pdf.features.to_numpy()), pdf.label.to_numpy(dtype=float))
    assert np.allclose([models["AA"].intercept, *models["AA"].coefficients], theta, atol=1e-8)
    fixed = spark.createDataFrame([("AA", -0.5, [1.0, 0.0, 0.0], 80)], "ticker string, intercept double, coefficients array<double>, n_train bigint")
    pred = predict_logistic(df.where(F.col("ticker") == "AA"), fixed, d=3).toPandas()
    want = (pdf.features.map(lambda f: f[0] - 0.5 > 0)).astype(int)
    assert (pred.sort_values("date").predicted.to_numpy() == want.to_numpy()).all()


def test_every_test_row_gets_an_approximate_vote_and_most_agree(spark):
    split = make_split(spark, (300, 200), dup=False)
    votes = knn.approximate_predictions(split, k=5)
    exact = knn.predict_knn(knn.neighbor_candidates(split, 5), 5).select("ticker", "date", F.col("predicted").alias("exact"))
    both = votes.join(exact, ["ticker", "date"]).toPandas()
    assert len(both) == votes.count() == split.where("is_test").count()
    assert (both.predicted == both.exact).groupby(both.ticker).mean().min() >= 0.6
    assert both.n_candidates.max() <= 2 * 32 * 4


def test_a_row_far_from_all_training_rows_gets_an_approximate_vote(spark):
    # 200 test rows beyond the only three training rows, so no frame of 32 neighbours reaches those.
    rows = [("AA", dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(i)] * 22, 1, i > 2) for i in range(203)]
    split = spark.createDataFrame(rows, "ticker string, date date, features array<double>, label int, is_test boolean")
    votes = knn.approximate_predictions(split, k=3).toPandas()
    assert len(votes) == 200 and set(votes.predicted) == {1}


def test_validation_k_ignores_test_labels(spark):
    from tickframe.plans.models import validation_k
    split = make_split(spark, (200, 150), dup=False)
    flipped = split.withColumn("label", F.when(F.col("is_test"), 1 - F.col("label")).otherwise(F.col("label")))
    a = {r.ticker: r.best_hyperparameter for r in validation_k(split).collect()}
    b = {r.ticker: r.best_hyperparameter for r in validation_k(flipped).collect()}
    assert a == b


def test_fit_agrees_with_mllib(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    rng = np.random.default_rng(21)
    n = 500
    rows = []
    for i in range(n):
        f = rng.random(5).tolist()
        rows.append(("AA", dt.date(2000, 1, 1) + dt.timedelta(days=i), f, int(f[0] + f[1] + 0.3 * rng.standard_normal() > 1.0)))
    df = spark.createDataFrame(rows, "ticker string, date date, features array<double>, label int")
    ours = fit_logistic(df).collect()[0]
    ml = LogisticRegression(regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            maxIter=1000, tol=1e-12, featuresCol="v", labelCol="y")
    model = ml.fit(df.select(array_to_vector("features").alias("v"), F.col("label").cast("double").alias("y")))
    assert np.allclose(ours.coefficients, model.coefficients.toArray(), atol=1e-4)
    assert abs(ours.intercept - model.intercept) < 1e-4


def test_partial_selection_matches_a_full_stable_sort():
    from tickframe.operators.knn import _nearest
    rng = np.random.default_rng(0)
    for _ in range(300):
        m, n = int(rng.integers(1, 20)), int(rng.integers(1, 60))
        k = min(int(rng.integers(1, 35)), n)
        dist = rng.integers(0, 5, (m, n)).astype(float)      # many exact ties
        assert (_nearest(dist, k) == np.argsort(dist, axis=1, kind="stable")[:, :k]).all()


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_neighbour_searches_send_each_row_once(spark):
    split = make_split(spark)
    assert exchanges(knn.approximate_predictions(split)) == 1
    assert exchanges(knn.nearest_neighbors(split)) == 1


def test_rows_without_a_label_ask_all_labelled_rows(spark):
    rows = [("AA", dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(i)] * 3, i % 2 if i < 9 else None, i > 5) for i in range(10)]
    split = spark.createDataFrame(rows, "ticker string, date date, features array<double>, label int, is_test boolean")
    found = {r.date.day: r for r in knn.neighbor_lists(split, 4).collect()}
    assert set(found) == {7, 8, 9, 10} and found[10].price_rise is None
    assert [d.day for d in found[10].neighbor_dates] == [9, 8, 7, 6] and found[10].n_train == 9
    assert [d.day for d in found[9].neighbor_dates] == [6, 5, 4, 3] and found[9].n_train == 6
    assert found[10].votes == [0, 1, 1, 2]
    assert {r.date.day for r in knn.sweep_predictions(knn.neighbor_lists(split, 4), 4).collect()} == {7, 8, 9}
