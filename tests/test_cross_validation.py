"""Purged folds and their models against plain loops, on made-up features."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators.logistic import newton_fit
from tickframe.plans import cross_validation as cv
from tickframe.plans.features import feature_names


def test_models_learn_only_from_rows_far_from_the_test_rows(spark):
    rng = np.random.default_rng(1)
    days = [date(2010, 1, 1) + timedelta(days=i) for i in range(700)]
    rows = []
    for ticker, have in {"A": range(700), "B": range(0, 700, 2), "C": range(500, 700)}.items():
        for place, i in enumerate(have):
            x = rng.normal(size=3)
            rows.append((ticker, days[i], place, place % 11 > 0, x.tolist(), int(x[0] + rng.normal() > 0)))
    table = spark.createDataFrame(rows, "ticker string, date date, place int, complete boolean, x array<double>, price_rise_next int")
    panel = table.select("ticker", "date")
    features = table.where("complete").select("ticker", "date", "price_rise_next", *[
        (F.col("x")[i] if i < 3 else F.lit(0.0)).alias(name) for i, name in enumerate(feature_names())])
    found = {(r.c, r.fold): r for r in cv.purged_cross_validation(features, panel).collect()}

    kept = [r for r in rows if r[3]]
    dates = sorted({r[1] for r in kept})
    fold_of = {d: -(-5 * (i + 1) // len(dates)) for i, d in enumerate(dates)}
    x, y, losses = np.array([r[4] for r in kept]), np.array([r[5] for r in kept], dtype=float), {}
    for fold in range(1, 6):
        test = np.array([fold_of[r[1]] == fold for r in kept])
        places = {t: [r[2] for r, own in zip(kept, test) if own and r[0] == t] for t in "ABC"}
        train = np.array([fold_of[r[1]] != fold and all(abs(r[2] - p) >= 101 for p in places[r[0]]) for r in kept])
        for c in cv.STRENGTHS:
            r = found[c, fold]
            theta = newton_fit(x[train], y[train], c)
            z = theta[0] + x[test] @ theta[1:]
            losses[c, fold] = np.logaddexp(0, np.where(y[test] > 0, -z, z)).mean()
            assert (r.n_train, r.n_test) == (train.sum(), test.sum())
            assert r.log_loss == pytest.approx(losses[c, fold], abs=1e-7)
    best = min(cv.STRENGTHS, key=lambda c: sum(losses[c, fold] for fold in range(1, 6)))
    assert {c for (c, _), r in found.items() if r.chosen} == {best} and len(found) == 20
    assert cv.purged_cross_validation(features.limit(0), panel).count() == 0
