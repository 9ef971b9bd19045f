"""One L2-regularised logistic regression per ticker, and scoring with it.

The objective per ticker is ``0.5 * |w|^2 + C * sum log(1 + exp(-s * (w.x + b)))`` with
s = +1 for label 1 and -1 for label 0; the intercept is not penalised and features are not
standardised. It is strictly convex, so any solver that reaches the optimum gives the same
model; we use damped Newton steps.

Fitting is a grouped map: each ticker's training rows (one row per trading day, so a group
is bounded by the length of the history, a few thousand rows of 22 doubles) are handed to
NumPy in one Arrow batch. Scoring is a plain join on ticker and a code-generated dot product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_SCHEMA = "ticker string, intercept double, coefficients array<double>, n_train bigint"


def _objective(theta: np.ndarray, z: np.ndarray, sign: np.ndarray, c: float) -> float:
    """The regularised loss, given the scores ``z`` of ``theta``."""
    loss = -sign * z
    return 0.5 * float(theta[1:] @ theta[1:]) + c * float((np.maximum(loss, 0.0) + np.log1p(np.exp(-np.abs(z)))).sum())


def newton_fit(x: np.ndarray, y: np.ndarray, c: float = 1.0, max_iter: int = 200,
               tol: float = 1e-10, start: np.ndarray | None = None) -> np.ndarray:
    """Minimise the regularised logistic loss; returns [b, w1, ..., wd]. ``start`` is a guess."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    sign = np.where(y > 0, 1.0, -1.0)
    penal = np.ones(d + 1)
    penal[0] = 0.0
    theta = np.zeros(d + 1) if start is None else start
    z = xa @ theta
    f = _objective(theta, z, sign, c)
    for _ in range(max_iter):
        p = 0.5 * (1.0 + np.tanh(0.5 * z))          # overflow-safe sigmoid
        grad = penal * theta + c * (xa.T @ (p - y))
        if np.max(np.abs(grad)) <= tol * max(1.0, abs(f)):
            break
        # A product of a matrix with itself takes half the time of any other.
        weighted = xa * np.sqrt(c * p * (1.0 - p))[:, None]
        hess = weighted.T @ weighted + np.diag(penal + 1e-12)
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        t, slope = 1.0, float(grad @ step)
        while True:
            cand = theta - t * step
            zc = xa @ cand
            fc = _objective(cand, zc, sign, c)
            if fc <= f - 1e-4 * t * slope or t < 1e-12:
                break
            t *= 0.5
        if f - fc <= 1e-16 * max(1.0, abs(f)) and t < 1e-12:
            break
        theta, z, f = cand, zc, fc
    return theta


def _fit_group(c: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf["label"].to_numpy(dtype=float)
        if len(y) == 0 or y.min() == y.max():
            return pd.DataFrame({"ticker": pd.Series([], dtype=object),
                                 "intercept": pd.Series([], dtype="float64"),
                                 "coefficients": pd.Series([], dtype=object),
                                 "n_train": pd.Series([], dtype="int64")})
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        theta = newton_fit(x, y, c)
        return pd.DataFrame({"ticker": [pdf["ticker"].iloc[0]], "intercept": [float(theta[0])],
                             "coefficients": [theta[1:].tolist()], "n_train": [len(y)]})
    return fit


def fit_logistic(train: DataFrame, c: float = 1.0, by: str = "ticker") -> DataFrame:
    """One model per ticker from rows (ticker, features array<double>, label int).

    Tickers whose training rows hold one class only get no model.
    """
    rows = train.select(F.col(by).alias("ticker"), "features", "label")
    return rows.groupBy("ticker").applyInPandas(_fit_group(c), MODEL_SCHEMA)


def score(features: F.Column, intercept: F.Column, coefficients: F.Column, d: int) -> F.Column:
    """b + sum_i w_i * x_i, summed left to right in vector order."""
    total = intercept
    for i in range(d):
        total = total + coefficients[i] * features[i]
    return total


def predict_logistic(test: DataFrame, models: DataFrame, d: int = 22, by: str = "ticker") -> DataFrame:
    """Class 1 when w.x + b > 0 with the ticker's own model; tickers without a model drop out.

    The model table has one row per ticker; the join lets adaptive execution broadcast it
    when its measured size is small and shuffle-join it otherwise.
    """
    return logistic_scores(test, models, d, by).drop("score")


def logistic_scores(test: DataFrame, models: DataFrame, d: int = 22, by: str = "ticker") -> DataFrame:
    """``predict_logistic`` with the score w.x + b itself."""
    joined = test.join(models.withColumnRenamed("ticker", by), on=by, how="inner")
    s = score(F.col("features"), F.col("intercept"), F.col("coefficients"), d)
    return joined.select(by, "date", F.col("label").alias("price_rise"), s.alias("score")).withColumn("predicted", (F.col("score") > 0).cast("int"))


def fit_by_month(rows: DataFrame, c: float = 1.0) -> DataFrame:
    """A model for every (ticker, month) of the rows, fitted on the ticker's rows dated before it.

    Months whose earlier rows hold one class only get no model. A ticker's months are fitted in one
    task (its rows are bounded by its trading days), each starting from the month before.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy(dtype=float)
        out, theta = [], None
        for month, n in zip(*np.unique(pdf["month"].to_numpy(), return_index=True)):
            if n and y[:n].min() < y[:n].max():
                theta = newton_fit(x[:n], y[:n], c, start=theta)
                out.append((pdf["ticker"].iloc[0], month, float(theta[0]), theta[1:].tolist()))
        return pd.DataFrame(out, columns=["ticker", "month", "intercept", "coefficients"])

    dated = rows.select("ticker", "date", F.trunc("date", "month").alias("month"), "features", "label")
    return dated.groupBy("ticker").applyInPandas(
        fit, "ticker string, month date, intercept double, coefficients array<double>")


def fit_pooled(train: DataFrame, d: int = 22, c: float = 1.0, max_iter: int = 100) -> np.ndarray | None:
    """One model [b, w1, ..., wd] for all rows (features, label) together; None with one class only.

    Each Newton step is one pass over the rows: tasks add up the loss, its gradient and its curvature,
    and only those few hundred sums leave them. ``train`` is read once a step, so it should be stored.
    """
    classes = train.agg(F.min("label"), F.max("label")).first()
    if classes[0] == classes[1]:
        return None
    upper = np.triu_indices(d + 1)

    def sums(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches):
            total = np.zeros(1 + (d + 1) + len(upper[0]))
            for pdf in batches:
                if len(pdf):
                    x = np.hstack([np.ones((len(pdf), 1)), np.stack(pdf["features"].to_numpy())])
                    y = pdf["label"].to_numpy(dtype=float)
                    z = x @ theta
                    p = 0.5 * (1.0 + np.tanh(0.5 * z))
                    curvature = (x * (p * (1.0 - p))[:, None]).T @ x
                    loss = np.logaddexp(0.0, np.where(y > 0, -z, z)).sum()
                    total += np.concatenate([[loss], x.T @ (p - y), curvature[upper]])
            yield pd.DataFrame({"place": np.arange(len(total), dtype=np.int32), "value": total})

        parts = train.select("features", "label").mapInPandas(add_up, "place int, value double")
        rows = parts.groupBy("place").agg(F.sum("value")).collect()         # one row per place
        total = c * np.array([value for _, value in sorted(rows)])
        curvature = np.zeros((d + 1, d + 1))
        curvature[upper] = total[d + 2:]
        curvature = curvature + np.triu(curvature, 1).T
        penalised = np.append(0.0, theta[1:])
        return (total[0] + 0.5 * float(penalised @ penalised), total[1:d + 2] + penalised,
                curvature + np.diag(np.append(1e-12, np.ones(d))))

    theta = np.zeros(d + 1)
    loss, gradient, curvature = sums(theta)
    step = np.linalg.solve(curvature, gradient)
    for _ in range(max_iter):
        if float(gradient @ step) <= 1e-12:         # twice the loss still to be won
            break
        new_loss, new_gradient, new_curvature = sums(theta - step)
        if new_loss <= loss * (1 + 1e-12):
            theta, loss, gradient, curvature = theta - step, new_loss, new_gradient, new_curvature
            step = np.linalg.solve(curvature, gradient)
        else:
            step = 0.5 * step
    return theta
