"""Choosing the pooled forecast model's regularisation by cross-validation over time.

Dates are cut into folds. Indicators reach back over many bars and labels one bar ahead, so training rows keep
a distance to the ticker's test rows; otherwise the model would be tested on prices it was trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import series_window
from tickframe.plans.features import feature_names, feature_vectors
from tickframe.session import cut_lineage

FOLDS = 5
STRENGTHS = (0.0001, 0.01, 1.0, 100.0)
DISTANCE = 101                  # bars: the longest window, and the next day's label
RESULT = "c double, fold int, n_train long, n_test long, log_loss double, chosen boolean"


def purged_folds(features: DataFrame, panel: DataFrame, folds: int = FOLDS, distance: int = DISTANCE) -> DataFrame:
    """Feature vectors with the ``fold`` that tests them and ``trains``, the folds whose models may learn from them.

    ``panel`` has every bar, so that distances count bars without features too.
    """
    rows = feature_vectors(features, label="price_rise_next").join(
        panel.select("ticker", "date", F.row_number().over(series_window()).alias("place")), ["ticker", "date"])
    # One row per calendar date, so ordering all of them stays small.
    days = rows.select("date").distinct()
    order, every = F.row_number().over(Window.orderBy("date")), F.count(F.lit(1)).over(Window.partitionBy())
    days = days.select("date", F.ceil(folds * order / every).cast("int").alias("fold"))
    rows = rows.join(F.broadcast(days), "date")
    whole = Window.partitionBy("ticker")
    for fold in range(1, folds + 1):
        inside = F.when(F.col("fold") == fold, F.col("place"))
        rows = rows.withColumns({f"first{fold}": F.min(inside).over(whole), f"last{fold}": F.max(inside).over(whole)})
    far = [(F.col("fold") != fold) & F.coalesce((F.col("place") <= F.col(f"first{fold}") - distance) | (F.col("place") >= F.col(f"last{fold}") + distance), F.lit(True))
           for fold in range(1, folds + 1)]
    return rows.select("ticker", "date", "features", "label", "fold", F.array(*far).alias("trains"))


def _summed(rows: DataFrame, models: dict[tuple, np.ndarray], test: bool) -> dict[tuple, np.ndarray]:
    """Per (c, fold): the number of rows, of rises, the log loss and, in training, its gradient and curvature,
    for all models in one pass. Only these sums leave the tasks."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for pdf in batches:
            if not len(pdf):
                continue
            x, y = np.hstack([np.ones((len(pdf), 1)), np.stack(pdf["features"].to_numpy())]), pdf["label"].to_numpy(dtype=float)
            trains, folds = np.stack(pdf["trains"].to_numpy()), pdf["fold"].to_numpy()
            for (c, fold), theta in models.items():
                mine = folds == fold if test else trains[:, fold - 1]
                a, b = x[mine], y[mine]
                z = a @ theta
                sums = [[len(b), b.sum(), np.logaddexp(0.0, np.where(b > 0, -z, z)).sum()]]
                if not test:
                    p = 0.5 * (1.0 + np.tanh(0.5 * z))
                    sums += [a.T @ (p - b), ((a * (p * (1.0 - p))[:, None]).T @ a).ravel()]
                totals[c, fold] = totals.get((c, fold), 0.0) + np.concatenate(sums)
        for (c, fold), sums in totals.items():
            yield pd.DataFrame({"c": c, "fold": fold, "place": np.arange(len(sums)), "value": sums})

    parts = rows.select("features", "label", "fold", "trains").mapInPandas(add_up, "c double, fold int, place int, value double")
    found: dict[tuple, list] = {}
    for c, fold, place, value in parts.groupBy("c", "fold", "place").agg(F.sum("value")).collect():      # a few hundred sums a model
        found.setdefault((c, fold), []).append((place, value))
    return {key: np.array([value for _, value in sorted(sums)]) for key, sums in found.items()}


def fit_folds(rows: DataFrame, strengths: tuple[float, ...] = STRENGTHS, width: int | None = None, most: int = 100) -> dict[tuple, tuple[np.ndarray, int]]:
    """{(c, fold): (weights, training rows)} at the optimum; folds whose training rows hold one class are left out.

    All models take their Newton steps together, one pass over ``rows`` (stored) for a step of each.
    """
    width = width or len(feature_names())
    penalty = np.append(0.0, np.ones(width))
    trial = {(c, fold): np.zeros(width + 1) for c in strengths for fold in range(1, FOLDS + 1)}
    done, best = {}, {}
    for _ in range(most):
        sums = _summed(rows, trial, test=False)
        following = {}
        for key, theta in trial.items():
            if key not in sums or not 0 < sums[key][1] < sums[key][0]:
                continue
            total = sums[key]
            loss = key[0] * total[2] + 0.5 * float(penalty * theta @ theta)
            if key in best and loss > best[key][1] * (1 + 1e-12):
                best[key][2] *= 0.5             # too far: half the step from the same place
            else:
                gradient = penalty * theta + key[0] * total[3:width + 4]
                curvature = key[0] * total[width + 4:].reshape(width + 1, width + 1) + np.diag(penalty + 1e-12)
                step = np.linalg.solve(curvature, gradient)
                best[key] = [theta, loss, step]
                if float(gradient @ step) <= 1e-12 * max(1.0, key[0]):
                    done[key] = (theta, int(total[0]))
                    continue
            following[key] = best[key][0] - best[key][2]
            done[key] = (best[key][0], int(total[0]))
        trial = following
        if not trial:
            break
    return done


def purged_cross_validation(features: DataFrame, panel: DataFrame) -> DataFrame:
    """Per regularisation c and fold: n_train, n_test, the test rows' mean log_loss and whether c is chosen, as the
    one with the lowest mean over folds."""
    rows = cut_lineage(purged_folds(features, panel), "folds")
    models = fit_folds(rows)
    tested = _summed(rows, {key: theta for key, (theta, _) in models.items()}, test=True) if models else {}
    out = [(c, fold, models[c, fold][1], int(n), float(loss / n)) for (c, fold), (n, _, loss) in sorted(tested.items())]
    means = {c: np.mean([row[4] for row in out if row[0] == c]) for c in sorted({row[0] for row in out})}
    chosen = min(means, key=means.get, default=None)
    return rows.sparkSession.createDataFrame([(*row, row[0] == chosen) for row in out], RESULT)
