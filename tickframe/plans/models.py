"""Per-ticker model evaluation: split, fit, predict and score both classifiers.

The split feature vectors are materialised once (in the session's checkpoint folder) and
shared by the logistic and the nearest-neighbour branches, so neither branch recomputes the
feature pipeline and a lost executor only costs the branch it was running.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators import knn
from tickframe.operators.evaluation import (
    REPORT_COLUMNS, auc, confusion_counts, f1, performance_table,
)
from tickframe.operators.logistic import fit_logistic, newton_fit, predict_logistic
from tickframe.operators.split import chronological_split, train_test_split
from tickframe.plans.features import feature_names, feature_vectors
from tickframe.session import cut_lineage

LOGISTIC = "Logistic_reg"
KNN = "KNN"


def split_vectors(features: DataFrame, names: list[str] | None = None, label: str = "price_rise",
                  split: str = "shuffled") -> DataFrame:
    """(ticker, date, features, label, is_test): vectors with the hold-out flag."""
    flagged = train_test_split(features) if split == "shuffled" else chronological_split(features)
    return feature_vectors(flagged, names or feature_names(), label, keep=("is_test",))


def logistic_models(split: DataFrame, c: float = 1.0) -> DataFrame:
    return fit_logistic(split.where("NOT is_test"), c)


def logistic_predictions(split: DataFrame, models: DataFrame | None = None) -> DataFrame:
    models = models if models is not None else logistic_models(split)
    return predict_logistic(split.where("is_test"), models)


def logistic_performance(split: DataFrame) -> DataFrame:
    return performance_table(logistic_predictions(split), LOGISTIC)


def sweep_counts(preds: DataFrame) -> DataFrame:
    """Per (ticker, k): confusion counts, f1 and auc of the vote at that k."""
    counts = confusion_counts(preds, ["ticker", "k"])
    return counts.select("ticker", "k", "tn", "fp", "fn", "tp", f1().alias("f1"), auc().alias("auc"))


def knn_sweep(split: DataFrame, max_k: int = knn.MAX_K) -> tuple[DataFrame, DataFrame]:
    """(votes of every test row's neighbours, per-(ticker, k) counts with f1 and auc).

    The votes are materialised, as one short list per test row: both the sweep and the final report
    read them, and the neighbour search behind them is the most expensive step of the evaluation.
    """
    found = knn.neighbor_lists(split, max_k).where(F.col("n_train") >= max_k)
    votes = cut_lineage(found.select("ticker", "date", "price_rise", "n_train", "votes"), "votes")
    return votes, sweep_counts(knn.sweep_predictions(votes, max_k))


def knn_performance(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(KNN report rows at each ticker's chosen k, the chosen k per ticker)."""
    votes, sweep = knn_sweep(split)
    best = cut_lineage(knn.select_k(sweep), "best_k")
    return performance_table(knn.chosen_predictions(votes, best), KNN, best.select("ticker", "best_k")), best


def evaluate(features: DataFrame, names: list[str] | None = None, label: str = "price_rise",
             split: str = "shuffled") -> DataFrame:
    """Both models' 13-column report rows for every ticker of the feature table."""
    vectors = cut_lineage(split_vectors(features, names, label, split))
    logistic = logistic_performance(vectors)
    nearest, _ = knn_performance(vectors)
    return logistic.unionByName(nearest).select(*REPORT_COLUMNS)


VALIDATION_SHARE = 0.25
VALIDATION_SEED = 456


def validation_k(split: DataFrame) -> DataFrame:
    """Nearest-neighbour rows with k chosen on a validation slice of the training rows.

    A seeded quarter of each ticker's training rows is held out; the remaining training rows
    are searched for its neighbours, the k rule is applied to that sweep, and the chosen k is
    then scored on the untouched test rows with neighbours from all training rows. The test
    rows never influence the choice of k. Report layout with model 'KNN_validated'.
    """
    train = split.where("NOT is_test").drop("is_test")
    _, val_sweep = knn_sweep(train_test_split(train, VALIDATION_SHARE, VALIDATION_SEED))
    best = cut_lineage(knn.select_k(val_sweep), "best_k")
    chosen = knn.chosen_predictions(knn.neighbor_lists(split).where(F.col("n_train") >= knn.MAX_K), best)
    return performance_table(chosen, "KNN_validated", best.select("ticker", "best_k"))


def feature_ablation(split: DataFrame, names: list[str] | None = None) -> DataFrame:
    """What each feature contributes to a ticker's logistic model: log loss and accuracy on the test rows with
    all features and with the model refitted without this one. Tickers with one training class have no rows."""
    names = names or feature_names()
    columns = {"ticker": object, "feature": object, "n_test": "int64", "log_loss": float, "log_loss_without": float,
               "accuracy": float, "accuracy_without": float}

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = np.stack(pdf["features"].to_numpy()).astype(float), pdf["label"].to_numpy(dtype=float)
        test = pdf["is_test"].to_numpy(dtype=bool)
        known = y[~test]
        if test.all() or not test.any() or known.min() == known.max():
            return pd.DataFrame({name: pd.Series([], dtype=kind) for name, kind in columns.items()})

        def judged(kept: np.ndarray) -> tuple[float, float]:
            theta = newton_fit(x[~test][:, kept], known)
            score = theta[0] + x[test][:, kept] @ theta[1:]
            return float(np.logaddexp(0.0, np.where(y[test] > 0, -score, score)).mean()), float(100.0 * ((score > 0) == (y[test] > 0)).mean())

        every = np.arange(len(names))
        loss, right = judged(every)
        rows = [(name, *judged(np.delete(every, i))) for i, name in enumerate(names)]
        return pd.DataFrame([(pdf["ticker"].iloc[0], name, int(test.sum()), loss, without, right, right_without)
                             for name, without, right_without in rows], columns=list(columns))

    return split.groupBy("ticker").applyInPandas(
        compare, "ticker string, feature string, n_test long, log_loss double, log_loss_without double, accuracy double, accuracy_without double")
