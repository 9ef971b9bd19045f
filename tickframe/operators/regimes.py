"""Calm and turbulent days: a two-state hidden Markov model of each ticker's daily returns.

A ticker's returns (one per trading day) are fitted in one task. The chains of 2x2 matrices behind the state
probabilities are multiplied in doubling steps over whole arrays instead of day by day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null, forward_filled, series_window

ROUNDS = 50
STAY = 0.95
LEAST_VARIANCE = 0.01           # of the returns' overall variance


def log_returns(panel: DataFrame) -> DataFrame:
    """(ticker, date, log_return) from bar to bar; missing and non-positive prices count as the last good one."""
    w = series_window()
    price = finite_or_null("adj_close")
    filled = panel.select("ticker", "date", forward_filled(F.when(price > 0, price), w).alias("price"))
    change = F.log(F.col("price") / F.lag("price").over(w))
    return filled.select("ticker", "date", change.alias("log_return")).where("log_return is not null")


def running_products(m: np.ndarray) -> np.ndarray:
    """Product of the first t matrices for every t, each scaled to sum 1; ``m`` has shape (2, 2, days)."""
    m, step = m / m.sum(axis=(0, 1)), 1
    while step < m.shape[2]:
        a, b = m[:, :, :-step], m[:, :, step:]
        product = np.stack([[a[i, 0] * b[0, j] + a[i, 1] * b[1, j] for j in (0, 1)] for i in (0, 1)])
        m = np.concatenate([m[:, :, :step], product / product.sum(axis=(0, 1))], axis=2)
        step *= 2
    return m


def state_probabilities(move: np.ndarray, density: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(2, days) probability of each state given all returns, and (2, 2) expected moves between states."""
    steps = move[:, :, None] * density[None, :, 1:]
    forward, backward = density / density.sum(axis=0), np.ones_like(density)
    if steps.shape[2]:
        forward[:, 1:] = np.einsum("i,ijt->jt", 0.5 * density[:, 0], running_products(steps))
        backward[:, :-1] = running_products(steps[:, :, ::-1].transpose(1, 0, 2)).sum(axis=0)[:, ::-1]
    state = forward * backward
    moves = forward[:, None, :-1] * steps * backward[None, :, 1:]
    return state / state.sum(axis=0), (moves / moves.sum(axis=(0, 1))).sum(axis=2)


def likeliest_states(move: np.ndarray, log_density: np.ndarray) -> np.ndarray:
    """The most probable sequence of states."""
    (stay0, to1), (to0, stay1) = np.log(np.maximum(move, 1e-300)).tolist()
    a, b, came_from = log_density[0, 0], log_density[1, 0], []
    for x, y in zip(log_density[0, 1:].tolist(), log_density[1, 1:].tolist()):
        came_from.append((int(b + to0 > a + stay0), int(b + stay1 > a + to1)))
        a, b = max(a + stay0, b + to0) + x, max(a + to1, b + stay1) + y
    path = [int(b > a)]
    for back in reversed(came_from):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def fit_regimes(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """(probability of the turbulent state, likeliest state) of each day; None if the returns never vary."""
    square = (returns - returns.mean()) ** 2
    overall = square.mean()
    if returns.min() == returns.max() or overall == 0:
        return None
    variance, move = np.array([overall / 2, overall * 2]), np.array([[STAY, 1 - STAY], [1 - STAY, STAY]])

    def densities() -> np.ndarray:
        return -0.5 * (np.log(variance)[:, None] + square / variance[:, None])

    for _ in range(ROUNDS):
        log_density = densities()
        state, moves = state_probabilities(move, np.exp(log_density - log_density.max(axis=0)))
        variance = np.maximum((state * square).sum(axis=1) / np.maximum(state.sum(axis=1), 1e-300), LEAST_VARIANCE * overall)
        left = moves.sum(axis=1, keepdims=True)
        move = np.where(left > 0, moves / np.maximum(left, 1e-300), move)
    log_density = densities()
    state, _ = state_probabilities(move, np.exp(log_density - log_density.max(axis=0)))
    turbulent = int(variance[1] >= variance[0])
    return state[turbulent], (likeliest_states(move, log_density) == turbulent).astype(np.int32)


def price_regimes(panel: DataFrame) -> DataFrame:
    """Per ticker and day: log_return, turbulent_probability given the ticker's whole history, and turbulent,
    1 where the likeliest sequence of states is turbulent. Tickers whose price moves evenly have no rows."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        found = fit_regimes(pdf["log_return"].to_numpy())
        if found is None:
            return pdf.iloc[:0].assign(turbulent_probability=0.0, turbulent=0)
        return pdf.assign(turbulent_probability=found[0], turbulent=found[1])

    return log_returns(panel).groupBy("ticker").applyInPandas(
        fit, "ticker string, date date, log_return double, turbulent_probability double, turbulent int")
