"""Metrics from recorded confusion counts."""

import math

import pytest

from tickframe.operators.evaluation import metric_columns

CASES = [
    ((692, 157, 129, 817), 0.839356, 0.851042, 0.015599, 0.981172),
    ((693, 200, 150, 752), 0.804869, 0.811219, 0.027855, 0.489286),
    ((145, 16, 12, 173), 0.917878, 0.925134, 0.011561, 1.0),
    ((128, 21, 21, 176), 0.876231, 0.893401, 0.0, 1.0),
    ((128, 26, 16, 176), 0.873918, 0.893401, 0.028902, 0.998752),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([c[0] for c in CASES], "tn long, fp long, fn long, tp long")
    return {(r.tn, r.fp, r.fn, r.tp): r for r in df.select("*", *metric_columns()).collect()}


@pytest.mark.parametrize("counts,auc,f1,ks,p", CASES)
def test_recorded_metrics(rows, counts, auc, f1, ks, p):
    r = rows[counts]
    assert math.isclose(r.auc, auc, abs_tol=5e-7)
    assert math.isclose(r.f1, f1, abs_tol=5e-7)
    assert math.isclose(r.ks_stat, ks, abs_tol=5e-7)
    assert math.isclose(r.ks_pvalue, p, abs_tol=5e-7)
    assert r.confusion_matrix == [[counts[0], counts[1]], [counts[2], counts[3]]]


def test_equal_f1_ratios_tie_exactly(rows):
    assert rows[(128, 21, 21, 176)].f1 == rows[(128, 26, 16, 176)].f1


def test_precision_recall_accuracy_and_roc(rows):
    r = rows[(692, 157, 129, 817)]
    assert math.isclose(r.precision, 83.880903, abs_tol=5e-6)
    assert math.isclose(r.recall, 86.363636, abs_tol=5e-6)
    assert math.isclose(rows[(145, 16, 12, 173)].accuracy, 91.907514, abs_tol=5e-6)
    assert [round(x, 6) for x in r.fpr] == [0.0, 0.184923, 1.0]
    assert [round(x, 6) for x in r.tpr] == [0.0, 0.863636, 1.0]


def test_constant_predictions_have_two_roc_points(spark):
    df = spark.createDataFrame([(5, 0, 4, 0)], "tn long, fp long, fn long, tp long")
    r = df.select(*metric_columns()).collect()[0]
    assert r.fpr == [0.0, 1.0] and r.tpr == [0.0, 1.0]
    assert r.f1 == 0.0 and r.precision == 0.0


def test_ks_pvalue_brute_force(spark):
    from math import comb
    cases = [(3, 1, 4, 2), (10, 0, 2, 7), (0, 6, 1, 3), (20, 3, 11, 9)]
    df = spark.createDataFrame(cases, "tn long, fp long, fn long, tp long")
    got = {(r.tn, r.fp, r.fn, r.tp): r.ks_pvalue for r in df.select("*", *metric_columns()).collect()}
    for tn, fp, fn, tp in cases:
        n, h = tn + fp + fn + tp, abs(fp - fn)
        want = 1.0 if h == 0 else min(1.0, max(0.0, 2 * sum((-1) ** (j - 1) * comb(2 * n, n - j * h)
                                                            for j in range(1, n // h + 1)) / comb(2 * n, n)))
        assert math.isclose(got[(tn, fp, fn, tp)], want, abs_tol=1e-12)
