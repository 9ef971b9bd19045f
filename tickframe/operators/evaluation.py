"""Hold-out metrics of hard 0/1 predictions, as column expressions over confusion counts.

Every metric is computed from the four counts of one ``groupBy`` (map-side combined), so a
performance table costs a single aggregation however many rows are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div
from tickframe.session import cut_lineage

REPORT_COLUMNS = ["model", "best_hyperparameter", "ticker", "confusion_matrix", "fpr", "tpr", "auc",
                  "f1", "accuracy", "precision", "recall", "ks_stat", "ks_pvalue"]
RANKED_COLUMNS = [*REPORT_COLUMNS, "model_rank", "model_rank_overall"]


def confusion_counts(pred: DataFrame, by: list[str] | str = "ticker", label: str = "price_rise",
                     predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group, counting (label, predicted) pairs (0,0), (0,1), (1,0), (1,1)."""
    keys = [by] if isinstance(by, str) else list(by)
    y, p = F.col(label), F.col(predicted)
    return pred.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def matrix() -> Column:
    return F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))


def total() -> Column:
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def roc_points() -> tuple[Column, Column]:
    """fpr and tpr of the hard classifier: three points when both classes are predicted, two
    when every prediction is the same. An element with a zero denominator is null."""
    both = ((F.col("tp") + F.col("fp")) > 0) & ((F.col("tn") + F.col("fn")) > 0)
    fpr_mid = safe_div(_d("fp"), _d("fp") + _d("tn"))
    tpr_mid = safe_div(_d("tp"), _d("tp") + _d("fn"))
    fpr = F.when(both, F.array(F.lit(0.0), fpr_mid, F.lit(1.0))).otherwise(F.array(F.lit(0.0), F.lit(1.0)))
    tpr = F.when(both, F.array(F.lit(0.0), tpr_mid, F.lit(1.0))).otherwise(F.array(F.lit(0.0), F.lit(1.0)))
    return fpr, tpr


def auc() -> Column:
    """Area under the ROC curve of hard labels: balanced accuracy; null with one true class."""
    tpr = safe_div(_d("tp"), _d("tp") + _d("fn"))
    tnr = safe_div(_d("tn"), _d("tn") + _d("fp"))
    return (tpr + tnr) / F.lit(2.0)


def f1() -> Column:
    """2tp / (2tp + fp + fn) in one division, so equal ratios are bit-identical; 0 when empty."""
    num = F.lit(2.0) * _d("tp")
    return F.coalesce(safe_div(num, num + _d("fp") + _d("fn")), F.lit(0.0))


def accuracy() -> Column:
    return safe_div(F.lit(100.0) * (_d("tp") + _d("tn")), total().cast("double"))


def precision() -> Column:
    return F.coalesce(safe_div(F.lit(100.0) * _d("tp"), _d("tp") + _d("fp")), F.lit(0.0))


def recall() -> Column:
    return F.coalesce(safe_div(F.lit(100.0) * _d("tp"), _d("tp") + _d("fn")), F.lit(0.0))


def ks_stat() -> Column:
    """Two-sample KS distance between n true labels and n predictions: |fp - fn| / n."""
    return safe_div(F.abs(_d("fp") - _d("fn")), total().cast("double"))


def ks_pvalue() -> Column:
    """Exact two-sided p-value of the two-sample KS test with equal sizes n and distance h/n.

    p = 2 * sum_{j>=1, jh<=n} (-1)^(j-1) C(2n, n-jh) / C(2n, n). The binomial ratio
    r(m) = C(2n, n-m) / C(2n, n) is folded as r(m) = r(m-1) * (n-m+1) / (n+m), so no
    factorial is formed; terms past m = 7 sqrt(n) + h are below 1e-20 and are skipped.
    """
    n = total()
    h = F.abs(F.col("fp") - F.col("fn"))
    top = F.least(n, F.ceil(F.lit(7.0) * F.sqrt(n.cast("double"))).cast("bigint") + h)
    start = F.struct(F.lit(1.0).alias("r"), F.lit(0.0).alias("s"))

    def step(acc, m):
        r = acc["r"] * (n - m + 1).cast("double") / (n + m).cast("double")
        j = F.floor(m / h)
        sign = F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        term = F.when(m % h == 0, sign * r).otherwise(F.lit(0.0))
        return F.struct(r.alias("r"), (acc["s"] + term).alias("s"))

    series = F.aggregate(F.sequence(F.lit(1).cast("bigint"), top), start, step)
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series["s"]))
    return F.when(h == 0, F.lit(1.0)).when(n == 0, F.lit(None).cast("double")).otherwise(p)


def metric_columns() -> list[Column]:
    """The eleven metric columns of the report, from columns tn, fp, fn, tp."""
    fpr, tpr = roc_points()
    return [matrix().alias("confusion_matrix"), fpr.alias("fpr"), tpr.alias("tpr"),
            auc().alias("auc"), f1().alias("f1"), accuracy().alias("accuracy"),
            precision().alias("precision"), recall().alias("recall"),
            ks_stat().alias("ks_stat"), ks_pvalue().alias("ks_pvalue")]


def performance_table(pred: DataFrame, model: str, best: DataFrame | None = None,
                      label: str = "price_rise", predicted: str = "predicted") -> DataFrame:
    """One typed 13-column report row per ticker for one model.

    ``best`` optionally maps ticker to the chosen hyperparameter (column ``best_k``).
    """
    counts = confusion_counts(pred, "ticker", label, predicted)
    if best is not None:
        counts = counts.join(best.select("ticker", F.col("best_k").alias("best_hyperparameter")),
                             "ticker", "left")
    else:
        counts = counts.withColumn("best_hyperparameter", F.lit(None))
    return counts.select(F.lit(model).alias("model"),
                         F.col("best_hyperparameter").cast("int").alias("best_hyperparameter"),
                         "ticker", *metric_columns())


def ranked_pairs(scored: DataFrame) -> DataFrame:
    """Per ticker: n_rises, n_others and wins, the pairs of a rise and another row in which the rise has the
    higher score; equal scores count half. Input: (ticker, score, price_rise)."""
    levels = _levels(scored, "ticker")
    below = Window.partitionBy("ticker").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return _wins(levels.withColumn("below", F.coalesce(F.sum("others").over(below), F.lit(0))), "ticker")


def ranked_pairs_overall(scored: DataFrame) -> DataFrame:
    """``ranked_pairs`` over all tickers' rows together, as one row.

    Scores are sorted in ranges; what lies below a range comes from the ranges' totals, so no task sorts all rows.
    """
    levels = cut_lineage(_levels(scored).repartitionByRange("score").withColumn("range", F.spark_partition_id()), "scores")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = levels.groupBy("range").agg(F.sum("others").alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return _wins(levels.join(F.broadcast(ranges), "range").withColumn("below", F.col("before") + F.coalesce(F.sum("others").over(inside), F.lit(0))))


def _levels(scored: DataFrame, *by: str) -> DataFrame:
    return scored.groupBy(*by, "score").agg(F.count_if(F.col("price_rise") == 1).alias("rises"), F.count_if(F.col("price_rise") == 0).alias("others"))


def _wins(levels: DataFrame, *by: str) -> DataFrame:
    won = F.col("rises").cast("double") * (F.col("below") + F.col("others") / 2)
    return levels.groupBy(*by).agg(F.sum("rises").alias("n_rises"), F.sum("others").alias("n_others"), F.sum(won).alias("wins"))


def probability_auc(scored: DataFrame) -> DataFrame:
    """How well scores rank rises above other days, per ticker and over all rows: scope, ticker, n_rises, n_others,
    auc, and hard_auc, that of the 0/1 predictions. Input: (ticker, score, price_rise, predicted)."""
    pairs = ranked_pairs(scored).withColumn("scope", F.lit("ticker")).unionByName(
        ranked_pairs_overall(scored).where("n_rises is not null").withColumn("scope", F.lit("all")), allowMissingColumns=True)
    counts = confusion_counts(scored, "ticker")
    hard = counts.select("ticker", auc().alias("hard_auc")).withColumn("scope", F.lit("ticker")).unionByName(
        counts.agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")]).select(auc().alias("hard_auc"), F.lit("all").alias("scope")), allowMissingColumns=True)
    hard = hard.select(F.col("scope").alias("of"), F.col("ticker").alias("whose"), "hard_auc")
    ranked = safe_div(F.col("wins"), F.col("n_rises").cast("double") * F.col("n_others"))
    return pairs.join(hard, (F.col("scope") == F.col("of")) & F.col("ticker").eqNullSafe(F.col("whose"))).select(
        "scope", "ticker", "n_rises", "n_others", ranked.alias("auc"), "hard_auc")
