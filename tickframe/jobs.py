"""Runnable jobs: each takes a session and the folder holding the input tables and returns
the job's result as a DataFrame.

Inputs are the parquet tables ``bars``, ``context_series``, ``listings``, ``watchlist`` and
``price_file_lines`` in that folder. Jobs that persist results (the current panel, feature
tables, reports, quarantines) write them under the session's checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null
from tickframe.operators import adjustment
from tickframe.operators import indicators as ind
from tickframe.operators import intraday, knn, lead_lag
from tickframe.operators import ranking, regimes
from tickframe.operators.evaluation import (
    RANKED_COLUMNS, REPORT_COLUMNS, accuracy, auc, confusion_counts, f1, ks_pvalue, ks_stat,
    matrix, metric_columns, precision, probability_auc as rank_auc, recall, roc_points,
)
from tickframe.operators.logistic import logistic_scores
from tickframe.operators.market import (
    BROAD, CONTEXT_COLUMNS, RATE, VOLATILITY, align_series, asof_context, daily_series, join_context,
    market_context, minmax_series, rate_fraction as rate_fraction_series, scan_series,
)
from tickframe.operators.scaling import minmax_by_group, minmax_expanding
from tickframe.operators.split import chronological_split as chrono_split
from tickframe.operators.split import split_sizes, train_test_split as shuffled_split
from tickframe.operators.versions import (
    ADJUSTED_COLUMNS, bar_quality_report as quality_report, late_bar_corrections as corrections,
    merge_bar_versions as merge_versions, non_finite_counts, quarantine_bad_bars as quarantine,
)
from tickframe.plans import as_known, cross_validation, forecasting, models
from tickframe.plans import features as feat
from tickframe.plans.reports import read_report, write_report
from tickframe.plans.store import (
    read_features, read_panel, upsert_versions, write_features, write_table,
)
from tickframe.session import cut_lineage, new_table_path, prepare
from tickframe.sources import tables
from tickframe.sources.listings import (
    listing_symbols, match_universe as match, union_listings as union_symbols,
    universe_coverage as coverage,
)
from tickframe.sources.price_files import file_ticker, file_tickers, parse_price_lines, read_price_folder

# Inputs --------------------------------------------------------------------------------------


def _panel(spark: SparkSession, root: str, columns: list[str] | None = None,
           tickers: DataFrame | None = None) -> DataFrame:
    """The current bar panel, merged from the version log, restricted to ``columns`` and, before the
    merge, to ``tickers``."""
    bars = tables.read_bars(spark, root)
    if tickers is not None:
        bars = bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    if columns is not None:
        bars = bars.select("ticker", "date", "loaded_at", "bar_id", *columns)
    panel = merge_versions(bars)
    return panel.select("ticker", "date", *(columns or [c for c in panel.columns if c not in ("ticker", "date")]))


def _scaled_close(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date, x): each ticker's adjusted close scaled over its full history."""
    panel = _panel(spark, root, ["adj_close"])
    return minmax_by_group(panel, ["adj_close"]).withColumnRenamed("adj_close", "x")


def _context(spark: SparkSession, root: str) -> DataFrame:
    return market_context(tables.read_context_series(spark, root))


def _bar_features(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, ADJUSTED_COLUMNS)
    return feat.bar_features(panel, _context(spark, root))


def _bar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Split feature vectors, for jobs that read them once."""
    return models.split_vectors(_bar_features(spark, root))


def _bar_split(spark: SparkSession, root: str) -> DataFrame:
    """Split feature vectors, stored once: fitting and scoring both read them."""
    return cut_lineage(_bar_vectors(spark, root), "split")


def _forecast_features(spark: SparkSession, root: str, keep_last: bool = False) -> DataFrame:
    return feat.forecast_features(_panel(spark, root, ADJUSTED_COLUMNS), _context(spark, root), keep_last)


# Scans, sources and cleaning -----------------------------------------------------------------


def read_listing_symbols(spark: SparkSession, root: str) -> DataFrame:
    return listing_symbols(tables.read_listings(spark, root))


def union_listings(spark: SparkSession, root: str) -> DataFrame:
    return union_symbols(tables.read_listings(spark, root))


def match_universe(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.read_price_file_lines(spark, root)
    return match(file_tickers(lines), union_symbols(tables.read_listings(spark, root)))


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.read_price_file_lines(spark, root)
    return coverage(tables.read_listings(spark, root), file_tickers(lines))


def scan_prices(panel: DataFrame, watchlist: DataFrame, start=None, end=None) -> DataFrame:
    """Current bars of the listed tickers in an inclusive date range (bounds optional)."""
    rows = panel.join(watchlist.select("ticker").distinct(), "ticker", "left_semi")
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return rows


def _watchlist_panel(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    watchlist = tables.read_watchlist(spark, root)
    return scan_prices(_panel(spark, root, ADJUSTED_COLUMNS, watchlist), watchlist, start, end)


def scan_watchlist_bars(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return _watchlist_panel(spark, root, start, end).select("ticker", "date", *ADJUSTED_COLUMNS)


def scan_context_series(spark: SparkSession, root: str, codes=(BROAD, VOLATILITY, RATE),
                        start=None, end=None) -> DataFrame:
    ctx = tables.read_context_series(spark, root)
    out = None
    for code in codes:
        part = scan_series(ctx, code, start, end).select("series_code", "date", "value")
        out = part if out is None else out.unionByName(part)
    return out


def rate_fraction(spark: SparkSession, root: str) -> DataFrame:
    return rate_fraction_series(tables.read_context_series(spark, root))


def merge_bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Build the current panel table from the whole version log and return it."""
    path = new_table_path(spark, "current_bars")
    upsert_versions(spark, tables.read_bars(spark, root), path)
    return read_panel(spark, path)


def rebuild_adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted prices worked out from raw bars, next to the vendor's."""
    return adjustment.rebuild_adjusted_prices(_panel(spark, root))


def null_non_finite_bars(spark: SparkSession, root: str) -> DataFrame:
    return non_finite_counts(tables.read_bars(spark, root))


def load_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the price files; write the panel and the quarantined lines as tables."""
    panel, bad = parse_price_lines(tables.read_price_file_lines(spark, root))
    panel_path = new_table_path(spark, "file_panel")
    write_table(panel, panel_path)
    write_table(bad, new_table_path(spark, "file_quarantine"))
    return spark.read.parquet(panel_path)


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(tables.read_bars(spark, root))


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    path = new_table_path(spark, "bar_quarantine")
    write_table(quarantine(_panel(spark, root)), path)
    return spark.read.parquet(path)


def late_bar_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrections(tables.read_bars(spark, root))


# Market context ------------------------------------------------------------------------------


def align_index_series(spark: SparkSession, root: str) -> DataFrame:
    return align_series(tables.read_context_series(spark, root))


def minmax_context(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_series(tables.read_context_series(spark, root))
    return minmax_series(daily).select("series_code", "date", "scaled")


def build_market_context(spark: SparkSession, root: str) -> DataFrame:
    return _context(spark, root)


def join_market_context(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, []).select("ticker", "date")
    return join_context(panel, _context(spark, root)).select("ticker", "date", *CONTEXT_COLUMNS)


def context_coverage(spark: SparkSession, root: str) -> DataFrame:
    joined = join_market_context(spark, root)
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        F.count_if(F.col("mkt_broad").isNull()).cast("bigint").alias("n_missing_broad"),
        F.count_if(F.col("mkt_volatility").isNull()).cast("bigint").alias("n_missing_volatility"),
        F.count_if(F.col("tbill_3m").isNull()).cast("bigint").alias("n_missing_rate"),
    )


def asof_market_context(spark: SparkSession, root: str) -> DataFrame:
    """Each bar with the latest market values known by its date, and how old they are."""
    return asof_context(_panel(spark, root, []), tables.read_context_series(spark, root))


# Scaling and indicators ----------------------------------------------------------------------


def minmax_scaled_bars(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, ADJUSTED_COLUMNS)
    return minmax_by_group(panel, ADJUSTED_COLUMNS).select("ticker", "date", *ADJUSTED_COLUMNS)


def expanding_minmax_scaling(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, ADJUSTED_COLUMNS)
    return minmax_expanding(panel, ADJUSTED_COLUMNS).select("ticker", "date", *ADJUSTED_COLUMNS)


def close_pct_change(spark: SparkSession, root: str) -> DataFrame:
    return ind.pct_change(_scaled_close(spark, root), "x", "adj_close_pct_chg").select(
        "ticker", "date", "adj_close_pct_chg")


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    return ind.direction_label(_scaled_close(spark, root), "x").select("ticker", "date", "price_rise")


def next_day_direction_labels(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, ["adj_close"]).withColumn("adj_close", finite_or_null("adj_close"))
    return ind.direction_label(panel, "adj_close", "price_rise_next", horizon=1).select(
        "ticker", "date", "price_rise_next")


def simple_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma(_scaled_close(spark, root), "x").select("ticker", "date", "sma_5", "sma_20", "sma_100")


def exponential_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return ind.ewm(_scaled_close(spark, root), "x").select("ticker", "date", "ewm_5", "ewm_12", "ewm_26")


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd(ind.ewm(_scaled_close(spark, root), "x", (12, 26))).select("ticker", "date", "macd")


def rolling_std_21(spark: SparkSession, root: str) -> DataFrame:
    return ind.rolling_std(_scaled_close(spark, root), "x").select("ticker", "date", "std_21")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger(_scaled_close(spark, root), "x").select(
        "ticker", "date", "bb_lower_band", "bb_upper_band")


def rolling_extrema_14(spark: SparkSession, root: str) -> DataFrame:
    return ind.rolling_extrema(_scaled_close(spark, root), "x").select("ticker", "date", "low_14", "high_14")


def stochastic_oscillator(spark: SparkSession, root: str) -> DataFrame:
    return ind.stochastic(_scaled_close(spark, root), "x").select(
        "ticker", "date", "k_indicator", "k_signal", "k_crossover")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return ind.gain_loss(_scaled_close(spark, root), "x").select("ticker", "date", "change", "gain", "loss")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi(_scaled_close(spark, root), "x").select("ticker", "date", "rsi")


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ind.latest_snapshot(_scaled_close(spark, root), "x")


def intraday_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators over every bar version that was delivered on its own day, in order of delivery."""
    return intraday.intraday_indicators(tables.read_bars(spark, root))


def price_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and turbulent days in each ticker's history."""
    return regimes.price_regimes(_panel(spark, root, ["adj_close"]))


def lead_lag_tickers(spark: SparkSession, root: str) -> DataFrame:
    """For each ticker the ten others whose move today goes best with its own move on its next bar."""
    return lead_lag.lead_lag(_panel(spark, root, ["adj_close"]))


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-ticker quantiles of the daily change (rank error at most n / 10000)."""
    ch = ind.pct_change(_scaled_close(spark, root), "x", "chg")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = ch.groupBy("ticker").agg(
        F.count("chg").cast("bigint").alias("n_values"),
        F.percentile_approx("chg", qs, 10000).alias("q"))
    names = ["q01", "q25", "q50", "q75", "q99"]
    return agg.select("ticker", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_tickers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers per calendar month by HyperLogLog++ (1% relative standard error)."""
    panel = _panel(spark, root, [])
    return panel.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("ticker", 0.01).cast("bigint").alias("n_tickers"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"))


# Features ------------------------------------------------------------------------------------


def build_bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table, partitioned by ticker, and return it."""
    path = new_table_path(spark, "bar_features")
    write_features(_bar_features(spark, root), path)
    return read_features(spark, path, ["ticker", "date", *feat.feature_names(), "price_rise"])


def forward_fill_features(spark: SparkSession, root: str) -> DataFrame:
    panel = _panel(spark, root, ADJUSTED_COLUMNS)
    return feat.forward_filled_features(panel, _context(spark, root))


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    return _forecast_features(spark, root)


def features_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Forecast features from only those bar versions that were loaded by each day."""
    return as_known.features_as_known(tables.read_bars(spark, root), _context(spark, root))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_vectors(_bar_features(spark, root))


def eligible_tickers(spark: SparkSession, root: str) -> DataFrame:
    return split_sizes(_bar_features(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return shuffled_split(_bar_features(spark, root)).select("ticker", "date", "is_test")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return chrono_split(_bar_features(spark, root)).select("ticker", "date", "is_test")


# Signal metrics ------------------------------------------------------------------------------


def _signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the stochastic-crossover signal (k_crossover > 0) per ticker."""
    f = _bar_features(spark, root)
    pred = f.select("ticker", "price_rise", (F.col("k_crossover") > 0).cast("int").alias("predicted"))
    return cut_lineage(confusion_counts(pred))


def signal_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", "tn", "fp", "fn", "tp",
                                              matrix().alias("confusion_matrix"))


def signal_roc_points(spark: SparkSession, root: str) -> DataFrame:
    fpr, tpr = roc_points()
    return _signal_counts(spark, root).select("ticker", fpr.alias("fpr"), tpr.alias("tpr"))


def signal_auc(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", auc().alias("auc"))


def signal_f1(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", f1().alias("f1"))


def signal_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", accuracy().alias("accuracy"))


def signal_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", precision().alias("precision"),
                                              recall().alias("recall"))


def signal_ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", ks_stat().alias("ks_stat"))


def signal_ks_pvalue(spark: SparkSession, root: str) -> DataFrame:
    return _signal_counts(spark, root).select("ticker", ks_pvalue().alias("ks_pvalue"))


def signal_performance_table(spark: SparkSession, root: str) -> DataFrame:
    counts = _signal_counts(spark, root)
    return counts.select(F.lit("Signal").alias("model"), F.lit(None).cast("int").alias("best_hyperparameter"),
                         "ticker", *metric_columns())


# Models on the bar panel ---------------------------------------------------------------------


def fit_logistic_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return models.logistic_models(_bar_split(spark, root))


def predict_logistic(spark: SparkSession, root: str) -> DataFrame:
    return models.logistic_predictions(_bar_split(spark, root))


def logistic_performance(spark: SparkSession, root: str) -> DataFrame:
    return models.logistic_performance(_bar_split(spark, root))


def nearest_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return knn.nearest_neighbors(_bar_vectors(spark, root))


def predict_knn(spark: SparkSession, root: str, ks=(5, 4)) -> DataFrame:
    found = knn.neighbor_candidates(_bar_vectors(spark, root), max(ks)).where(F.col("rank").isin(*ks))
    candidates = cut_lineage(found.select("ticker", "date", "rank", "votes", "price_rise", "n_train"))
    out = None
    for k in ks:
        part = knn.predict_knn(candidates, k)
        out = part if out is None else out.unionByName(part)
    return out


def knn_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    _, sweep = models.knn_sweep(_bar_vectors(spark, root))
    return sweep


def select_knn_k(spark: SparkSession, root: str) -> DataFrame:
    _, sweep = models.knn_sweep(_bar_vectors(spark, root))
    return knn.select_k(sweep)


def knn_performance(spark: SparkSession, root: str) -> DataFrame:
    perf, _ = models.knn_performance(_bar_vectors(spark, root))
    return perf


def knn_validation_k(spark: SparkSession, root: str) -> DataFrame:
    """k chosen on a validation slice of the training rows, then scored on the test rows."""
    return models.validation_k(_bar_vectors(spark, root))


def approx_nearest_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """One approximate neighbour vote per test row, from a bounded number of candidates."""
    return knn.approximate_predictions(_bar_vectors(spark, root))


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """What each feature contributes to every ticker's logistic model."""
    return models.feature_ablation(_bar_split(spark, root))


def probability_auc(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored models' scores rank rising days above others, per ticker and overall."""
    return rank_auc(cut_lineage(logistic_scores(_bar_split(spark, root).where("is_test"), _stored_models(spark, root)), "scores"))


# Watchlist and universe pipelines ------------------------------------------------------------


def _watchlist_features(spark: SparkSession, root: str, forecast: bool = False, start=None, end=None) -> DataFrame:
    panel = _watchlist_panel(spark, root, start, end)
    ctx = _context(spark, root)
    built = feat.forecast_features(panel, ctx) if forecast else feat.bar_features(panel, ctx)
    return cut_lineage(built)


def evaluate_watchlist(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Both classifiers for every watchlist ticker, on bars from ``start`` to ``end``; the report is
    written as CSV."""
    perf = cut_lineage(models.evaluate(_watchlist_features(spark, root, start=start, end=end)))
    write_report(perf, new_table_path(spark, "watchlist_performance"))
    return perf


PERIODS = (("2000-01-01", "2019-01-10"), ("2019-01-11", "2020-12-31"))


def evaluate_watchlist_by_period(spark: SparkSession, root: str, periods=PERIODS) -> DataFrame:
    """The watchlist evaluation within each inclusive date range, from that range's bars and market
    data alone."""
    out = None
    for start, end in periods:
        context = tables.read_context_series(spark, root).where(F.col("obs_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        built = feat.bar_features(_watchlist_panel(spark, root, start, end), market_context(context))
        part = models.evaluate(cut_lineage(built)).select(
            F.lit(start).cast("date").alias("start_date"), F.lit(end).cast("date").alias("end_date"), *REPORT_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def write_performance_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the watchlist report as CSV and return it read back from the file."""
    perf = models.evaluate(_watchlist_features(spark, root))
    path = new_table_path(spark, "watchlist_report")
    write_report(perf, path)
    return read_report(spark, path)


def evaluate_watchlist_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Honest next-day evaluation: no look-ahead features, time-ordered split."""
    features = _watchlist_features(spark, root, forecast=True)
    names = feat.feature_names()
    return models.evaluate(features, names, "price_rise_next", split="chronological")


def _listed_lines(lines: DataFrame, symbols: DataFrame) -> DataFrame:
    universe = match(file_tickers(lines), symbols)
    return lines.join(universe, file_ticker(lines["file_name"]) == universe["ticker"], "left_semi")


def _file_panel(spark: SparkSession, root: str) -> DataFrame:
    lines = tables.read_price_file_lines(spark, root)
    panel, _ = parse_price_lines(_listed_lines(lines, union_symbols(tables.read_listings(spark, root))))
    return panel


def _file_features(spark: SparkSession, root: str) -> DataFrame:
    built = feat.file_features(_file_panel(spark, root), _context(spark, root))
    return cut_lineage(built)


def build_file_features(spark: SparkSession, root: str) -> DataFrame:
    return _file_features(spark, root)


def _file_split(spark: SparkSession, root: str) -> DataFrame:
    """Split feature vectors of the listed price files, stored once for both models."""
    names = feat.feature_names(feat.FILE_PRICES, "close_pct_chg")
    features = feat.file_features(_file_panel(spark, root), _context(spark, root))
    return cut_lineage(models.split_vectors(features, names), "split")


def _screen(spark: SparkSession, root: str) -> DataFrame:
    """Unranked (model, ticker) rows of the universe screen, materialised."""
    return _screen_split(_file_split(spark, root))


def _screen_split(split: DataFrame) -> DataFrame:
    logistic = models.logistic_performance(split)
    nearest, _ = models.knn_performance(split)
    return cut_lineage(logistic.unionByName(nearest).select(*REPORT_COLUMNS))


def _ranked_screen(spark: SparkSession, root: str) -> DataFrame:
    return cut_lineage(ranking.leaderboard(ranking.rank_results(_screen(spark, root))))


def screen_universe(spark: SparkSession, root: str) -> DataFrame:
    """Rank every universe result and write the full and top-20 reports as CSV."""
    return _write_screen_reports(spark, _ranked_screen(spark, root))


def screen_price_folder(spark: SparkSession, prices: str, listing_files: list[str], context: DataFrame) -> DataFrame:
    """The universe screen of a folder of CSV price files against exchange listings in CSV files.

    ``context`` holds the market series. Lines that do not parse are written as a quarantine table.
    """
    symbols = union_symbols(*[tables.read_symbols(prepare(spark), path) for path in listing_files])
    lines = cut_lineage(_listed_lines(read_price_folder(spark, prices), symbols), "price_lines")
    panel, bad = parse_price_lines(lines)
    write_table(bad, new_table_path(spark, "file_quarantine"))
    features = feat.file_features(panel, market_context(context))
    split = cut_lineage(models.split_vectors(features, feat.feature_names(feat.FILE_PRICES, "close_pct_chg")), "split")
    return _write_screen_reports(spark, cut_lineage(ranking.leaderboard(ranking.rank_results(_screen_split(split)))))


def _write_screen_reports(spark: SparkSession, board: DataFrame) -> DataFrame:
    full_path = new_table_path(spark, "universe_performance")
    write_report(board.orderBy("position").select(*RANKED_COLUMNS), full_path)
    write_report(ranking.top_n(board).orderBy("position").select(*RANKED_COLUMNS, "position"),
                 new_table_path(spark, "universe_performance_top20"))
    return board.orderBy("position").select(*RANKED_COLUMNS)


def _stored_models(spark: SparkSession, root: str) -> DataFrame:
    """The usable models of the table ``logistic_models``: those whose intercept and as many coefficients as
    there are features are finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    width = len(feat.feature_names())
    return tables.read_table(spark, root, "logistic_models").where(
        number(F.col("intercept")) & (F.size("coefficients") == width) & F.forall("coefficients", number)).select(
        "ticker", "intercept", "coefficients")


def evaluate_with_stored_models(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist and universe reports with the stored models in place of fitted ones."""
    stored = _stored_models(spark, root)

    def report(split: DataFrame) -> DataFrame:
        nearest, _ = models.knn_performance(split)
        scored = models.performance_table(models.logistic_predictions(split, stored), models.LOGISTIC)
        return cut_lineage(scored.unionByName(nearest).select(*REPORT_COLUMNS))

    watchlist = report(cut_lineage(models.split_vectors(_watchlist_features(spark, root)), "split")).withColumns(
        {name: F.lit(None).cast("int") for name in ("model_rank", "model_rank_overall")})
    universe = ranking.rank_results(report(_file_split(spark, root)))
    return watchlist.select(F.lit("watchlist").alias("report"), *RANKED_COLUMNS).unionByName(
        universe.select(F.lit("universe").alias("report"), *RANKED_COLUMNS))


def evaluate_universe_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Next-day evaluation of every listed ticker with a price file: no look-ahead, time-ordered split,
    ranked like the screen and written as CSV."""
    panel = _file_panel(spark, root).withColumnsRenamed({c: f"adj_{c}" for c in feat.FILE_PRICES})
    features = cut_lineage(feat.forecast_features(panel, _context(spark, root)))
    perf = cut_lineage(models.evaluate(features, feat.feature_names(), "price_rise_next", split="chronological"))
    ranked = cut_lineage(ranking.rank_results(perf)).select(*RANKED_COLUMNS)
    write_report(ranked, new_table_path(spark, "universe_next_day"))
    return ranked


def filter_model_results(spark: SparkSession, root: str, model: str = "KNN") -> DataFrame:
    return ranking.filter_model(_screen(spark, root), model)


def rank_overall(spark: SparkSession, root: str) -> DataFrame:
    return ranking.rank_overall(_screen(spark, root)).select(
        "model", "ticker", "f1", "auc", "model_rank_overall")


def rank_within_model(spark: SparkSession, root: str) -> DataFrame:
    return ranking.rank_within_model(_screen(spark, root)).select("model", "ticker", "f1", "auc", "model_rank")


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return _ranked_screen(spark, root).select(
        "model", "ticker", "f1", "auc", "model_rank", "model_rank_overall", "position")


def top20_models(spark: SparkSession, root: str) -> DataFrame:
    top = ranking.top_n(_ranked_screen(spark, root)).select(*RANKED_COLUMNS, "position")
    write_report(top, new_table_path(spark, "top20_models"))
    return top


def overall_top20(spark: SparkSession, root: str) -> DataFrame:
    return ranking.overall_top_n(_ranked_screen(spark, root)).select(*RANKED_COLUMNS)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    rows = _screen(spark, root)
    lg = rows.where(F.col("model") == models.LOGISTIC).select(
        "ticker", F.col("f1").alias("logistic_f1"), F.col("auc").alias("logistic_auc"))
    kn = rows.where(F.col("model") == models.KNN).select(
        "ticker", F.col("f1").alias("knn_f1"), F.col("auc").alias("knn_auc"))
    both = lg.join(kn, "ticker")
    lf, la, kf, ka = (F.col(c) for c in ("logistic_f1", "logistic_auc", "knn_f1", "knn_auc"))
    winner = (F.when(lf > kf, models.LOGISTIC).when(kf > lf, models.KNN)
              .when(la > ka, models.LOGISTIC).when(ka > la, models.KNN).otherwise("tie"))
    return both.select("ticker", "logistic_f1", "logistic_auc", "knn_f1", "knn_auc",
                       (lf - kf).alias("f1_gap"), winner.alias("winner"))


def best_k_distribution(spark: SparkSession, root: str) -> DataFrame:
    _, best = models.knn_performance(_file_split(spark, root))
    return best.groupBy("best_k").agg(F.count(F.lit(1)).cast("bigint").alias("n_tickers"))


def degenerate_ticker_status(spark: SparkSession, root: str) -> DataFrame:
    """For every matched universe ticker: can it be modelled, and if not, why not."""
    universe = match_universe(spark, root)
    split = _file_split(spark, root)
    sizes = split.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("is_test")).alias("n_train"),
        F.count_distinct(F.when(~F.col("is_test"), F.col("label"))).alias("train_classes"))
    _, best = models.knn_performance(split)
    rows = universe.join(sizes, "ticker", "left").join(best, "ticker", "left")
    status = (F.when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, "no_feature_rows")
              .when(F.col("train_classes") == 1, "one_class")
              .when(F.col("n_train") < knn.MAX_K, "few_train_rows")
              .when(F.col("best_k").isNull(), "no_k_accepted")
              .otherwise("ok"))
    return rows.select("ticker", status.alias("status"),
                       F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"))


# Forecasting ---------------------------------------------------------------------------------


def forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ticker's close will rise on the bar after its last one."""
    return forecasting.forecast_next_day(_forecast_features(spark, root, keep_last=True))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecasts with a model refitted every month, against holding the ticker."""
    return forecasting.walk_forward_backtest(_forecast_features(spark, root), _panel(spark, root, ["adj_close"]))


def top_picks_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each day the ten tickers with the highest stored-model scores, against holding all of them."""
    return forecasting.top_picks_backtest(_forecast_features(spark, root), _stored_models(spark, root), _panel(spark, root, ["adj_close"]))


def evaluate_pooled_model(spark: SparkSession, root: str) -> DataFrame:
    """One next-day model for all tickers, tested on the latest days."""
    return forecasting.evaluate_pooled_model(_forecast_features(spark, root))


def boosted_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecasts by boosted trees, which can use combinations of features."""
    return forecasting.boosted_direction_model(_forecast_features(spark, root))


def purged_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """The pooled model's regularisation, chosen over time folds that share no prices."""
    return cross_validation.purged_cross_validation(_forecast_features(spark, root), _panel(spark, root, []))


# Incremental and streaming -------------------------------------------------------------------


def stream_current_bars(spark: SparkSession, root: str) -> DataFrame:
    from tickframe.streaming.current_bars import run_current_bars
    return run_current_bars(spark, tables.table_path(root, "bars"))


def stream_daily_load_stats(spark: SparkSession, root: str) -> DataFrame:
    from tickframe.streaming.load_stats import run_daily_load_stats
    return run_daily_load_stats(spark, tables.table_path(root, "bars"))


def stream_latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    from tickframe.streaming.latest_indicators import run_latest_indicators
    return run_latest_indicators(spark, tables.table_path(root, "bars"))


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """The quick technical snapshot: every ticker's latest moving averages and RSI."""
    prepare(spark)
    return latest_indicators(spark, root)
