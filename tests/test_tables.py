"""Written tables: upserts, incremental refresh, reports, price files and ranking."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tickframe import jobs
from tickframe.operators import ranking
from tickframe.operators.versions import merge_bar_versions
from tickframe.plans.refresh import FeatureStore
from tickframe.plans.reports import read_report, write_report
from tickframe.operators.market import market_context
from tickframe.sources import tables
from tickframe.sources.price_files import parse_price_lines, read_price_folder


def key_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_refresh_equals_full_build(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bars = tables.read_bars(spark, root)
    ctx = market_context(tables.read_context_series(spark, root))
    store = FeatureStore.create(spark, ctx)
    cut = bars.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    store.refresh(bars.where(F.unix_micros("loaded_at") < cut))
    files_before = {}
    for d in os.listdir(store.feature_path):
        if d.startswith("ticker="):
            files_before[d] = sorted(os.listdir(os.path.join(store.feature_path, d)))
    store.refresh(bars)
    full = jobs.build_bar_features(spark, root)
    cols = full.columns
    assert key_rows(store.features(), cols) == key_rows(full, cols)
    assert store.refresh(bars) == 0
    new_tickers = {r.ticker for r in bars.where(F.unix_micros("loaded_at") >= cut).select("ticker").distinct().collect()}
    for d, files in files_before.items():
        if d[len("ticker="):] not in new_tickers:
            assert sorted(os.listdir(os.path.join(store.feature_path, d))) == files


def test_report_round_trip_is_exact(spark, scratch_dir):
    rows = [("KNN", 7, "A B", [[1, 2], [3, 4]], [0.0, 0.1 + 0.2, 1.0], [0.0, 1 / 3, 1.0], 0.123456789012345,
             2 / 3, 100 / 7, 0.0, 55.5, 1e-17, 0.9999999999999998),
            ("Logistic_reg", None, "Z", [[0, 0], [5, 5]], [0.0, None, 1.0], [0.0, 1.0], None, 0.0, 50.0,
             100.0, 50.0, 0.5, 0.16782134274394334)]
    schema = ("model string, best_hyperparameter int, ticker string, confusion_matrix array<array<bigint>>, "
              "fpr array<double>, tpr array<double>, auc double, f1 double, accuracy double, precision double, "
              "recall double, ks_stat double, ks_pvalue double")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "report")
    write_report(df, path)
    text = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0].startswith("model,best_hyperparameter,ticker,confusion_matrix")
    back = read_report(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_price_folder_files_in_any_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "prices")
    os.makedirs(folder)
    header = "date,open,high,low,close,volume"
    oldest = [header, "2020-01-02,1,2,0.5,1.5,100", "2020-01-03,1.5,2,1,1.8,N/A", "2020-01-06,2,3,1,2,"]
    with open(os.path.join(folder, "BRK.B.csv"), "w", newline="") as f:
        f.write("\r\n".join([header] + oldest[:0:-1]) + "\r\n")       # newest first, CRLF
    with open(os.path.join(folder, "XY.csv"), "w") as f:
        # made-up rows for the test: a disclaimer, a cut-off line, a bad date and a repeat
        f.write("\n".join(oldest + ["# disclaimer", "2020-01-07,1,2", "2020-02-30,1,1,1,1,1",
                                    "2020-01-06,9,9,9,9,9", ""]) + "\n")
    lines = read_price_folder(spark, folder)
    panel, bad = parse_price_lines(lines)
    got = {(r.ticker, str(r.date)): (r.close, r.volume) for r in panel.collect()}
    assert got[("BRK.B", "2020-01-03")] == (1.8, None)
    assert got[("BRK.B", "2020-01-06")] == (2.0, None)
    assert got[("XY", "2020-01-06")] == (9.0, 9.0)          # the later line wins
    assert len(got) == 6
    assert sorted(r.line for r in bad.collect()) == ["2020-01-07,1,2", "2020-02-30,1,1,1,1,1"]


def test_ranking_laws_and_logistic_top_list(spark):
    rows = []
    for i in range(25):
        rows.append(("Logistic_reg", f"T{i:02d}", 0.5 + i / 100, 0.5))
        rows.append(("KNN", f"T{i:02d}", 0.4 + i / 100 if i != 3 else 0.99, 0.6))
    rows.append(("KNN", "TIE", 0.79 / 0.88 * 0.88 / 0.88, 0.1))
    df = spark.createDataFrame(rows, "model string, ticker string, f1 double, auc double")
    board = ranking.leaderboard(ranking.rank_results(df)).toPandas()
    ordered = board.sort_values(["f1", "auc", "model", "ticker"], ascending=[False, False, True, True])
    assert ordered.model_rank_overall.tolist() == list(range(1, len(board) + 1))
    for m, g in board.groupby("model"):
        g = g.sort_values(["f1", "auc", "ticker"], ascending=[False, False, True])
        assert g.model_rank.tolist() == list(range(1, len(g) + 1))
    top = board[board.position <= 20]
    assert len(top) == 20 and set(top.model) == {"Logistic_reg"}
    assert board.loc[board.model_rank_overall == 1, "model"].item() == "KNN"


def test_read_symbols_keeps_symbols_exactly(spark, scratch_dir):
    from tickframe.sources.tables import read_symbols
    path = os.path.join(scratch_dir, "nasdaq.csv")
    with open(path, "w") as f:
        f.write('Symbol,Name,LastSale\nABCD,"Abc, Inc.",1.5\nABCD ,Trailing,2\nabcd,Lower,3\nABCD,"Abc, Inc.",1.5\n')
    assert [r.symbol for r in read_symbols(spark, path).collect()] == ["ABCD", "ABCD ", "abcd", "ABCD"]


def test_minmax_global_and_rate_fraction(spark):
    from tickframe.operators.scaling import minmax_global, rate_to_fraction
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, None), (4, float("nan")), (5, 6.0)], "i int, v double")
    got = [r.v for r in minmax_global(df, ["v"]).orderBy("i").collect()]
    assert got == [0.0, 0.5, None, None, 1.0]
    pct = df.select(rate_to_fraction("v").alias("v"))
    scaled = [r.v for r in minmax_global(pct, ["v"]).collect()]
    assert scaled[2] is None and scaled[3] is None
    assert [scaled[i] for i in (0, 1, 4)] == pytest.approx([0.0, 0.5, 1.0], abs=1e-15)


def test_ranks_have_no_gaps_or_repeats_in_large_results_from_several_files(spark, scratch_dir):
    spark.range(100_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, "KNN").otherwise("Logistic_reg").alias("model"), F.concat(F.lit("T"), "id").alias("ticker"),
        (F.pmod(F.xxhash64("id"), F.lit(997)) / 997).alias("f1"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(89)) / 89).alias("auc"),
        F.array(F.lit(0.0), F.rand(1), F.lit(1.0)).alias("fpr")).write.parquet(f"{scratch_dir}/results")
    board = ranking.leaderboard(ranking.rank_results(spark.read.parquet(f"{scratch_dir}/results")))
    for name in ("model_rank_overall", "position"):
        assert tuple(board.agg(F.min(name), F.max(name), F.count_distinct(name)).first()) == (1, 100_000, 100_000)
    assert ranking.top_n(board).count() == 20 and ranking.overall_top_n(board).count() == 20


def test_report_keeps_white_space_around_tickers(spark, scratch_dir):
    rows = spark.createDataFrame([("KNN", " A "), ("KNN", "XCBZ ")], "model string, ticker string")
    write_report(rows, f"{scratch_dir}/report")
    assert sorted(r.ticker for r in read_report(spark, f"{scratch_dir}/report", ["model", "ticker"]).collect()) == [" A ", "XCBZ "]


def test_refresh_recovers_from_a_failed_write_and_forgets_lost_rows(spark, data_dir, monkeypatch):
    from tickframe.plans import refresh
    bars = tables.read_bars(spark, f"{data_dir}/sf0.001")
    one = bars.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first().ticker
    bars = bars.where(F.col("ticker") == one)
    store = FeatureStore.create(spark, market_context(tables.read_context_series(spark, f"{data_dir}/sf0.001")))

    def fail(*_args, **_kwargs):
        raise OSError("disk full")
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "write_partitioned", fail)
        with pytest.raises(OSError):
            store.refresh(bars)
    assert store.refresh(bars) == 1 and store.features().count() > 0
    assert store.refresh(bars) == 0
    # A restatement makes the volume constant, so it has no scale and no feature row is complete.
    restated = bars.withColumns({"adj_volume": F.lit(5.0), "loaded_at": F.lit("2100-01-01").cast("timestamp")})
    assert store.refresh(restated) == 1 and store.features().count() == 0


def test_price_lines_are_judged_before_they_are_split(spark):
    lines = ["date,open,high,low,close,volume", "2020-01-02,1,.5,-2.,3e1,null", "2020-01-03,1,2,3,4", "2020-02-30,1,2,3,4,5", "2020-01-06,1,2,3,4,x", "2020-01-07,,N/A,+3,4,5\r"]
    panel, bad = parse_price_lines(spark.createDataFrame([("A.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string"))
    rows = panel.orderBy("date").collect()
    assert [tuple(r)[2:] for r in rows] == [(1.0, 0.5, -2.0, 30.0, None), (None, None, 3.0, 4.0, 5.0)]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5]
    filters = [line for line in panel._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("split(" in line for line in filters)
