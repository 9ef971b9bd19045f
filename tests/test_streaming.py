"""Streaming jobs over bar versions arriving in several files, with a restart in between."""

import os

from pyspark.sql import functions as F

from tickframe import jobs
from tickframe.operators.versions import merge_bar_versions
from tickframe.sources import tables
from tickframe.streaming.latest_indicators import run_latest_indicators
from tickframe.streaming.load_stats import run_daily_load_stats


def write_parts(bars, folder, parts, start=0):
    """Write the versions as ``parts`` files in a scrambled order (newest versions first)."""
    scrambled = bars.withColumn("__part", F.pmod(F.xxhash64("bar_id", "loaded_at"), F.lit(parts)))
    for i in range(parts):
        (scrambled.where(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part_{start + i}")))


def sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_load_stats_and_latest_indicators_match_batch(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    bars = tables.read_bars(spark, root)
    src = os.path.join(scratch_dir, "incoming")
    write_parts(bars.unionByName(bars.limit(100)), src, 3)
    stats = run_daily_load_stats(spark, src + "/*", os.path.join(scratch_dir, "stats"), files_per_batch=1)
    dedup = bars.dropDuplicates(["bar_id"]).withColumn("load_day", F.to_date("loaded_at"))
    want = dedup.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("n_versions"), F.count_distinct("ticker").alias("n_tickers"),
        F.count_if(F.datediff("load_day", "date") > 3).alias("n_late"))
    cols = ["load_day", "n_versions", "n_tickers", "n_late"]
    assert sorted_rows(stats, cols) == sorted_rows(want, cols)
    snap = run_latest_indicators(spark, src + "/*", os.path.join(scratch_dir, "snap"), files_per_batch=1)
    cols = ["ticker", "date", "sma_5", "sma_20", "sma_100", "rsi"]
    assert sorted_rows(snap, cols) == sorted_rows(jobs.latest_indicators(spark, root), cols)


def test_load_stats_write_few_files_however_many_tasks_and_days(spark, data_dir, scratch_dir):
    bars = tables.read_bars(spark, os.path.join(data_dir, "sf0.001"))
    source, root = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "stats")
    bars.repartition(8).write.parquet(source)
    months = run_daily_load_stats(spark, source, root).select(F.trunc("load_day", "month")).distinct().count()
    for table in ("versions", "stats"):
        files = [name for _, _, names in os.walk(os.path.join(root, table)) for name in names if name.endswith(".parquet")]
        assert months <= len(files) <= 2 * months
