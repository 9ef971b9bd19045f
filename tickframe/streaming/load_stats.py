"""Streaming count of bar versions loaded per UTC day, tolerant of out-of-order arrival.

Versions are deduplicated by bar_id into a log partitioned by load month (a re-sent copy has the
same bar_id and load time, so it can only collide within its own month). For every month a
batch touches, its days' counts are recomputed from that log and its partition of the stats
table is overwritten. A late row simply touches an old month again; nothing is dropped, and a
replayed batch recomputes the same numbers.

A batch may span decades. Its rows are gathered by month before they are written, so that there
are a few files a month, not one for each task and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.plans.store import path_exists, write_partitioned
from tickframe.session import cut_lineage, new_table_path
from tickframe.streaming.common import bar_stream, run_batches

LATE_AFTER_DAYS = 3
VERSION_SCHEMA = T.StructType([T.StructField("bar_id", T.LongType()), T.StructField("ticker", T.StringType()),
                               T.StructField("date", T.DateType()), T.StructField("load_day", T.DateType()),
                               T.StructField("load_month", T.DateType())])
STATS_SCHEMA = T.StructType([T.StructField("n_versions", T.LongType()), T.StructField("n_tickers", T.LongType()),
                             T.StructField("n_late", T.LongType()), T.StructField("load_day", T.DateType()),
                             T.StructField("load_month", T.DateType())])
STATS_COLUMNS = ["load_day", "n_versions", "n_tickers", "n_late"]


def day_stats(versions: DataFrame) -> DataFrame:
    """Per load day: versions, distinct tickers, and versions more than 3 days late."""
    return versions.groupBy("load_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.count_distinct("ticker").cast("bigint").alias("n_tickers"),
        F.count_if(F.datediff("load_day", "date") > LATE_AFTER_DAYS).cast("bigint").alias("n_late"),
    )


def apply_batch(spark: SparkSession, batch: DataFrame, log_path: str, stats_path: str) -> None:
    month = F.trunc("load_day", "month")
    rows = cut_lineage(batch.select("bar_id", "ticker", "date", F.to_date("loaded_at").alias("load_day"))
                       .dropDuplicates(["bar_id"]).withColumn("load_month", month))
    months = cut_lineage(rows.select("load_month").distinct())
    if months.isEmpty():
        return
    if path_exists(spark, log_path):
        seen = spark.read.schema(VERSION_SCHEMA).parquet(log_path).join(F.broadcast(months), "load_month", "left_semi")
        new = cut_lineage(rows.join(seen.select("bar_id"), "bar_id", "left_anti"))
    else:
        new = rows
    # Months with very many versions are split over several tasks.
    new.hint("rebalance", "load_month").write.mode("append").partitionBy("load_month").parquet(log_path)
    log = spark.read.schema(VERSION_SCHEMA).parquet(log_path).join(F.broadcast(months), "load_month", "left_semi")
    write_partitioned(cut_lineage(day_stats(log).withColumn("load_month", month)), stats_path, by="load_month", cluster=True)


def run_daily_load_stats(spark: SparkSession, source: str, root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Drain the stream of versions under ``source``; return the per-day stats table."""
    root = root or new_table_path(spark, "stream_load_stats")
    log_path, stats_path = f"{root}/versions", f"{root}/stats"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, log_path, stats_path)

    run_batches(bar_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    return spark.read.schema(STATS_SCHEMA).parquet(stats_path).select(*STATS_COLUMNS)
