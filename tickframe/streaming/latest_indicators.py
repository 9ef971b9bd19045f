"""Keep each ticker's latest moving averages and RSI current as bar versions stream in.

A batch is upserted into the current panel; because scaling spans a ticker's whole history,
every ticker in the batch gets its snapshot recomputed from its full panel, and only those tickers'
partitions of the snapshot table are rewritten. A batch that failed half-way and is replayed finds
its panel rows in place, but still brings the snapshot up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickframe.operators.indicators import latest_snapshot
from tickframe.operators.scaling import minmax_by_group
from tickframe.plans.store import read_panel, rows_of, upsert_versions, write_partitioned
from tickframe.session import cut_lineage, new_table_path
from tickframe.streaming.common import bar_stream, run_batches

SNAPSHOT_COLUMNS = ["ticker", "date", "sma_5", "sma_20", "sma_100", "rsi"]
SNAPSHOT_SCHEMA = T.StructType([T.StructField("date", T.DateType())]
                               + [T.StructField(c, T.DoubleType()) for c in SNAPSHOT_COLUMNS[2:]]
                               + [T.StructField("ticker", T.StringType())])


def snapshot(panel: DataFrame) -> DataFrame:
    """Latest indicators of every ticker in ``panel`` on its scaled adjusted close."""
    scaled = minmax_by_group(panel.select("ticker", "date", "adj_close"), ["adj_close"])
    return latest_snapshot(scaled, "adj_close")


def run_latest_indicators(spark: SparkSession, source: str, root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Drain the stream of versions under ``source``; return the snapshot table."""
    root = root or new_table_path(spark, "stream_latest_indicators")
    panel_path, snap_path = f"{root}/panel", f"{root}/snapshot"

    def handle(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        tickers = cut_lineage(batch.select("ticker").distinct())
        if tickers.isEmpty():
            return
        upsert_versions(session, batch, panel_path)
        panel = rows_of(read_panel(session, panel_path), tickers)
        write_partitioned(cut_lineage(snapshot(panel).select(*SNAPSHOT_COLUMNS)), snap_path, cluster=True)

    run_batches(bar_stream(spark, source, files_per_batch), handle, f"{root}/checkpoint")
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snap_path).select(*SNAPSHOT_COLUMNS)
