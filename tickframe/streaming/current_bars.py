"""Keep the current daily panel up to date while bar versions stream in.

Each micro-batch is upserted into the panel table by (ticker, date): a version replaces the
stored bar only when it is newer, so late or re-sent versions never overwrite newer ones and
no watermark is needed (none may drop a version). Restarting from the checkpoint replays at
most the unfinished batch, which the upsert absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans.store import read_panel, upsert_versions
from tickframe.session import new_table_path
from tickframe.streaming.common import bar_stream, run_batches


def current_bars_stream(spark: SparkSession, source: str, panel_path: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_versions(batch.sparkSession, batch, panel_path)

    return run_batches(bar_stream(spark, source, files_per_batch), upsert, checkpoint, available_now)


def run_current_bars(spark: SparkSession, source: str, root: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Drain the stream of versions under ``source`` into a panel table and return the table."""
    root = root or new_table_path(spark, "stream_current_bars")
    current_bars_stream(spark, source, f"{root}/panel", f"{root}/checkpoint", files_per_batch)
    return read_panel(spark, f"{root}/panel")
