"""Incremental refresh of the written feature table as new bar versions arrive.

Scaling spans each ticker's whole history, so a new version can change every feature row of
its ticker, but nothing of any other ticker (the market context does not depend on bars).
A refresh therefore upserts the versions into the current panel, recomputes the features of
exactly the tickers whose panel rows changed, and overwrites only their partitions of the
feature table. Tickers without new versions keep their files; a refresh without new versions
writes no features.

Tickers are noted as open before anything changes. A refresh reads the panel of the open tickers only:
those of its own versions and those that a failure left behind.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.versions import ADJUSTED_COLUMNS
from tickframe.plans.features import bar_features, feature_names
from tickframe.plans.store import path_exists, read_features, read_panel, rows_of, upsert_versions, write_partitioned
from tickframe.session import cut_lineage, new_table_path

FEATURE_TABLE_COLUMNS = ["ticker", "date", *feature_names(), "price_rise"]
STATUS_SCHEMA = "ticker string, version string, n_rows long, step long"
OPEN_SCHEMA = "ticker string, done boolean, step long"


@dataclass
class FeatureStore:
    spark: SparkSession
    context: DataFrame
    panel_path: str
    feature_path: str
    status_path: str

    @classmethod
    def create(cls, spark: SparkSession, context: DataFrame, root: str | None = None) -> "FeatureStore":
        """A store under ``root`` (default: a fresh folder in the checkpoint folder)."""
        root = root or new_table_path(spark, "feature_store")
        return cls(spark, cut_lineage(context), f"{root}/current_bars", f"{root}/features", f"{root}/status")

    def _status(self) -> DataFrame:
        """(ticker, version, n_rows): what each ticker's features were last built from, and how many there are."""
        if not path_exists(self.spark, self.status_path):
            return self.spark.createDataFrame([], STATUS_SCHEMA).drop("step")
        log = self.spark.read.schema(STATUS_SCHEMA).parquet(self.status_path)
        return log.groupBy("ticker").agg(F.max_by(F.struct("version", "n_rows"), "step").alias("s")).select("ticker", "s.*")

    def _note_open(self, tickers: DataFrame, done: bool) -> None:
        """Note ``tickers`` as open, or that all noted so far are done."""
        tickers.select("ticker", F.lit(done).alias("done"), F.lit(time.time_ns()).alias("step")).coalesce(1).write.mode(
            "append").parquet(f"{self.status_path}_open")

    def _open(self) -> DataFrame:
        log = self.spark.read.schema(OPEN_SCHEMA).parquet(f"{self.status_path}_open")
        last = log.where("done").agg(F.max("step")).first()[0] or 0
        return log.where(~F.col("done") & (F.col("step") > last)).select("ticker").distinct()

    def refresh(self, versions: DataFrame) -> int:
        """Apply new bar versions; returns the number of tickers whose features were rebuilt.

        The status is written last. After a failure at any step, the tickers stay open; the next refresh
        finds their panel version and status apart and rebuilds them.
        """
        self._note_open(versions.select("ticker").distinct(), done=False)
        upsert_versions(self.spark, versions, self.panel_path)
        rebuilt = self._rebuild(rows_of(self.panel(), self._open()))
        self._note_open(self.spark.range(1).select(F.lit(None).cast("string").alias("ticker")), done=True)
        return rebuilt

    def _rebuild(self, bars_of_open: DataFrame) -> int:
        bars = F.sum(F.xxhash64("date", "bar_id", "loaded_at").cast("decimal(38,0)")).cast("string")
        current = bars_of_open.groupBy("ticker").agg(bars.alias("now"))
        stale = cut_lineage(current.join(self._status(), "ticker", "left").where(
            ~F.col("now").eqNullSafe(F.col("version"))).select("ticker", "now"), "stale")
        if stale.isEmpty():
            return 0
        panel = rows_of(bars_of_open, stale)
        # The features come out ticker by ticker and are written as they are, once. Their step tells them from
        # files of tickers that have lost all their rows.
        step = time.time_ns()
        rebuilt = bar_features(panel.select("ticker", "date", *ADJUSTED_COLUMNS), self.context)
        write_partitioned(rebuilt.select(*FEATURE_TABLE_COLUMNS, F.lit(step).alias("step")), self.feature_path)
        written = self.spark.read.schema("step long, ticker string").parquet(self.feature_path).where(F.col("step") == step)
        sizes = written.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
        stale.join(sizes, "ticker", "left").select(
            "ticker", F.col("now").alias("version"), F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
            F.lit(step).alias("step")).coalesce(1).write.mode("append").parquet(self.status_path)
        return stale.count()

    def features(self) -> DataFrame:
        """The feature table. Files of tickers that have lost all their rows are passed over."""
        written = read_features(self.spark, self.feature_path, FEATURE_TABLE_COLUMNS)
        return written.join(F.broadcast(self._status().where("n_rows > 0").select("ticker")), "ticker", "left_semi")

    def panel(self) -> DataFrame:
        return read_panel(self.spark, self.panel_path)
