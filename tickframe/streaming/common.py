"""Shared plumbing of the streaming jobs: a parquet folder of bar versions read as a stream.

Every streaming job writes through ``foreachBatch`` into tables whose updates are idempotent
(an upsert keyed by (ticker, date), or a recomputation of the affected keys), so a batch
replayed after a failure or restart changes nothing that was already applied. Together with
the query checkpoint this gives exactly-once results without a transactional sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def bar_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Bar versions arriving as parquet files under ``source`` (a file or a folder)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = _split_file(spark, source)
    if name is not None:
        # A stream source must be a folder: watch the file's folder for that one name.
        reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder)
    return reader.parquet(source)


def _split_file(spark: SparkSession, source: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return path.getParent().toString(), path.getName()
    return source, None


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True):
    """Run ``handle`` on every micro-batch until the source is drained (``available_now``), or
    start it continuously. Progress is kept in ``checkpoint``; returns the query."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
