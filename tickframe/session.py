"""Session helpers: building a session and finding the shared folder for written tables.

Jobs that write tables or cut lineage put their output under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster (HDFS, S3, ...);
the session only falls back to a fresh local folder when nothing is configured, which is the
case for ad-hoc local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows that go to a Python worker together. Texts and vectors are long, and the JVM and the worker each hold a batch.
ROWS_IN_A_BATCH = 2000


def build_session(master: str | None = None, app_name: str = "tickframe", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is pinned because bar versions are compared by their UTC load day; partition type
    inference is off because ticker partition values such as ``1234`` must stay strings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs on a session someone else built."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_IN_A_BATCH))
    shared_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (grouped maps call into it).

    The package is zipped once per Spark application into a fresh temporary folder and added
    with ``addPyFile``, so jobs work whatever the workers' working directory or path is.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tickframe-pkg-"), "tickframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a fresh local folder only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tickframe-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for a table written by one run of a job."""
    return f"{shared_dir(spark)}/tickframe/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as parquet in the shared checkpoint folder and read it back, so a lost
    executor never forces recomputation of the upstream plan. Parquet keeps the data columnar
    and compressed, which is much cheaper than an RDD checkpoint of rows."""
    spark = df.sparkSession
    path = new_table_path(spark, f"lineage/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of a named parquet table in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")
