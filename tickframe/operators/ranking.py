"""Positions of results under a total order, without moving the table into one task.

A global ``row_number()`` window runs in a single partition. Instead the rows are range
partitioned on the sort key and stored with their partition's number; a tiny per-partition count
table (one row per partition) gives each partition its starting offset, and the position is the
offset plus the row number within the partition. Counting and numbering both read the stored copy:
range bounds are sampled anew whenever rows are partitioned, so two runs would not fit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import cut_lineage

MODEL_ORDER = ["Logistic_reg", "KNN"]


def _ordering(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: list[Column | str], out: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row under ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _ordering(order)
    parts = cut_lineage(df.repartitionByRange(n, *keys).withColumn("__part", F.spark_partition_id()), "ranges")
    counts = parts.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__cnt").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(*keys))
    ranked = parts.join(F.broadcast(offsets.select("__part", "__off")), "__part")
    return ranked.withColumn(out, (F.col("__off") + local).cast("int")).drop("__part", "__off")


def rank_overall(perf: DataFrame) -> DataFrame:
    """``model_rank_overall``: position by f1 desc, auc desc, then model and ticker ascending."""
    order = [F.col("f1").desc(), F.col("auc").desc(), F.col("model").asc(), F.col("ticker").asc()]
    return global_position(perf, order, "model_rank_overall")


def rank_within_model(perf: DataFrame) -> DataFrame:
    """``model_rank``: the same position within each model (ties by ticker).

    Computed as the global position under (model, f1 desc, auc desc, ticker) minus the
    number of rows of the models sorted before it, so no model's rows gather in one task.
    """
    order = [F.col("model").asc(), F.col("f1").desc(), F.col("auc").desc(), F.col("ticker").asc()]
    ranked = global_position(perf, order, "__pos")
    starts = ranked.groupBy("model").agg(F.min("__pos").alias("__start"))
    return (ranked.join(F.broadcast(starts), "model")
            .withColumn("model_rank", (F.col("__pos") - F.col("__start") + 1).cast("int"))
            .drop("__pos", "__start"))


def rank_results(perf: DataFrame) -> DataFrame:
    """Both ranks on every (model, ticker) row."""
    return rank_within_model(rank_overall(perf))


def model_order(model: Column) -> Column:
    """Logistic rows first, then nearest-neighbour rows, then any other model by name."""
    expr = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(model == name, F.lit(i)).otherwise(expr)
    return expr


def leaderboard(ranked: DataFrame) -> DataFrame:
    """``position``: logistic rows in model_rank order, then KNN rows in model_rank order."""
    sizes = ranked.groupBy("model").agg(F.count(F.lit(1)).alias("__size")).withColumn(
        "__ord", model_order(F.col("model")))
    before = sizes.withColumn("__before", F.coalesce(F.sum("__size").over(
        Window.orderBy("__ord", "model").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranked.join(F.broadcast(before.select("model", "__before")), "model")
            .withColumn("position", (F.col("__before") + F.col("model_rank")).cast("int"))
            .drop("__before"))


def top_n(board: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` leaderboard rows (the report's top list: best logistic models first)."""
    return board.where(F.col("position") <= n)


def overall_top_n(ranked: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best rows across both models by overall rank."""
    return ranked.where(F.col("model_rank_overall") <= n)


def filter_model(perf: DataFrame, model: str) -> DataFrame:
    """Rows of one model, matched exactly."""
    return perf.where(F.col("model") == F.lit(model))
