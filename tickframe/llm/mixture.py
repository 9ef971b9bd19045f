"""Mixing sources to target weights that change over the course of training.

Every source has a weight schedule over training time 0 to 1. Its integral is the source's share of
the mix; its running integral says how many of the source's words have been asked for by any time.
The documents of a source stand in a fixed random order, so each copy of a document covers a range of
its source's cumulative words, and inverting the demand at the middle of that range gives the time at
which the copy is trained on. The mix is then range-sorted by that time.

Cumulative words over a source of any size come from sums over slices of its order, so that no task
has to see a whole source. All steps are DataFrame operations on ids and sizes; texts stay where they are.

Defined results: null texts and texts without words have size 0 and are never taken; a null source is a source of
its own; rows that share an id, or have none, are planned and taken each by itself. Texts stay whole: the last copy
that a source needs is taken or left, whichever brings its words nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.expressions import WORD, free_name, let
from tickframe.session import cut_lineage, prepare

MOST_COPIES = 3                 # a source gives each of its words this often at most
SLICES = 4096                   # of each source's order
TILT = (1.5, 1.0, 0.5)          # weight at the start, middle and end of training, for the lightest sources


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source_key, source_size, target) from (source_key, source_size, weight).

    Words are shared by weight, but no source gives more than MOST_COPIES times its size; what it
    cannot give goes to the others by weight. With sources ordered by size per weight, the first few
    are the ones at their limit, and the rest share what is left: one row per source, one pass.
    """
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    order = Window.orderBy(limit / F.col("weight"), "source_key")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    fits = sizes.select("*", limit.alias("most"), level.alias("level")).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), F.col("level").alias("is")))).over(every)["is"])
    return fits.select("source_key", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def rotating_weights(sizes: DataFrame) -> DataFrame:
    """(source_key, source_size, weight, schedule): sources by code point weigh 1, 2, 3, 1, ...

    The weight is the mean of the schedule (weights at equal steps of training, linear in between):
    light sources fade out, middling ones stay, heavy ones grow towards the end.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % 3
    shape = [F.when(turn == 0, early).when(turn == 1, 1.0).otherwise(2.0 - early) for early in TILT]
    return sizes.withColumn("weight", turn + 1).withColumn("schedule", F.array(*[(turn + 1) * x for x in shape]))


def training_time(share: Column, schedule: Column) -> Column:
    """The time at which ``share`` of the integral of ``schedule`` is reached."""
    steps = F.size(schedule) - 1

    def solve(area: Column) -> Column:
        # Walk over the pieces until the wanted area ends in one, then solve its quadratic.
        start = F.struct(area.alias("left"), F.lit(None).cast("double").alias("time"))

        def piece(state: Column, i: Column) -> Column:
            a, b = F.get(schedule, i), F.get(schedule, i + 1)
            left = F.greatest(state["left"], F.lit(0.0))
            inside = F.try_divide(2 * left, a + F.sqrt(F.greatest(a * a + 2 * left * (b - a), F.lit(0.0))))
            found = F.when(left <= (a + b) / 2, (i + F.coalesce(inside, F.lit(0.0))) / steps)
            return F.struct((state["left"] - (a + b) / 2).alias("left"), F.coalesce(state["time"], found).alias("time"))

        return F.coalesce(F.aggregate(F.sequence(F.lit(0), steps - 1), start, piece)["time"], F.lit(1.0))

    whole = F.aggregate(F.sequence(F.lit(0), steps - 1), F.lit(0.0), lambda s, i: s + (F.get(schedule, i) + F.get(schedule, i + 1)) / 2)
    return let(share * whole, solve)


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=rotating_weights) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's words in the mix), taken
    (the document's words in the mix), copies, an array of struct(taken, time), and content, a hash that
    tells rows with the same doc_id apart.

    ``weights`` adds weight and schedule to a table of source_key and source_size.
    """
    prepare(docs.sparkSession)
    key = F.when(F.col(source_col).isNull(), F.struct(F.lit(1).alias("missing"), F.lit("").alias("name"))).otherwise(
        F.struct(F.lit(0).alias("missing"), F.col(source_col).cast("string").alias("name")))
    order = F.xxhash64(F.col(id_col), F.lit(3))
    sized = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), key.alias("source_key"), word_count(F.col(text_col)).alias("size"),
                                    F.xxhash64(text_col, source_col).alias("content"),
                                    order.alias("order"), F.pmod(F.shiftright(order, 40), F.lit(SLICES)).alias("slice")), "sizes")

    slices = sized.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    sources = cut_lineage(weights(sources), "sources")
    sources = sources.select("source_key", "schedule").join(source_targets(sources), "source_key")
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).join(sources, "source_key")
    inside = Window.partitionBy("source_key", "slice").orderBy("order", "doc_id", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("end", F.sum("size").over(inside)).join(offsets, ["source_key", "slice"]).withColumn(
        "start", F.col("slice_start") + F.col("end") - F.col("size"))

    def copy(i: Column) -> Column:
        start = F.col("start") + i * F.col("source_size")
        taken = F.when(start + F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(F.lit(0).cast("long"))
        return F.struct(taken.alias("taken"), training_time(F.try_divide(start + taken / 2, F.col("target")), F.col("schedule")).alias("time"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)), copy), lambda c: c["taken"] > 0)
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"), "content").select(
        "doc_id", "size", "source_size", "target", F.coalesce(F.aggregate("copies", F.lit(0).cast("long"), lambda s, c: s + c["taken"]), F.lit(0)).alias("taken"), "copies", "content")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table, in order of each document's first use in training."""
    plan = plan_mix(prepare(spark).read.parquet(f"{folder}/documents.parquet")).drop("content").withColumn("time", F.array_min("copies.time"))
    return plan.repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id")


def mix(spark, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as a training set: one row per copy of a document, in training order, columns as before.
    """
    # Rows without an id are told apart by what they say, rows that share one by their place among them.
    content = F.xxhash64(docs["text"], docs["source"])
    plan = plan_mix(docs).groupBy(F.col("doc_id").alias("mixed_id"), F.when(F.col("doc_id").isNull(), F.col("content")).alias("mixed_content")).agg(
        F.array_sort(F.collect_list(F.struct("content", "copies"))).alias("mixed_rows"))
    place, own, copy, time = (free_name(docs, name) for name in ("mixed_place", "own_content", "mixed_copy", "mixed_time"))
    placed = docs.withColumn(own, F.when(docs["doc_id"].isNull(), content))
    placed = placed.withColumn(place, F.row_number().over(Window.partitionBy("doc_id", own).orderBy(content)))
    rows = placed.join(plan, placed["doc_id"].eqNullSafe(plan["mixed_id"]) & placed[own].eqNullSafe(plan["mixed_content"])).select(
        *[placed[c] for c in docs.columns], F.explode(F.get(plan["mixed_rows"], F.col(place) - 1)["copies"]).alias(copy))
    ordered = rows.withColumn(time, F.col(copy)["time"]).drop(copy)
    return ordered.repartitionByRange(time, "doc_id").sortWithinPartitions(time, "doc_id").drop(time)
