"""From raw documents to a training set, stage by stage.

Each stage takes all documents its predecessor kept and is written before the next one reads it, so a
lost executor or a failed stage costs that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.mixture import mix
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.repeated_passages import without_repeats
from tickframe.llm.sentence_pieces import with_piece_ids
from tickframe.llm.toxicity import drop_toxic
from tickframe.session import cut_lineage, prepare

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("cut repeated passages", without_repeats),
    ("mix sources", mix),
    ("encode as pieces", with_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training set of the table ``documents`` in ``sf_dir``: its columns and token_ids."""
    docs = prepare(spark).read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus")
    return docs
