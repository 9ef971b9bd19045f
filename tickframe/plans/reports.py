"""Performance reports as CSV: a header line, no index column, array cells as JSON text.

Doubles are written with the shortest text that reads back to the same value, so a report
read back with ``read_report`` equals the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.evaluation import RANKED_COLUMNS, REPORT_COLUMNS

ARRAY_TYPES = {"confusion_matrix": "array<array<bigint>>", "fpr": "array<double>",
               "tpr": "array<double>"}
INT_COLUMNS = {"best_hyperparameter", "model_rank", "model_rank_overall", "position"}
STRING_COLUMNS = {"model", "ticker"}
# White space at the ends of a ticker is part of it.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header; array columns become JSON arrays."""
    cols = [F.to_json(F.col(c)).alias(c) if c in ARRAY_TYPES else F.col(c) for c in df.columns]
    df.select(*cols).write.mode("overwrite").options(header=True, **EXACT_TEXT).csv(path)


def read_report(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a report written by ``write_report`` back to typed columns."""
    columns = columns or REPORT_COLUMNS
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = spark.read.options(header=True, **EXACT_TEXT).schema(schema).csv(path)
    out = []
    for c in columns:
        if c in ARRAY_TYPES:
            out.append(F.from_json(F.col(c), ARRAY_TYPES[c]).alias(c))
        elif c in INT_COLUMNS:
            out.append(F.col(c).cast("int").alias(c))
        elif c in STRING_COLUMNS:
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return raw.select(*out)


def read_ranked_report(spark: SparkSession, path: str) -> DataFrame:
    return read_report(spark, path, RANKED_COLUMNS)
