"""Per-ticker CSV price files: reading a folder of them and parsing their lines.

A folder of files is read as whole-file text rows (a price file holds one line per trading
day, so a file is small and bounded by the length of its history) and exploded into
(file_name, line_no, line) rows. From there on, parsing is ordinary column expressions: no
per-file driver loop, and every file is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
HEADER = "date,open,high,low,close,volume"
_MISSING = ["", "null", "N/A"]
_NUMBER = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|null|N/A)?"
_LINE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:," + _NUMBER + r"){5}\z"


def read_price_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every CSV file in ``folder`` as (file_name, line_no, line), line_no from 1.

    Lines are split on '\\n' only, so a CRLF file keeps its '\\r' for the parser to strip; a
    final newline does not add an empty line.
    """
    files = (spark.read.option("pathGlobFilter", pattern)
             .text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value"))
    body = F.regexp_replace("value", r"\n\z", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def file_ticker(file_name: Column) -> Column:
    """The ticker of a file: its name less the last four characters ('BRK.B.csv' -> 'BRK.B')."""
    return F.left(file_name, F.length(file_name) - 4)


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1))


def _number(f: Column) -> Column:
    return F.when(f.isin(*_MISSING), F.lit(None).cast("double")).otherwise(f.try_cast("double"))


def parse_price_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw file lines into a typed daily panel and a quarantine of unparsable lines.

    One trailing '\\r' is stripped. Line 1 (the header), empty lines and lines starting with
    '#' are skipped. Every other line must have six comma-separated fields: a valid
    yyyy-MM-dd date, then numbers, where '', 'null' and 'N/A' mean missing. When a file holds
    several lines for one date, the one with the greatest line number wins, so the order of
    a file (newest or oldest first) does not matter.

    Returns (panel(ticker, date, open, high, low, close, volume),
             quarantine(file_name, line_no, line)).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = (lines.withColumn("__text", text)
            .where((F.col("line_no") > 1) & (F.col("__text") != "") & ~F.col("__text").startswith("#")))
    # One pattern judges a whole line, so only good lines are split, and those once.
    day = F.when(F.col("__text").rlike(_LINE), F.try_to_date(F.left("__text", F.lit(10)), "yyyy-MM-dd"))
    parsed = body.withColumn("__ok", day.isNotNull())
    quarantine = parsed.where(~F.col("__ok")).select("file_name", "line_no", "line")
    parts = F.split(F.col("__text"), ",", -1)
    good = parsed.where("__ok").select(
        file_ticker(F.col("file_name")).alias("ticker"), day.alias("date"), "line_no",
        *[_number(_field(parts, i + 1)).alias(c) for i, c in enumerate(PRICE_FIELDS)])
    latest = good.groupBy("ticker", "date").agg(
        F.max(F.struct("line_no", *PRICE_FIELDS)).alias("v"))
    panel = latest.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in PRICE_FIELDS])
    return panel, quarantine


def file_tickers(lines: DataFrame) -> DataFrame:
    """Distinct tickers that have a price file."""
    return lines.select(file_ticker(F.col("file_name")).alias("ticker")).distinct()
