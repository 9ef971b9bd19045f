"""Small helpers for column expressions over texts and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"     # a word is a run of characters other than white space
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often the expression refers to it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_text(rows: DataFrame, text: Column, text_col: str = "text") -> list[Column]:
    """The columns of ``rows`` with another text; a column n_chars, if there is one, follows it."""
    new = {text_col: text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, rows[c]).alias(c) for c in rows.columns]
