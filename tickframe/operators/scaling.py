"""Min-max scaling: over a whole table, per group over its full history, or expanding in time.

Non-finite inputs (NaN, infinities) count as missing. A constant column has no range, so
its scaled value is null rather than a division by zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite_or_null, running, safe_div, series_window


def _scaled(x, lo, hi):
    return F.when(hi != lo, safe_div(x - lo, hi - lo))


def minmax_global(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column over the whole table.

    The extremes are a one-row aggregate (partial aggregation on every partition, then one
    row), attached with a broadcast cross join of that single row: no data is shuffled.
    """
    stats = df.agg(*[F.min(finite_or_null(c)).alias(f"__lo_{c}") for c in cols],
                   *[F.max(finite_or_null(c)).alias(f"__hi_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    out = joined.withColumns({
        c: _scaled(finite_or_null(c), F.col(f"__lo_{c}"), F.col(f"__hi_{c}")) for c in cols
    })
    return out.drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])


def minmax_by_group(df: DataFrame, cols: list[str], by: str | list[str] = "ticker") -> DataFrame:
    """(x - min) / (max - min) per column within each group, over the group's whole history.

    A group's lowest value maps to 0 and its highest to 1; groups never affect each other.
    """
    keys = [by] if isinstance(by, str) else list(by)
    return _scale_over(df, cols, Window.partitionBy(*keys))


def _scale_over(df: DataFrame, cols: list[str], frame) -> DataFrame:
    # Extremes as columns first, so each window aggregate is evaluated once per row.
    ext = {}
    for c in cols:
        ext[f"__lo_{c}"] = F.min(finite_or_null(c)).over(frame)
        ext[f"__hi_{c}"] = F.max(finite_or_null(c)).over(frame)
    out = df.withColumns(ext).withColumns({
        c: _scaled(finite_or_null(c), F.col(f"__lo_{c}"), F.col(f"__hi_{c}")) for c in cols})
    return out.drop(*ext)


def minmax_expanding(df: DataFrame, cols: list[str], by: str = "ticker",
                     order: str = "date") -> DataFrame:
    """Scale each row by the extremes of its series up to and including that row.

    Only past and present values are used, so appending later rows never changes earlier
    results. A series' first value is always null (no range yet).
    """
    return _scale_over(df, cols, running(series_window(by, order)))


def rate_to_fraction(c: str = "value") -> F.Column:
    """A rate quoted in percent as a fraction. Min-max scaling afterwards cancels the factor."""
    return F.col(c) / F.lit(100.0)
