"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from built-in functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """NaN, +inf and -inf become null; everything else passes through."""
    x = col_(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; infinities pass through."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def is_non_finite(c: str | Column) -> Column:
    """True for NaN, +inf and -inf; false for null and finite values."""
    x = col_(c)
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null (never raises under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def series_window(by: str | list[str] = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """Rows of one series in time order: the shared frame of every indicator.

    ``order`` may be a list; pipelines pass a block number ahead of the date (same row order)
    so that every window of a pipeline shares one sort.
    """
    keys = [by] if isinstance(by, str) else list(by)
    cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*cols)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    """Every row from the start of the series up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_frame(agg, x: str | Column, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the trailing ``n`` rows, null unless all ``n`` rows exist and are non-null.

    This is the rolling-window rule of the feature recipe: a window result appears only once
    its frame holds ``n`` non-missing values.
    """
    frame = trailing(w, n)
    xc = col_(x)
    return F.when(F.count(xc).over(frame) == n, agg(xc).over(frame))


def forward_filled(x: str | Column, w: WindowSpec) -> Column:
    """Last non-null value at or before the row, without limit; leading nulls stay null."""
    return F.last(col_(x), ignorenulls=True).over(running(w))


def running_totals(x: str | Column, w: WindowSpec) -> tuple[Column, Column]:
    """Running sum (nulls as 0) and running non-null count of ``x``: O(1) work per row."""
    xc = col_(x)
    return (F.sum(F.coalesce(xc, F.lit(0.0))).over(running(w)),
            F.count(xc).over(running(w)))


def mean_from_totals(total: str | Column, count: str | Column, w: WindowSpec, n: int) -> Column:
    """Trailing ``n``-row mean from running totals: the difference of the running sum now and
    ``n`` rows back, null unless all ``n`` rows exist and are non-null.

    A sliding-frame aggregate re-reads its whole frame on every row (O(rows x n)); this reads
    two lagged values. Values whose frame covers the start of the series use 0 for the
    missing lag. The rounding error is that of one subtraction of running sums.
    """
    t, c = col_(total), col_(count)
    back_t = F.coalesce(F.lag(t, n).over(w), F.lit(0.0))
    back_c = F.coalesce(F.lag(c, n).over(w), F.lit(0))
    return F.when(c - back_c == n, (t - back_t) / F.lit(float(n)))
