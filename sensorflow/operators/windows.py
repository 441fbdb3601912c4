"""Event-time windows over epoch-second times, with explicit late-data policies.

Windows are half-open ``[s, s + size)`` with ``s - offset`` a multiple of ``slide``,
aligned to the epoch, and emitted once; empty windows give no row.

Late policies for bounded input:

* ``keep``: every row counts (no watermark tick happens while the input is read).
* ``drop``: the watermark before a row is the largest event time among all earlier
  rows (every key) minus ``delay``; a row is dropped from a window whose end is at or
  before that watermark. It is judged per window, so a row may be dropped from one
  sliding window and kept in the other. The first row is never dropped.

Minimums follow JVM semantics rather than Spark's NaN ordering: a window's minimum is
NaN as soon as any of its values is NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.plans.watermark import previous_max

def _nan():
    return F.lit(float("nan"))


def window_starts(time: Column, size: int, slide: int | None = None, offset: int = 0) -> Column:
    """Array of the candidate window starts for ``time`` (newest first).

    When ``size`` is a multiple of ``slide`` every candidate contains ``time``;
    otherwise the last may not, and :func:`assign_windows` drops it.
    """
    slide = slide or size
    base = time - F.pmod(time - F.lit(offset % slide), F.lit(slide))
    count = math.ceil(size / slide)
    return F.array(*[base - F.lit(k * slide) for k in range(count)])


def assign_windows(df: DataFrame, time_col: str, size: int, slide: int | None = None,
                   offset: int = 0) -> DataFrame:
    """One row per (row, window containing it), with ``window_start`` and ``window_end``."""
    slide = slide or size
    t = F.col(time_col)
    if slide == size:
        start = t - F.pmod(t - F.lit(offset % slide), F.lit(slide))
        out = df.withColumn("window_start", start)
    else:
        out = df.withColumn("window_start", F.explode(window_starts(t, size, slide, offset)))
        if size % slide:
            out = out.where(F.col("window_start") + F.lit(size) > t)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def with_watermark_before(df: DataFrame, order_col: str, time_col: str, out_col: str = "_watermark",
                          max_group_rows: int | None = None) -> DataFrame:
    """Add the largest ``time_col`` among rows earlier in ``order_col`` (null for the first)."""
    return previous_max(df, order_col, time_col, out_col, max_group_rows)


def windowed_rows(df: DataFrame, time_col: str, size: int, slide: int | None = None,
                  offset: int = 0, late: str = "keep", delay: int = 0, order_col: str = "seq",
                  max_group_rows: int | None = None) -> DataFrame:
    """Rows assigned to their windows, with late rows removed under ``late='drop'``."""
    if late not in ("keep", "drop"):
        raise ValueError("late must be 'keep' or 'drop'")
    if late == "drop":
        df = with_watermark_before(df, order_col, time_col, "_watermark", max_group_rows)
    out = assign_windows(df, time_col, size, slide, offset)
    if late == "drop":
        wm = F.col("_watermark")
        out = out.where(wm.isNull() | (F.col("window_end") > wm - F.lit(delay))).drop("_watermark")
    return out


def nan_aware_min(value: Column) -> Column:
    """Aggregate minimum that is NaN when any input is NaN (nulls ignored)."""
    return (F.when(F.max(F.isnan(value).cast("int")) == 1, _nan())
            .otherwise(F.min(F.when(~F.isnan(value), value))))


def window_min(df: DataFrame, key: str = "id", time_col: str = "time",
               value_col: str = "temperature", size: int = 5, slide: int | None = None,
               offset: int = 0, late: str = "keep", delay: int = 0, order_col: str = "seq",
               max_group_rows: int | None = None) -> DataFrame:
    """Minimum ``value_col`` per key and window: ``id, window_start, window_end, min_temperature``.

    Rows with a null value are ignored for the minimum but still move the watermark.
    The aggregation is partial per task before the shuffle, so a hot key adds only one
    row per task and window to the exchange.
    """
    rows = windowed_rows(df, time_col, size, slide, offset, late, delay, order_col, max_group_rows)
    rows = rows.where(F.col(value_col).isNotNull())
    return (rows.groupBy(F.col(key).alias("id"), "window_start", "window_end")
            .agg(nan_aware_min(F.col(value_col)).alias("min_temperature")))


def window_count(df: DataFrame, key: str = "id", time_col: str = "time", size: int = 10,
                 slide: int | None = None, offset: int = 0, late: str = "keep", delay: int = 0,
                 order_col: str = "seq", max_group_rows: int | None = None) -> DataFrame:
    """Rows per key and window as an add-only change stream: ``is_add, id, window_start, window_end, cnt``."""
    rows = windowed_rows(df, time_col, size, slide, offset, late, delay, order_col, max_group_rows)
    counted = (rows.groupBy(F.col(key).alias("id"), "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("cnt")))
    return counted.select(F.lit(True).alias("is_add"), "id", "window_start", "window_end", "cnt")


def window_min_jumps(window_mins: DataFrame, threshold: float = 5.0,
                     max_group_rows: int | None = None) -> DataFrame:
    """Windows whose minimum moved by more than ``threshold`` from the key's previous window.

    The previous window is the key's nearest earlier window present (not necessarily
    adjacent). NaN never qualifies.
    """
    from sensorflow.plans.keyed_scan import keyed_scan, previous_value

    scanned = keyed_scan(window_mins, ["id"], ["window_start"],
                         [previous_value("min_temperature", "last_min")], max_group_rows)
    cond = (F.col("last_min").isNotNull() & ~F.isnan("last_min") & ~F.isnan("min_temperature")
            & (F.abs(F.col("last_min") - F.col("min_temperature")) > F.lit(threshold)))
    return scanned.where(cond).select("id", "window_start", "last_min", "min_temperature")
