"""Data-quality views of sensor readings: redelivered copies, suspicious values, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.windows import assign_windows, with_watermark_before
from sensorflow.plans.keyed_scan import first_value, keyed_scan, running_count

#: Temperature a stuck sensor keeps sending.
STUCK_VALUE = 9999.0
#: Temperature a glitching sensor sends instead of a reading.
GLITCH_VALUE = 0.0


def redelivered(df: DataFrame, keys: tuple[str, ...] = ("id", "time", "temperature"),
                order: str = "seq", max_group_rows: int | None = None) -> DataFrame:
    """Rows repeating an earlier row's ``keys`` (nulls compare equal), with the original.

    Output: ``seq, id, time, temperature, original_seq, copy_no`` (2 for the first
    repeat). Large groups of copies are split by the keyed scan like any hot key.
    """
    staged = df.select(order, *keys)
    # A null-safe grouping key: nulls and NaN each form one group.
    grouped = staged.withColumn("__copy_key", F.to_json(F.struct(*[F.col(k) for k in keys])))
    scanned = keyed_scan(grouped, ["__copy_key"], [order],
                         [running_count("copy_no"), first_value(order, "original_seq")],
                         max_group_rows)
    return scanned.where(F.col("copy_no") > 1).select(order, *keys, "original_seq", "copy_no")


def value_quality(df: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Per sensor: rows, null, NaN, glitch (0.0) and stuck (9999.0) counts, whole-number-only flag."""
    v = F.col(value)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    whole = F.when(finite, (v == F.floor(v)))
    return df.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("nans"),
        F.count_if(v == F.lit(GLITCH_VALUE)).alias("glitches"),
        F.count_if(v == F.lit(STUCK_VALUE)).alias("stuck"),
        F.coalesce(F.bool_and(whole), F.lit(False)).alias("whole_numbers_only"))


def late_rows(df: DataFrame, size: int = 5, delay: int = 1, key: str = "id", time_col: str = "time",
              order: str = "seq", max_group_rows: int | None = None) -> DataFrame:
    """Rows the drop policy discards, per key and window: ``id, window_start, dropped, kept``."""
    marked = with_watermark_before(df, order, time_col, "_wm", max_group_rows)
    rows = assign_windows(marked, time_col, size)
    late = F.col("_wm").isNotNull() & (F.col("window_end") <= F.col("_wm") - F.lit(delay))
    return (rows.groupBy(F.col(key).alias("id"), "window_start")
            .agg(F.count_if(late).alias("dropped"), F.count_if(~late).alias("kept"))
            .where(F.col("dropped") > 0))
