"""Rolling per-key aggregates in arrival order: one output row per input row.

A keyed running aggregate emits the state after every record, so in batch form it is a
running window per key ordered by the arrival column. All of them go through
:func:`sensorflow.plans.keyed_scan.keyed_scan`, which splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.plans.keyed_scan import (first_value, keyed_scan, running_count, running_min,
                                         running_sum)


def rolling_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                carry: str = "time", max_group_rows: int | None = None) -> DataFrame:
    """Running total of ``value`` per key; ``carry`` keeps the key's first row's value.

    Output: ``seq, id, <carry>, <value>`` where ``<value>`` is the running total. NaN
    stays in the total once it enters; infinities follow IEEE rules.
    """
    scanned = keyed_scan(df, [key], [order],
                         [running_sum(value, "_total"), first_value(carry, "_first")],
                         max_group_rows)
    return scanned.select(F.col(order).alias("seq"), F.col(key).alias("id"),
                          F.col("_first").alias(carry), F.col("_total").alias(value))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                   time: str = "time", step_time: int = -1, step_value: float = 10.0,
                   max_group_rows: int | None = None) -> DataFrame:
    """Left fold ``(acc, new) -> (new.id, acc.time + step_time, new.value + step_value)``.

    The first row passes unchanged. Because the folded time only depends on the first
    row's time and the step number, and the folded value only on the new row, the fold
    is a running count plus a first value: no sequential pass is needed.
    """
    scanned = keyed_scan(df, [key], [order], [running_count("_n"), first_value(time, "_t1")],
                         max_group_rows)
    n = F.col("_n")
    folded_time = F.col("_t1") + (n - 1) * F.lit(step_time)
    folded_value = F.when(n == 1, F.col(value)).otherwise(F.col(value) + F.lit(step_value))
    return scanned.select(F.col(order).alias("seq"), F.col(key).alias("id"),
                          folded_time.alias(time), folded_value.alias(value))


def running_count_per_key(df: DataFrame, key: str = "id", order: str = "seq",
                          max_group_rows: int | None = None) -> DataFrame:
    """How many rows the key has sent so far: ``seq, id, cnt``."""
    scanned = keyed_scan(df, [key], [order], [running_count("cnt")], max_group_rows)
    return scanned.select(F.col(order).alias("seq"), F.col(key).alias("id"), "cnt")


def rolling_min(df: DataFrame, key: str = "id", order: str = "seq", value: str = "temperature",
                max_group_rows: int | None = None) -> DataFrame:
    """Running minimum per key, NaN from the first NaN on: ``seq, id, min_temperature``."""
    scanned = keyed_scan(df, [key], [order], [running_min(value, "min_temperature")],
                         max_group_rows)
    return scanned.select(F.col(order).alias("seq"), F.col(key).alias("id"), "min_temperature")
