"""Global event-time progress in arrival order, without a single-partition window.

The largest event time among all earlier rows (every key) decides whether a late row
still counts. A window ordered over the whole input would run in one task. Instead the
arrival column is cut into equal-count buckets; each bucket's maximum is taken, an
exclusive running maximum over the (capped, broadcast) bucket table gives what came
before each bucket, and an in-bucket running maximum covers the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.plans.chunks import plan_bounds, with_chunk


def previous_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                 max_group_rows: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a lower ``order_col``.

    Null for the first row. ``order_col`` must be unique.
    """
    _, _, bounds = plan_bounds(df, order_col, max_group_rows)
    staged = with_chunk(df, order_col, bounds, "_bucket")
    bucket_max = staged.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    # One row per bucket and the bucket count is capped, so one ordered task suffices.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select("_bucket", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = (staged.withColumn("_inside", F.max(value_col).over(inside))
           .join(F.broadcast(prior), "_bucket", "left")
           .withColumn(out_col, F.greatest("_prior", "_inside")))
    return out.drop("_bucket", "_prior", "_inside")
