"""Cutting an ordered column into balanced, contiguous chunks.

Ordered per-key work (running totals, previous values) and global running maxima need
contiguous ranges of the order column. Fixed-width ranges break when the order column
is sparse or bunched, so chunk bounds come from approximate quantiles: every chunk then
holds about the same number of rows whatever the distribution. Only the bounds, a list
whose length is capped, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import shuffle_parallelism

#: Upper bound on rows handed to one ordered task before a key is split.
MAX_GROUP_ROWS = 4_000_000
#: Lower bound, so small inputs are not split into needlessly tiny chunks.
MIN_GROUP_ROWS = 1_000
#: Cap on the number of chunk bounds collected to the driver and broadcast.
MAX_CHUNKS = 100_000
#: Largest row count of a side table that may be broadcast.
BROADCAST_ROWS = 200_000


def group_row_limit(total_rows: int, parallelism: int, max_group_rows: int | None = None) -> int:
    """Rows one ordered group may hold before it is split.

    Half a task's fair share of the input, clamped to ``[MIN_GROUP_ROWS,
    MAX_GROUP_ROWS]``, unless the caller fixes it.
    """
    if max_group_rows is not None:
        return max(1, int(max_group_rows))
    # Rounded up, so that these shares never make one chunk more than plan_bounds has bounds for.
    share = -(-total_rows // max(1, 2 * parallelism))
    return int(min(MAX_GROUP_ROWS, max(MIN_GROUP_ROWS, share)))


def chunk_bounds(df: DataFrame, order_col: str, n_chunks: int) -> list[float]:
    """Interior bounds cutting ``order_col`` into about ``n_chunks`` equal-count ranges."""
    n_chunks = int(max(1, min(MAX_CHUNKS, n_chunks)))
    if n_chunks == 1:
        return []
    probs = [i / n_chunks for i in range(1, n_chunks)]
    rel_err = 1.0 / (4 * n_chunks)
    bounds = df.approxQuantile(order_col, probs, rel_err)
    return sorted(set(float(b) for b in bounds if b is not None and not math.isnan(b)))


def plan_bounds(df: DataFrame, order_col: str,
                max_group_rows: int | None = None) -> tuple[int, int, list[float]]:
    """Row count, group row limit and chunk bounds of ``order_col``, in one pass if possible.

    The pass counts rows and takes quantiles at the resolution of twice the shuffle
    parallelism, which is what inputs between the row limits need; only inputs so large
    that the per-group cap binds take a second, finer pass.
    """
    parallelism = parallelism_of(df)
    base = 2 * parallelism
    probs = [i / base for i in range(1, base)]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(order_col).cast("double"), probs, 10 * base)
                 .alias("q")).first()
    total = int(row["n"] or 0)
    limit = group_row_limit(total, parallelism, max_group_rows)
    n_chunks = chunks_for(total, limit)
    if total <= limit or n_chunks <= 1:
        return total, limit, []
    if n_chunks > base:
        return total, limit, chunk_bounds(df, order_col, n_chunks)
    coarse = [float(q) for q in (row["q"] or []) if q is not None and not math.isnan(q)]
    picks = sorted({coarse[min(len(coarse) - 1, round(i * base / n_chunks) - 1)]
                    for i in range(1, n_chunks)}) if coarse else []
    return total, limit, picks


def with_chunk(df: DataFrame, order_col: str, bounds: list[float], out_col: str) -> DataFrame:
    """Add ``out_col``: the index of the range of ``bounds`` that ``order_col`` falls in.

    Chunks are contiguous and ascending in ``order_col``; lookup is a binary search on
    the JVM.
    """
    if not bounds:
        return df.withColumn(out_col, F.lit(0))
    tmp = f"{out_col}__value"
    splits = [-math.inf] + bounds + [math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col + "__b",
                            handleInvalid="keep")
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    return (bucketizer.transform(staged)
            .withColumn(out_col, F.col(out_col + "__b").cast("int"))
            .drop(tmp, out_col + "__b"))


def chunks_for(total_rows: int, limit: int) -> int:
    """How many equal-count chunks keep each under ``limit`` rows."""
    return int(max(1, min(MAX_CHUNKS, math.ceil(total_rows / max(1, limit)))))


def parallelism_of(df: DataFrame) -> int:
    return shuffle_parallelism(df.sparkSession)
