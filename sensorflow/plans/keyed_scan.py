"""Per-key prefix scans in arrival order that never hand a whole hot key to one task.

A running total, a running count, a previous value or a running minimum per key is a
window function ordered by the arrival column. A plain ``Window.partitionBy(key)``
puts every row of a key in one task, so a key holding a third of the input becomes a
third of the job in one task. Here:

1. Keys with more rows than a task should hold are *hot*. Their rows are cut into
   contiguous chunks of the order column, with bounds from approximate quantiles, so
   every chunk holds a bounded number of rows. Other keys form a single chunk.
2. Each (key, chunk) is scanned with an ordinary window function.
3. Hot keys get a small per-chunk summary (count, total, first and last value,
   minimum). An exclusive prefix over the chunks of each key gives the carry into each
   chunk, which is joined back and combined with the local result.

The result equals a single sequential scan per key, whatever the chunking (floating
point sums may differ in the last bits, as with any change of summation order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType

from sensorflow.plans.chunks import BROADCAST_ROWS, plan_bounds, with_chunk

def _nan():
    return F.lit(float("nan"))


@dataclass(frozen=True)
class Scan:
    """One scan output: ``kind`` is count, sum, exact, first, previous or min."""
    kind: str
    col: str | None
    out: str


def running_count(out: str) -> Scan:
    """1-based position of the row within its key."""
    return Scan("count", None, out)


def running_sum(col: str, out: str) -> Scan:
    """Sum of ``col`` over the key's rows up to and including this one (NaN sticks)."""
    return Scan("sum", col, out)


def running_exact_sum(col: str, out: str) -> Scan:
    """Like :func:`running_sum` for a decimal column; the sums stay decimal."""
    return Scan("exact", col, out)


def first_value(col: str, out: str) -> Scan:
    """``col`` of the key's first row."""
    return Scan("first", col, out)


def previous_value(col: str, out: str) -> Scan:
    """``col`` of the key's previous row; null for its first row."""
    return Scan("previous", col, out)


def running_min(col: str, out: str) -> Scan:
    """Smallest ``col`` so far; NaN from the first NaN on."""
    return Scan("min", col, out)


#: Values below are summed as fixed-point numbers with 15 decimal places.
EXACT_BELOW = 1e9


@dataclass
class ChunkedInput:
    """Input with ``__ks_chunk`` and ``__ks_hot`` columns; ``split`` tells if keys may be hot."""
    df: DataFrame
    split: bool
    hot_bound: int
    n_chunks: int


def chunk_hot_keys(df: DataFrame, keys: list[str], order_col: str,
                   max_group_rows: int | None = None) -> ChunkedInput:
    """Assign ``__ks_chunk`` (0 for ordinary keys) and ``__ks_hot`` to every row.

    One pass over the input gives the row count and the chunk bounds; which keys are
    hot is decided inside the plan from per-key counts.
    """
    total, limit, bounds = plan_bounds(df, order_col, max_group_rows)
    if total <= limit or not bounds:
        return ChunkedInput(df.withColumn("__ks_chunk", F.lit(0))
                            .withColumn("__ks_hot", F.lit(False)), False, 0, 1)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__ks_n"))
    hot = counts.where(F.col("__ks_n") > limit).select(*keys, F.lit(True).alias("__ks_hot"))
    # At most total / limit keys can exceed the limit: that bounds the broadcast.
    hot_bound = max(1, total // limit)
    if hot_bound <= BROADCAST_ROWS:
        hot = F.broadcast(hot)
    staged = df.join(hot, keys, "left")
    staged = with_chunk(staged, order_col, bounds, "__ks_c")
    is_hot = F.coalesce(F.col("__ks_hot"), F.lit(False))
    staged = staged.select(*df.columns, is_hot.alias("__ks_hot"),
                           F.when(is_hot, F.col("__ks_c")).otherwise(F.lit(0)).alias("__ks_chunk"))
    return ChunkedInput(staged, True, hot_bound, len(bounds) + 1)


def plan_chunks(df: DataFrame, keys: list[str] | str, order_col: str,
                max_group_rows: int | None = None) -> ChunkedInput:
    """Chunk assignment to share between several scans of the same keys and order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return chunk_hot_keys(df, keys, order_col, max_group_rows)


def exact_part(c: Column) -> Column:
    """``c`` as a fixed-point number, whose sums don't depend on the order of rows; else null."""
    return F.when(F.abs(c) < EXACT_BELOW, c.cast("decimal(25,15)"))


def inexact_part(c: Column) -> Column:
    """Values that have no such form: very large ones, infinities and NaN."""
    return F.when(~(F.abs(c) < EXACT_BELOW), c.cast("double"))


def _not_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def keyed_scan(df: DataFrame, keys: list[str] | str, order: list[str] | str, scans: list[Scan],
               max_group_rows: int | None = None, chunking: ChunkedInput | None = None,
               keep_chunks: bool = False) -> DataFrame:
    """Add the ``scans`` outputs to ``df``, scanning each key in ``order``.

    ``order`` must be unique within a key; its first column decides the chunks.
    ``max_group_rows`` fixes the hot-key threshold (default: derived from input size
    and shuffle parallelism). A later scan over the output of ``keep_chunks=True``
    can pass the same ``chunking`` (see :func:`plan_chunks`) to skip re-planning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    if chunking is None:
        chunked = chunk_hot_keys(df, keys, order[0], max_group_rows)
        base_cols = [c for c in df.columns]
    else:
        chunked = ChunkedInput(df, chunking.split, chunking.hot_bound, chunking.n_chunks)
        base_cols = [c for c in df.columns if c not in ("__ks_chunk", "__ks_hot")]
    if keep_chunks:
        base_cols = base_cols + ["__ks_chunk", "__ks_hot"]

    w = Window.partitionBy(*keys, "__ks_chunk").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.row_number().over(w).alias("__ks_pos")]
    for i, s in enumerate(scans):
        if s.kind == "count":
            local_cols.append(F.row_number().over(w).cast("bigint").alias(f"__ks_v{i}"))
        elif s.kind == "sum":
            local_cols.append(F.sum(exact_part(F.col(s.col))).over(run).alias(f"__ks_v{i}"))
            local_cols.append(F.sum(inexact_part(F.col(s.col))).over(run).alias(f"__ks_w{i}"))
        elif s.kind == "exact":
            local_cols.append(F.sum(s.col).over(run).alias(f"__ks_v{i}"))
        elif s.kind == "first":
            local_cols.append(F.first(s.col).over(run).alias(f"__ks_v{i}"))
        elif s.kind == "previous":
            local_cols.append(F.lag(s.col).over(w).alias(f"__ks_v{i}"))
        elif s.kind == "min":
            local_cols.append(F.min(_not_nan(F.col(s.col))).over(run).alias(f"__ks_v{i}"))
            local_cols.append(F.max(F.isnan(s.col).cast("int")).over(run).alias(f"__ks_w{i}"))
        else:
            raise ValueError(f"unknown scan kind {s.kind}")
    local = chunked.df.select("*", *local_cols)

    def output(i: int, s: Scan, carried: Column | None) -> Column:
        found = _finish(s, i, carried)
        whole = s.kind == "sum" and isinstance(df.schema[s.col].dataType, IntegralType)
        return (found.cast("bigint") if whole else found).alias(s.out)

    if not chunked.split:
        finished = [output(i, s, None) for i, s in enumerate(scans)]
        return local.select(*base_cols, *finished)

    # By a plain number, first and last values are found without sorting; rows without one come first.
    whole_number = len(order) == 1 and df.schema[order[0]].dataType == LongType()
    order_key = F.coalesce(order[0], F.lit(-2 ** 63)) if whole_number else F.struct(*order)
    aggs = [F.count(F.lit(1)).alias("__ks_cnt")]
    for i, s in enumerate(scans):
        if s.kind == "sum":
            aggs.append(F.sum(exact_part(F.col(s.col))).alias(f"__ks_a{i}"))
            aggs.append(F.sum(inexact_part(F.col(s.col))).alias(f"__ks_b{i}"))
        elif s.kind == "exact":
            aggs.append(F.sum(s.col).alias(f"__ks_a{i}"))
        elif s.kind == "first":
            aggs.append(F.min_by(s.col, order_key).alias(f"__ks_a{i}"))
        elif s.kind == "previous":
            aggs.append(F.max_by(s.col, order_key).alias(f"__ks_a{i}"))
        elif s.kind == "min":
            aggs.append(F.min(_not_nan(F.col(s.col))).alias(f"__ks_a{i}"))
            aggs.append(F.max(F.isnan(s.col).cast("int")).alias(f"__ks_b{i}"))
    summary = chunked.df.where(F.col("__ks_hot")).groupBy(*keys, "__ks_chunk").agg(*aggs)

    wc = Window.partitionBy(*keys).orderBy("__ks_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    whole = wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = [F.lit(True).alias("__ks_carried"),
                  F.coalesce(F.sum("__ks_cnt").over(before), F.lit(0)).alias("__ks_ccnt")]
    for i, s in enumerate(scans):
        if s.kind == "sum":
            carry_cols.append(F.sum(f"__ks_a{i}").over(before).cast("decimal(35,15)").alias(f"__ks_c{i}"))
            carry_cols.append(F.sum(f"__ks_b{i}").over(before).alias(f"__ks_d{i}"))
        elif s.kind == "exact":
            carry_cols.append(F.sum(f"__ks_a{i}").over(before).alias(f"__ks_c{i}"))
        elif s.kind == "first":
            carry_cols.append(F.first(f"__ks_a{i}").over(whole).alias(f"__ks_c{i}"))
        elif s.kind == "previous":
            carry_cols.append(F.last(f"__ks_a{i}").over(before).alias(f"__ks_c{i}"))
        elif s.kind == "min":
            carry_cols.append(F.min(f"__ks_a{i}").over(before).alias(f"__ks_c{i}"))
            carry_cols.append(F.max(f"__ks_b{i}").over(before).alias(f"__ks_d{i}"))
    carry = summary.select(*keys, "__ks_chunk", *carry_cols)
    # Carry rows: at most (hot keys) x (chunks); broadcast only under that bound.
    if chunked.hot_bound * chunked.n_chunks <= BROADCAST_ROWS:
        carry = F.broadcast(carry)
    joined = local.join(carry, [*keys, "__ks_chunk"], "left")
    carried = F.coalesce("__ks_carried", F.lit(False))
    finished = [output(i, s, carried) for i, s in enumerate(scans)]
    return joined.select(*base_cols, *finished)


def added(a: Column, b: Column) -> Column:
    """The sum of what isn't null."""
    return F.coalesce(a + b, a, b)


def _finish(s: Scan, i: int, carried: Column | None) -> Column:
    local = F.col(f"__ks_v{i}")
    if carried is None:
        if s.kind == "min":
            return F.when(F.col(f"__ks_w{i}") == 1, _nan()).otherwise(local)
        if s.kind == "sum":
            return added(local.cast("double"), F.col(f"__ks_w{i}"))
        return local
    c = F.col(f"__ks_c{i}")
    if s.kind == "count":
        return local + F.coalesce(F.col("__ks_ccnt"), F.lit(0))
    if s.kind == "sum":
        return added(added(local, c).cast("double"), added(F.col(f"__ks_w{i}"), F.col(f"__ks_d{i}")))
    if s.kind == "exact":
        return added(local, c)
    if s.kind == "first":
        return F.when(carried, c).otherwise(local)
    if s.kind == "previous":
        return F.when(carried & (F.col("__ks_pos") == 1), c).otherwise(local)
    if s.kind == "min":
        nan_seen = F.greatest(F.col(f"__ks_w{i}"), F.when(carried, F.col(f"__ks_d{i}")))
        smallest = F.least(local, F.when(carried, c))
        return F.when(nan_seen == 1, _nan()).otherwise(smallest)
    raise ValueError(s.kind)
