"""User-supplied functions: several rows from one, and reduce functions per key.

A reduce function's keys are split over tasks, however large one is. The function joins two partial results, and a row is the smallest partial result. As it may
join earlier results in any grouping, a key needn't be read by one task: rows are sorted over
all partitions, each partition reduces its own part, and what one partition leaves open is
carried into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from sensorflow.session import fixed, ship_package

class NeighbourPairs:
    """A table function: every two neighbouring words of a line, split at single spaces."""

    def eval(self, line: str):
        words = [w for w in line.split(" ") if w]
        yield from zip(words, words[1:])


def expand_rows(df: DataFrame, column: str, rows_of: type, output_schema: str) -> DataFrame:
    """The rows that a user's table function returns for the value of ``column``, from all of ``df``.

    ``rows_of`` is a class whose method ``eval(value)`` yields any number of rows, also none.
    """
    ship_package(df.sparkSession)
    function = F.udtf(rows_of, returnType=output_schema, useArrow=True)
    names = StructType.fromDDL(output_schema).names
    return df.select(column).where(F.col(column).isNotNull()).lateralJoin(function(F.col(column).outer())).select(*names)


Join = Callable[[dict, dict], dict]


def keyed_fold(df: DataFrame, join: Join, output_schema: str, key: str | list[str] = "id",
               order: str = "seq", emit: str = "every") -> DataFrame:
    """Reduce each key's rows in ``order`` with ``join(earlier, later)``.

    ``join`` gets and returns dicts with the columns of ``df``. It must be associative:
    joining a with b, then with c, equals joining a with what b and c give. A key's first row
    passes unchanged. ``emit='every'`` returns the result after each row (a rolling fold),
    ``emit='last'`` only the final one per key (with a window's start in the key, one per
    window). Output columns are those of ``output_schema``. Equal ``order`` values may be
    joined in any order.
    """
    ship_package(df.sparkSession)
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.repartitionByRange(*keys, order).sortWithinPartitions(*keys, order)
    schema = StructType.fromDDL(output_schema)
    partial = StructType([StructField(f.name, f.dataType) for f in df.schema]).add("_part", IntegerType())
    arrow = to_arrow_schema(partial)
    if emit == "last":
        results = fixed(rows.mapInArrow(_reduced(join, keys, arrow), partial))
        _, shared = _joined(results, join, keys)
        last = df.sparkSession.createDataFrame(pa.Table.from_pylist(shared, arrow), partial)
        return (results.where(F.col("_part").isNull()).unionByName(last)
                .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]))
    rows = fixed(rows)
    carried, _ = _joined(rows.mapInArrow(_reduced(join, keys, arrow, ends_only=True), partial), join, keys)
    return rows.mapInArrow(_running(join, keys, carried, to_arrow_schema(schema)), schema)


def _values(column: pa.Array) -> list:
    """A column's Python values. Through NumPy, numbers and texts without nulls take far less time."""
    kind = column.type
    if column.null_count == 0 and (pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_string(kind)):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[bool, dict]]:
    """Every row, and whether it starts another key."""
    current = None
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_values, batch.columns)):
            row = dict(zip(names, values))
            this = [row[k] for k in keys]
            yield this != current, row
            current = this


def _reduced(join: Join, keys: list[str], schema: pa.Schema, ends_only: bool = False):
    """One result for each key of a partition.

    Its first and last key, which neighbours may share, are marked with the partition's number.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        result, mark, out = None, part, []
        for starts, row in _runs(batches, keys):
            if not starts:
                result = join(result, row)
                continue
            if result is not None:
                if mark is not None or not ends_only:
                    out.append({**result, "_part": mark})
                mark = None
            result = row
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if result is not None:
            out.append({**result, "_part": part})
        yield pa.RecordBatch.from_pylist(out, schema)

    return each


def _joined(results: DataFrame, join: Join, keys: list[str]) -> tuple[dict[int, dict], list[dict]]:
    """By partition, what earlier ones found for its first key; and the whole results of all marked keys."""
    # One or two partial results for each partition.
    ends = results.where(F.col("_part").isNotNull()).toArrow().to_pylist()
    carried, whole = {}, []
    for end in sorted(ends, key=lambda e: e["_part"]):
        part = end.pop("_part")
        if whole and all(whole[-1][k] == end[k] for k in keys):
            carried[part] = whole[-1]
            whole[-1] = join(whole[-1], end)
        else:
            whole.append(end)
    return carried, whole


def _running(join: Join, keys: list[str], carried: dict[int, dict], schema: pa.Schema):
    """The result after each row of a partition."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, out = carried.get(TaskContext.get().partitionId()), []
        goes_on = result is not None
        for starts, row in _runs(batches, keys):
            result = row if starts and not goes_on else join(result, row)
            goes_on = False
            out.append(result)
            if len(out) >= 10_000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    return each


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[f.name] for r in rows], f.type) for f in schema], schema=schema)


def join_extremes(earlier: dict, later: dict) -> dict:
    """Two partial results with first, lowest, highest and last temperature as one; NaN wins."""
    low, high = ((earlier[c], later[c]) for c in ("min_temperature", "max_temperature"))
    has_nan = any(v != v for v in (*low, *high))
    return {**earlier, "last_temperature": later["last_temperature"], "cnt": earlier["cnt"] + later["cnt"],
            "min_temperature": float("nan") if has_nan else min(low),
            "max_temperature": float("nan") if has_nan else max(high)}


def join_steps(earlier: dict, later: dict) -> dict:
    """The last reading, its temperature plus ten, under the first time less one for each later reading.

    ``cnt`` tells how many readings a result stands for; a single one has no ten added yet.
    """
    added = 10 if later["cnt"] == 1 else 0
    return {**later, "time": earlier["time"] - later["cnt"], "temperature": later["temperature"] + added,
            "cnt": earlier["cnt"] + later["cnt"]}
