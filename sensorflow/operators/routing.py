"""Stateless routing: tags, tag selection, side outputs, co-map and bag union.

All of them are single-pass column expressions: a record routed to several outputs is
emitted once per output from one scan instead of re-reading the input per branch.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH, LOWER = "high", "lower"


def is_high(value: Column, threshold: float = 25.0) -> Column:
    """True when ``value > threshold`` strictly; NaN and null are not high."""
    return F.coalesce(~F.isnan(value) & (value > F.lit(threshold)), F.lit(False))


def tag_rows(df: DataFrame, value: str = "temperature", threshold: float = 25.0) -> DataFrame:
    """Add ``tags``: ``['high']`` above ``threshold``, else ``['lower']``."""
    tag = F.when(is_high(F.col(value), threshold), F.lit(HIGH)).otherwise(F.lit(LOWER))
    return df.withColumn("tags", F.array(tag))


def select_tags(tagged: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows carrying any of ``names`` (each row once), without the ``tags`` column."""
    names = list(names)
    if not names:
        return tagged.limit(0).drop("tags")
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.where(F.arrays_overlap("tags", wanted)).drop("tags")


def split_outputs(df: DataFrame, value: str = "temperature", threshold: float = 25.0,
                  also_all: bool = True) -> DataFrame:
    """Each row once under its tag and, with ``also_all``, once more under ``all``.

    The ``output`` column names the stream a row belongs to.
    """
    tag = F.when(is_high(F.col(value), threshold), F.lit(HIGH)).otherwise(F.lit(LOWER))
    outputs = F.array(tag, F.lit("all")) if also_all else F.array(tag)
    return df.select(F.explode(outputs).alias("output"), *df.columns)


def side_output(df: DataFrame, value: str = "temperature", threshold: float = 10.0,
                key: str = "id", order: str = "seq", side_name: str = "side",
                main_name: str = "main") -> DataFrame:
    """Route rows below ``threshold`` to the side output with only the key set.

    Returns ``<order>, output, <key>`` and the other columns; side rows carry null in
    the other columns. NaN and ``threshold`` itself go to main.
    """
    v = F.col(value)
    cold = F.coalesce(~F.isnan(v) & (v < F.lit(threshold)), F.lit(False))
    others = [F.when(~cold, F.col(c)).alias(c) for c in df.columns if c not in (key, order)]
    route = F.when(cold, F.lit(side_name)).otherwise(F.lit(main_name)).alias("output")
    return df.select(order, route, key, *others)


def co_map(first: DataFrame, second: DataFrame, map_first: list[Column],
           map_second: list[Column]) -> DataFrame:
    """Map two inputs with their own projections and merge them (missing columns null)."""
    return first.select(*map_first).unionByName(second.select(*map_second),
                                               allowMissingColumns=True)


def mark_warming(df: DataFrame, value: str = "temperature", threshold: float = 25.0,
                 note: str = "warming") -> DataFrame:
    """Co-map of the high and lower streams in one pass: high rows get ``note``."""
    return df.select("seq", "id", value,
                     F.when(is_high(F.col(value), threshold), F.lit(note)).alias("note"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
