"""Word counting over text lines, split on single spaces as JVM code does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_space_split
from sensorflow.plans.keyed_scan import keyed_scan, running_count


def drop_empty_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop zero-length lines; lines of spaces are kept."""
    return lines.where(F.length(value) > 0)


def tokenize(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(jvm_space_split(F.col(value))).alias("pos", "word"))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, cnt`` over all lines; an empty line counts one empty token."""
    return tokenize(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by(lines: DataFrame, by: str = "file_name", value: str = "value") -> DataFrame:
    """``<by>, word, cnt``: counts per group of lines, e.g. per source file."""
    return (tokenize(lines, value, keep=(by,)).groupBy(by, "word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def running_word_count(lines: DataFrame, order: str = "line_id", value: str = "value",
                       max_group_rows: int | None = None) -> DataFrame:
    """Each word's count so far at every occurrence: ``line_id, pos, word, cnt``.

    Empty lines are dropped first; lines of spaces give no token. Frequent words are
    split into chunks of lines by the keyed scan, so no task counts a whole hot word.
    """
    tokens = tokenize(drop_empty_lines(lines, value), value, keep=(order,))
    scanned = keyed_scan(tokens, ["word"], [order, "pos"], [running_count("cnt")], max_group_rows)
    return scanned.select(F.col(order).alias("line_id"), F.col("pos").cast("int").alias("pos"),
                          "word", "cnt")
