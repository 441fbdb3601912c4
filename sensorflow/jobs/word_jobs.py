"""Word-count jobs over text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.custom import NeighbourPairs, expand_rows
from sensorflow.operators.words import drop_empty_lines, running_word_count, word_count, word_count_by
from sensorflow.sources.tables import word_lines
from sensorflow.sources.text import stream_lines
from sensorflow.streaming.carry import CarryTable
from sensorflow.streaming.runner import StreamJob


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` over all lines, split on single spaces."""
    return word_count(word_lines(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, word, cnt``: counts per source file."""
    return word_count_by(word_lines(spark, tables_dir), "file_name")


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's running count at every occurrence, in line order."""
    return running_word_count(word_lines(spark, tables_dir))


def count_arriving_words(job: StreamJob, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Count the words of text files that have arrived in ``folder`` since ``job`` last ran: ``word, cnt``.

    The result is the table of totals over all files so far. Each file counts once, also after
    a failure: a batch writes the totals under its own number, on top of the batch before it.
    """
    totals = CarryTable(os.path.join(job.dir, "totals"), "word string, cnt long")

    def add(batch: DataFrame, batch_id: int) -> None:
        found = word_count(drop_empty_lines(batch)).unionByName(totals.before(job.spark, batch_id))
        totals.write(found.groupBy("word").agg(F.sum("cnt").alias("cnt")), batch_id)

    job.resume(stream_lines(job.spark, folder, files_per_batch), add)
    return totals.before(job.spark, 2 ** 62)


def word_pair_counts(spark: SparkSession, tables_dir: str, rows_of_line: type = NeighbourPairs) -> DataFrame:
    """How often two words stand next to each other in a line: ``first_word, second_word, cnt``.

    ``rows_of_line`` is a user function that turns a line into any number of pairs.
    """
    pairs = expand_rows(word_lines(spark, tables_dir), "value", rows_of_line, "first_word string, second_word string")
    return pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))


# Tokens split at single spaces with trailing empty tokens dropped: an empty line is one
# empty token, a line of spaces none.
_TOKENS_SQL = """
SELECT line_id, file_name, t.pos - 1 AS pos, t.word
FROM word_lines,
     LATERAL (SELECT unnest(toks) AS word, generate_subscripts(toks, 1) AS pos
              FROM (SELECT CASE WHEN value = '' THEN ['']
                                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(value, ' '), ' ') END AS toks)) t
"""
BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY word
"""
WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY file_name, word
"""
RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM ({_TOKENS_SQL})
WHERE line_id IN (SELECT line_id FROM word_lines WHERE length(value) > 0)
"""
WORD_PAIR_COUNTS_SQL = """
SELECT first_word, second_word, count(*) AS cnt
FROM (SELECT unnest(toks[:-2]) AS first_word, unnest(toks[2:]) AS second_word
      FROM (SELECT list_filter(string_split(value, ' '), lambda w: w <> '') AS toks FROM word_lines)
      WHERE len(toks) > 1)
GROUP BY first_word, second_word
"""
