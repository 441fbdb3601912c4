"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept: toxic documents go, repeated lines go, of
near-duplicate documents one stays, documents with benchmark passages go, and the rest is
packed. ``run`` writes every stage as Parquet to the session's shared checkpoint folder, so
a stage can be inspected, and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import load
from sensorflow.llm.contamination import drop_contaminated
from sensorflow.llm.lines import drop_repeated_lines
from sensorflow.llm.packing import load_encoding, pack_documents
from sensorflow.llm.simhash import keep_one_of_each
from sensorflow.llm.toxicity import drop_toxic, train_on_labels
from sensorflow.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the ``labels`` table doesn't find toxic."""
    return drop_toxic(docs, train_on_labels(docs, load(spark, tables_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each line in the first of its places only; ``n_chars`` follows the text."""
    found = drop_repeated_lines(docs)
    length = F.when(F.size("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    return drop_contaminated(docs, load(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, load_encoding())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences' pieces."""
    docs = load(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
