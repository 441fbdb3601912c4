"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.session import ship_package, work_root


# Bytes of rows that go to a Python worker at once; a longer row goes alone.
BATCH_BYTES = 8 << 20


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table; also makes the session ready for this package's Python workers.

    They get this package's functions, and batches bounded in bytes, since texts may be long.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later stages then survive lost executors without computing everything again, and
    iterative plans stay short.
    """
    context = df.sparkSession.sparkContext
    folder = work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def add_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch], dict], added: str,
                inputs: dict[str, str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` plus those that ``compute`` makes from each Arrow batch.

    ``inputs`` gives the columns that ``compute`` sees and the types they are cast to;
    ``added`` is the schema of what it returns. Kept columns travel in a struct of their
    own, so they may have any names but those in ``added``, which are replaced.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]
    source = docs.select(F.struct(F.lit(0).alias("_"), *[docs[c] for c in keep]).alias("row"),
                         *[docs[c].cast(kind).alias(c) for c, kind in inputs.items()])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch.select(list(inputs)))
            yield pa.record_batch({"row": batch["row"], **{c: made[c] for c in new.names}})

    found = source.mapInArrow(each, StructType([source.schema["row"], *new.fields]))
    return found.select(*[F.col("row").getField(c).alias(c) for c in keep], *new.names)
