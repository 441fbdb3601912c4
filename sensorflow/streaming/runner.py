"""Running a streaming job over a landed table, batch by batch, with a restart after each.

A job is a function from a source stream to a result stream. The table's rows arrive in a
folder as groups of files, in order, and Spark's own file source reads them. After each group
the query stops, and the next run resumes from the checkpoint (files seen, state and sink
log). The output therefore shows what a job delivers that is stopped and restarted: each row
once, state carried over. At the end, windows and timers that still wait are closed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from sensorflow.session import new_work_dir

#: Most rows of one batch. Larger tables arrive in more batches.
BATCH_ROWS = 5_000_000
#: Event time of the row that ends a stream: far future, yet inside what pandas can hold.
END_SECONDS = 9_214_646_400
#: State stores that keep timers and several values per key.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_ends(rows: DataFrame, order: str, batches: int) -> list[int]:
    """Values of ``order`` that cut ``rows`` into ``batches`` parts of similar size, the largest last."""
    count, top = rows.agg(F.count("*"), F.max(order)).first()
    if top is None:
        return []
    batches = max(batches, -(-count // BATCH_ROWS))
    cuts = rows.approxQuantile(order, [i / batches for i in range(1, batches)], 0.1 / batches) if batches > 1 else []
    return sorted({int(c) for c in cuts if c < top}) + [int(top)]


class StreamJob:
    """One streaming job with its own folders for arriving files, checkpoint and output."""

    def __init__(self, spark: SparkSession, name: str, work_dir: str | None = None,
                 state_partitions: int | None = None, save_every: str | None = None):
        """``save_every`` is the time between batches, and so between checkpoints, of a query that
        keeps running, such as ``60 seconds``; without it each query ends with its input."""
        self.spark = spark
        # Stateful operators keep this many state partitions for the life of the
        # checkpoint; default to the cluster's parallelism rather than a fixed count.
        self.state_partitions = state_partitions or max(1, spark.sparkContext.defaultParallelism)
        self.save_every = save_every
        self.dir = work_dir or new_work_dir(spark, name)
        self.arrivals = os.path.join(self.dir, "arrivals")
        self.checkpoint = os.path.join(self.dir, "checkpoint")
        self.output = os.path.join(self.dir, "output")

    def run(self, rows: DataFrame, order: str, build: Callable[[DataFrame], DataFrame], batches: int = 3,
            time_col: str | None = None, for_each_batch: Callable[[DataFrame, int], None] | None = None) -> None:
        """Let ``rows`` arrive in at least ``batches`` groups by ``order`` and run ``build`` after each.

        With ``time_col`` a last row without key closes the windows and timers on that column.
        """
        low = None
        for high in batch_ends(rows, order, batches):
            part = rows.where(F.col(order) <= high)
            self.arrive(part if low is None else part.where(F.col(order) > low))
            self.resume(build(self.arriving(rows.schema)), for_each_batch)
            low = high
        if time_col and low is not None:
            end = F.timestamp_seconds(F.lit(END_SECONDS)) if rows.schema[time_col].dataType == TimestampType() else F.lit(END_SECONDS)
            self.arrive(self.spark.range(1).select(*[
                (end if f.name == time_col else F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema]))
            self.resume(build(self.arriving(rows.schema)), for_each_batch, closing=True)

    def arrive(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.arrivals)

    def arriving(self, schema: StructType) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.arrivals)

    def resume(self, result: DataFrame, for_each_batch: Callable[[DataFrame, int], None] | None = None,
               closing: bool = False) -> None:
        """Run the query from where it stopped until all that has arrived is processed."""
        query = self.start(result, for_each_batch, "0 seconds" if closing else self.save_every)
        if closing or self.save_every:
            # Such a query also runs the batch without rows that follows a new watermark.
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()

    def start(self, result: DataFrame, for_each_batch: Callable[[DataFrame, int], None] | None = None,
              every: str | None = None) -> StreamingQuery:
        """Start the query from where it stopped; it runs on if ``every`` gives the time between batches."""
        writer = result.writeStream.option("checkpointLocation", self.checkpoint)
        writer = (writer.foreachBatch(for_each_batch) if for_each_batch
                  else writer.format("parquet").option("path", self.output))
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        wanted = {"spark.sql.shuffle.partitions": str(self.state_partitions),
                  "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
        previous = {key: self.spark.conf.get(key, None) for key in wanted}
        for key, value in wanted.items():
            self.spark.conf.set(key, value)
        try:
            return writer.start()
        finally:
            for key, value in previous.items():
                self.spark.conf.set(key, value) if value is not None else self.spark.conf.unset(key)

    def result(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.output)
