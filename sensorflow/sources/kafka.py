"""Reading the sensor topic from Kafka as a stream of raw messages.

Spark's Kafka connector (``spark-sql-kafka``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topic: str = "sensor",
                      starting_offsets: str = "latest") -> DataFrame:
    """The topic as a stream of ``value`` strings plus partition, offset and timestamp.

    A query without a checkpoint starts at ``starting_offsets``; a restarted query
    resumes from its checkpoint.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("partition_no"),
                      F.col("offset").alias("offset_no"),
                      F.col("timestamp").alias("received_at"))
