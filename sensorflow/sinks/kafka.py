"""Publishing record text to a Kafka topic.

Spark's Kafka connector (``spark-sql-kafka``) must be on the classpath. Payloads are
built separately, so they can be checked without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(payload: DataFrame, servers: str, topic: str = "sinkTest",
                checkpoint: str | None = None):
    """Publish ``value`` without a key; a stream needs ``checkpoint`` and returns its query."""
    data = payload.select(F.col("value").cast("string").alias("value"))
    if payload.isStreaming:
        return (data.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    data.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
