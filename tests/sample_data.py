"""Small hand-checkable inputs built by the tests."""

from pyspark.sql import SparkSession

BASE = 1577849700

# The 43 sample readings (arrival order), as (id, time offset from BASE, temperature).
SAMPLE = (
    [("sensor1", 49, 29.23259), ("sensor2", 59, 27.23259), ("sensor3", 69, 25.23259),
     ("sensor4", 79, 23.23259), ("sensor1", 89, 30.0), ("sensor1", 39, 10.0),
     ("sensor1", 29, 20.0), ("sensor4", 19, 99.23), ("sensor1", 89, 28.0),
     ("sensor1", 90, 29.0), ("sensor2", 92, 34.0), ("sensor1", 95, 36.0),
     ("sensor2", 97, 24.0), ("sensor1", 99, 30.0), ("sensor2", 100, 24.0),
     ("sensor2", 110, 18.0)]
    + [("sensor1", t, 26.0 - (t - 1)) for t in range(1, 12)]
    + [("sensor1", t, float(t - 20)) for t in range(21, 37)]
)


def sample_readings(spark: SparkSession):
    rows = [(i + 1, sid, BASE + t, float(temp)) for i, (sid, t, temp) in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, "seq bigint, id string, time bigint, temperature double")
