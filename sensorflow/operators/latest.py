"""Latest value per key and merges into key-value and relational targets.

Latest-per-key is a ``max_by`` aggregate: it combines partially in every task before
the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import jvm_double_text


def latest_per_key(df: DataFrame, key: str = "id", order: str | list[str] = "seq",
                   cols: tuple[str, ...] = ("seq", "time", "temperature")) -> DataFrame:
    """The values of each key's row with the greatest ``order`` (a column or list, compared in turn)."""
    order_cols = [order] if isinstance(order, str) else list(order)
    ranking = F.struct(*[F.col(c) for c in order_cols])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), ranking)
    return df.groupBy(F.col(key).alias("id")).agg(best.alias("_best")).select("id", "_best.*")


def latest_reading(df: DataFrame, by_event_time: bool = False) -> DataFrame:
    """Each sensor's last-arrived reading (or newest by event time, ties by arrival)."""
    rows = df.where(F.col("temperature").isNotNull())
    order = ["time", "seq"] if by_event_time else ["seq"]
    return latest_per_key(rows, "id", order, ("seq", "time", "temperature"))


def with_temperature_text(df: DataFrame, col: str = "temperature",
                          out: str = "temperature_text") -> DataFrame:
    return df.withColumn(out, jvm_double_text(col))


def merge_hash(store: DataFrame, updates: DataFrame, hash_key: str = "sensor_temperature") -> DataFrame:
    """Key-value hash store after writing ``updates`` (``field, value``) into ``hash_key``.

    Entries of other hashes and fields not written stay as they were; written fields
    take the new value; new fields are added. Output: ``hash_key, field, value``.
    """
    new = updates.select(F.lit(hash_key).alias("hash_key"), "field", "value")
    kept = store.join(new.select("hash_key", "field"), ["hash_key", "field"], "left_anti")
    return kept.select("hash_key", "field", "value").unionByName(new)


def merge_sensor_table(table: DataFrame, winners: DataFrame) -> DataFrame:
    """Relational ``sensor`` table after an update-else-insert of one winner per id.

    Every existing row whose id equals a winner's id takes the winner's ``time`` and
    ``temperature`` (duplicates stay duplicates); winners with no row are inserted;
    other rows, null ids included, stay unchanged. Applying it twice changes nothing.
    """
    w = winners.select(F.col("id").alias("_wid"), F.col("time").alias("_wtime"),
                       F.col("temperature").alias("_wtemp"))
    updated = (table.join(w, table["id"] == w["_wid"], "left")
               .select("id",
                       F.when(F.col("_wid").isNotNull(), F.col("_wtime")).otherwise(F.col("time"))
                       .alias("time"),
                       F.when(F.col("_wid").isNotNull(), F.col("_wtemp"))
                       .otherwise(F.col("temperature")).alias("temperature")))
    inserted = winners.join(table.select("id").where(F.col("id").isNotNull()), "id", "left_anti")
    return updated.unionByName(inserted.select("id", "time", "temperature"))
