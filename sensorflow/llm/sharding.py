"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, many more than there are shards. Only the
slots are assigned to shards, by a small versioned table. Rebalancing edits that table:
a few slots move, and every other record stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import load
from sensorflow.session import new_work_dir

SLOTS = 8192
# A record costs its text's bytes plus this many for its other fields.
RECORD_BYTES = 16


def slot_of(*key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; nulls hash like a value of their own."""
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_loads(sized: DataFrame) -> DataFrame:
    """(slot, rows, bytes) from records with ``virtual_slot`` and ``size``; at most one row a slot."""
    return (sized.groupBy(F.col("virtual_slot").alias("slot"))
            .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))


def assign_slots(loads: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """A shard for every slot: the heaviest slots first, each to the lightest shard so far."""
    heap = [(0, 0, shard) for shard in range(shards)]
    out = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        weight, count, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (weight + loads.get(slot, 0), count + 1, shard))
    return out


def rebalance(current: list[int], loads: dict[int, int], shards: int, tolerance: float = 0.02) -> list[int]:
    """``current`` with few slots moved, so that no shard is over the mean by ``tolerance``.

    Slots of shards that no longer exist move first. Then the heaviest shard gives the
    lightest one the slot that brings both nearest to the mean, while that helps.
    """
    out = list(current)
    held: list[set[int]] = [set() for _ in range(shards)]
    weights = [0] * shards
    for slot, shard in enumerate(out):
        if shard < shards:
            held[shard].add(slot)
            weights[shard] += loads.get(slot, 0)

    def move(slot: int, to: int) -> None:
        if out[slot] < shards:
            held[out[slot]].remove(slot)
            weights[out[slot]] -= loads.get(slot, 0)
        out[slot] = to
        held[to].add(slot)
        weights[to] += loads.get(slot, 0)

    for slot in sorted((s for s, shard in enumerate(current) if shard >= shards), key=lambda s: -loads.get(s, 0)):
        move(slot, weights.index(min(weights)))
    mean = sum(weights) / shards
    while max(weights) > mean * (1 + tolerance):
        high, low = weights.index(max(weights)), weights.index(min(weights))
        gap = weights[high] - weights[low]
        able = [s for s in held[high] if 0 < loads.get(s, 0) < gap]
        if not able:
            break
        move(min(able, key=lambda s: (abs(gap / 2 - loads[s]), s)), low)
    return out


def write_slot_map(spark: SparkSession, folder: str, version: int, shard_of_slot: list[int]) -> None:
    """Store one version of the slot map; earlier versions stay readable."""
    (spark.range(len(shard_of_slot), numPartitions=1)
     .select(F.col("id").cast("int").alias("slot"), _looked_up(shard_of_slot, F.col("id")).cast("int").alias("shard"))
     .write.parquet(f"{folder}/version={version}"))


def read_slot_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    """One stored version of the slot map, by slot."""
    return [r.shard for r in spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()]


def _looked_up(values: list[int], position: Column) -> Column:
    table = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return F.element_at(table, position.cast("int") + 1)


def with_virtual_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) per row; a null text has no bytes."""
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), slot_of("doc_id", slots=slots).alias("virtual_slot"))


def shard_records(docs: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored) with its shard.

    Shards get nearly equal bytes, as far as single slots allow. ``slot`` is the record's
    place within its shard, counted from 0 without gaps; records of one virtual slot lie
    together. Repeated rows get places of their own, null ids hash to one slot. An empty
    table gives an empty result. The slot map is stored as version 1 in ``folder``.
    """
    sized = with_virtual_slots(docs, slots)
    found = {r.slot: r for r in slot_loads(sized).collect()}  # at most ``slots`` rows
    shard_of_slot = assign_slots({s: r.bytes for s, r in found.items()}, shards, slots)
    write_slot_map(docs.sparkSession, folder, 1, shard_of_slot)
    first, filled = [0] * slots, [0] * shards
    for slot, shard in enumerate(shard_of_slot):
        first[slot] = filled[shard]
        filled[shard] += found[slot].rows if slot in found else 0
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return sized.select(
        "doc_id", "size", "text_crc32", "virtual_slot",
        _looked_up(shard_of_slot, F.col("virtual_slot")).cast("int").alias("shard"),
        (_looked_up(first, F.col("virtual_slot")) + within).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in 40 shards of nearly equal bytes."""
    placed = shard_records(load(spark, tables_dir, "documents"), 40, new_work_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
