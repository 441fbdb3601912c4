"""Merkle manifest of a dataset: every row can prove that it belongs to one root digest.

The rows of each group (say, of one language) are the leaves of a hash tree, and the roots
of all groups are the leaves of the last tree. In a tree, every two neighbours become one
node; a last node without a neighbour is hashed alone.

A tree is written as logs. A builder takes a fixed number of consecutive leaves, aligned to that
number, and appends every node of its subtree as soon as it is complete, so children come
before their parent (postorder). A log needs no index: how many nodes come before a node
follows from the sizes of the subtrees before it, so a row's siblings are read from computed
positions. The roots of the logs are the leaves of the next layer of logs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import cut

LOG_LEAVES = 1024
# A step of a proof: what stands left and right of the node's digest in the hash of its parent.
_STEPS = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 byte count, ``:`` and value; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a proof's ``steps`` lead to from a leaf's ``digest``."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree``, from 0, and the tree's ``total`` rows.

    One sort over all partitions; only the runs of a tree in each partition are counted, so a
    tree with most of the rows is no burden to any task.
    """
    placed = cut(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                 .withColumn("at", F.monotonically_increasing_id())
                 .withColumn("part", F.spark_partition_id()))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("total"))
    return placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def write_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes above and including ``leaves`` (hex digests), each when it is complete."""
    log: list[bytes] = []
    waiting: list[tuple[int, bytes]] = []

    def complete(level: int, digest: bytes) -> None:
        log.append(digest)
        while waiting and waiting[-1][0] == level:
            level, digest = level + 1, sha256(waiting.pop()[1] + digest).hexdigest().encode()
            log.append(digest)
        waiting.append((level, digest))

    for leaf in leaves:
        complete(0, leaf)
    while waiting[-1][0] < height:
        level, digest = waiting.pop()
        complete(level + 1, sha256(digest).hexdigest().encode())
    return log


def positions(nodes: np.ndarray, level: int, leaves: int) -> np.ndarray:
    """Where a log over ``leaves`` leaves holds the given nodes of a level; -1 if there is no such node."""
    first = nodes << level
    below = np.clip(leaves - first, 0, 1 << level)
    earlier = 2 * first - np.bitwise_count(first)
    own = sum(-(-below >> at) for at in range(level + 1))
    return np.where(below > 0, earlier + own - 1, -1)


def _height(total: int, log_leaves: int) -> int:
    return (min(total, log_leaves) - 1).bit_length()


def _logs(nodes: DataFrame, log_leaves: int) -> DataFrame:
    """One row per builder: ``tree, total, block, nodes`` (its leaves in order), ``log``, ``top``."""
    blocks = (nodes.groupBy("tree", "total", F.floor(F.col("rank") / log_leaves).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("rank", "digest", "row"))).alias("nodes")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = iter(batch["nodes"].flatten().field("digest").cast(pa.binary()).to_pylist())
            logs = [write_log([next(digests) for _ in range(size)], _height(total, log_leaves)) for size, total in
                    zip(batch["nodes"].value_lengths().to_pylist(), batch["total"].to_pylist())]
            yield pa.record_batch({**{c: batch[c] for c in batch.schema.names},
                                   "log": pa.array([b"".join(log) for log in logs], pa.binary()),
                                   "top": pa.array([log[-1].decode() for log in logs], pa.string())})

    schema = blocks.withColumn("log", F.lit(b"")).withColumn("top", F.lit("")).schema
    return blocks.mapInArrow(each, schema)


def _with_steps(logs: DataFrame, log_leaves: int) -> DataFrame:
    """``tree, row, steps, root`` by leaf: its siblings in the log, then the ``above`` steps of the log."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                nodes, above = one["nodes"].flatten(), one["above"].to_pylist()[0]
                size, height = len(nodes), _height(one["total"][0].as_py(), log_leaves)
                log = np.append(np.frombuffer(one["log"][0].as_py(), "S64"), b"")  # position -1 holds no digest
                left, right = np.full((2, size, height + len(above)), b"", "S64")
                for level in range(height):
                    node = np.arange(size) >> level
                    sibling = log[positions(node ^ 1, level, size)]
                    left[:, level], right[:, level] = np.where(node & 1, sibling, b""), np.where(node & 1, b"", sibling)
                for level, step in enumerate(above, height):
                    left[:, level], right[:, level] = step["left"], step["right"]
                steps = pa.StructArray.from_arrays(
                    [pa.array(side.ravel(), pa.binary()).cast(pa.string()) for side in (left, right)], fields=list(_STEPS.value_type))
                ends = np.arange(size + 1, dtype=np.int32) * left.shape[1]
                yield pa.record_batch({
                    "tree": pa.repeat(one["tree"][0], size), "row": nodes.field("row"),
                    "steps": pa.ListArray.from_arrays(ends, steps), "root": pa.repeat(one["root"][0], size)})

    row = logs.select(F.col("nodes")[0]["row"].alias("row")).schema["row"].dataType.simpleString()
    return (logs.select("tree", "total", "nodes", "log", "above", "root")
            .mapInArrow(each, f"tree string, row {row}, steps array<struct<left:string,right:string>>, root string"))


def _proved(nodes: DataFrame, log_leaves: int) -> DataFrame:
    """The logs over ``nodes``, each with its tree's ``root`` and the steps ``above`` that lead there."""
    logs = cut(_logs(nodes, log_leaves))
    if logs.where(F.col("total") > log_leaves).isEmpty():
        none = F.array().cast("array<struct<left:string,right:string>>")
        return logs.withColumn("above", none).withColumn("root", F.col("top"))
    tops = logs.select("tree", F.ceil(F.col("total") / log_leaves).alias("total"), F.col("block").alias("rank"),
                       F.col("top").alias("digest"), F.struct("block").alias("row"))
    above = _with_steps(_proved(tops, log_leaves), log_leaves).select("tree", "row.block", F.col("steps").alias("above"), "root")
    return logs.join(above, ["tree", "block"])


def inclusion_proofs(rows: DataFrame, group: str, order: str, digest: str, log_leaves: int = LOG_LEAVES) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``steps``, the proof of each row.

    ``digest`` is each row's leaf. Leaves of a group ascend by ``order``, nulls first, then by
    digest; groups ascend by the bytes of their name, null first. Repeated rows are leaves of
    their own. All columns must be sortable; ``subroot``, ``root`` and ``steps`` are replaced.
    ``folded`` follows the steps. No rows give no rows. ``log_leaves`` is a power of two.
    """
    rows = rows.drop("subroot", "root", "steps")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = cut(rows.select(name.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                             F.struct(*rows.columns).alias("row")))
    logs = cut(_proved(ranked(leaves, ["place", "digest"]), log_leaves).drop("top"))
    groups = logs.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.struct("tree").alias("row"),
                         F.col("tree").alias("place")).distinct()
    last = _with_steps(_proved(ranked(groups, ["place"]), log_leaves), log_leaves).select(
        "row.tree", F.col("steps").alias("rest"), F.col("root").alias("whole"))
    joined = (logs.join(last, "tree").withColumn("above", F.concat("above", "rest"))
              .withColumn("root", F.concat("root", "whole")))
    return _with_steps(joined, log_leaves).select("row.*", F.substring("root", 1, 64).alias("subroot"),
                                      F.substring("root", 65, 64).alias("root"), "steps")


def proof_report(rows: DataFrame, claimed: str = "claimed") -> DataFrame:
    """Check ``claimed`` leaf digests of documents against the manifest of their true ones.

    ``rows`` has ``doc_id``, ``lang``, ``leaf`` and the claimed digest. ``proof_sha256`` is the
    hash of all siblings, from the leaf up.
    """
    proofs = inclusion_proofs(rows.select("doc_id", "lang", "leaf", claimed), "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proofs.withColumn("folded_root", folded(F.col(claimed), F.col("steps")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
