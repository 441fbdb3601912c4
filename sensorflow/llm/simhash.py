"""Near-duplicate documents: SimHash fingerprints compared at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one
of their 32-bit halves. The anchors for a half are the words of the perfect Hamming code of
length 31, whose covering radius is one: every half lies within one bit of an anchor. A
fingerprint is therefore copied to all anchors within two bits (the radius plus the one
bit that may differ), 15.5 per half on average, and any two fingerprints to be linked meet
at an anchor. With 2**27 anchors a group holds few unrelated fingerprints, even for
billions of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import cut, load
from sensorflow.llm.components import whole_number_components

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints of one anchor that are compared within one group; more are dealt out as tiles.
TILE = 16_384
# Which fingerprints are close: by how many bits they may differ, or a function of two arrays.
Closeness = int | Callable[[np.ndarray, np.ndarray], np.ndarray]


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that over half of them have. No run is empty.

    Eight bits at a time are counted in the eight bytes of a 64-bit sum, over at most 255
    hashes, so that no byte overflows.
    """
    sizes = np.diff(np.r_[starts, len(hashes)])
    parts = -(-sizes // 255)
    first = np.r_[0, np.cumsum(parts)[:-1]]
    part_starts = np.repeat(starts - 255 * first, parts) + 255 * np.arange(parts.sum())
    ones = np.empty((len(starts), 64), dtype=np.int64)
    for bit in range(8):
        spread = hashes >> np.uint64(bit) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(spread, part_starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        ones[:, bit::8] = np.add.reduceat(counts, first, axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > sizes[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half the hashes have it.

    A-Z are lower-cased and ASCII white space separates words. Fewer words than a shingle
    holds make one shingle; no words (or null) give 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED)
                       for s in zip(*(parts[i:] for i in range(size)))], dtype=np.uint64)
    return int(majority_bits(hashes, np.zeros(1, dtype=np.int64))[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) for every row of ``docs``; ``fp`` is the fingerprint as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x, words) for x in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                   "fp": np.array(found, dtype=np.uint64).view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
            .mapInArrow(each, "doc_id long, text_hash long, fp long"))


def _anchor_masks() -> np.ndarray:
    """By syndrome, the changes that lead to each anchor within two bits; 0 repeats for none."""
    masks = np.zeros((32, 16), dtype=np.int64)
    for s in range(1, 32):
        pairs = [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        masks[s] = [1 << (s - 1), *pairs]
    return masks


def anchors_of(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``fps``, anchor) for all anchors that each fingerprint is copied to."""
    masks = _anchor_masks()
    rows, keys = [], []
    for half in (0, 1):
        word = (fps >> (32 * half)) & 0x7FFFFFFF
        syndrome = np.zeros(len(fps), dtype=np.int64)
        for i in range(31):
            syndrome ^= np.where(word >> i & 1, i + 1, 0)
        near = word[:, None] ^ masks[syndrome]
        keep = np.ones(near.shape, dtype=bool)
        keep[syndrome == 0, 1:] = False
        rows.append(np.nonzero(keep)[0])
        keys.append(near[keep] | half << 31)
    return np.concatenate(rows), np.concatenate(keys)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ between fingerprints held as signed longs."""
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number, it counts the absolute value's bits


def _close(a: np.ndarray, b: np.ndarray, max_bits: Closeness) -> np.ndarray:
    return max_bits(a, b) if callable(max_bits) else differing_bits(a, b) <= max_bits


def _spanning_links(fps: np.ndarray, max_bits: Closeness) -> tuple[Sequence[int], Sequence[int]]:
    """Links that connect what chains of close fingerprints connect, a few per member at most.

    A fingerprint is only compared with those that no link has reached yet, so a dense
    group takes few comparisons and never yields all its pairs.
    """
    left, right = [], []
    rest = np.arange(len(fps))
    if len(fps) <= 1024:  # then it's faster to compare all at once, and most have no link at all
        a, b = np.divmod(np.flatnonzero(_close(fps[:, None], fps[None, :], max_bits)), len(fps))
        if len(a) <= 9 * len(fps):
            return a[a < b], b[a < b]
        rest = np.flatnonzero(np.bincount(a) > 1)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = _close(fps[rest], fps[at], max_bits)
            found, rest = rest[close], rest[~close]
            reached.extend(found)
            left.extend([at] * len(found))
            right.extend(found)
    return left, right


def link_groups(keys: np.ndarray, fps: np.ndarray, max_bits: Closeness) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints within runs of equal ``keys`` (sorted together)."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    after = np.repeat(starts + sizes, sizes)
    a = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= 32), sizes))
    for shift in range(1, 32):
        a = a[a + shift < after[a]]
        if not len(a):
            break
        close = a[_close(fps[a], fps[a + shift], max_bits)]
        left.append(close)
        right.append(close + shift)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        a, b = _spanning_links(fps[start:start + size], max_bits)
        left.append(np.array(a, dtype=np.int64) + start)
        right.append(np.array(b, dtype=np.int64) + start)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def links_within_keys(keyed: DataFrame, max_bits: Closeness, tile: int = TILE, prints: tuple[str, ...] = ("fp",)) -> DataFrame:
    """Edges (a, b) between ``node``s whose ``fp`` are close and who share a ``key``.

    Longer fingerprints may lie in several columns, ``prints``; closeness is then judged by a
    function of two arrays with these columns as last axis.

    A key with over ``tile`` members is only noted at first. Its members are then dealt out:
    they fall into cells, and each pair of cells becomes a group of its own, so no task
    holds more than a few cells of a key.
    """
    found = cut(keyed.repartition("key").sortWithinPartitions("key")
                .mapInArrow(_linker(["key"], max_bits, tile, prints), "a long, b long"))
    large = found.where("b is null").select(F.col("a").alias("key"))
    links = found.where("b is not null")
    if large.isEmpty():
        return links
    members = cut(keyed.join(large, "key", "left_semi"))
    cells = members.groupBy("key").agg(F.ceil(F.count("*") / tile).cast("int").alias("cells"))
    dealt = (members.join(cells, "key").withColumn("cell", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("key", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"),
                     "node", *prints))
    group = ["key", "low", "high"]
    return links.union(dealt.repartition(*group).sortWithinPartitions(*group)
                       .mapInArrow(_linker(group, max_bits, None, prints), "a long, b long"))


def _linker(group: list[str], max_bits: Closeness, limit: int | None, prints: tuple[str, ...]):
    """Link the members of each group in sorted rows; of larger ones, return the key and null."""
    n = len(group)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, skipped = np.zeros((n + 1 + len(prints), 0), dtype=np.int64), None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in (*group, "node", *prints)])
            if skipped is not None:
                rows = rows[:, rows[0] != skipped]
            held = np.concatenate([held, rows], axis=1)
            ends = np.flatnonzero((held[:n] != held[:n, -1:]).any(axis=0))
            if len(ends):
                yield _edges(held[:, :ends[-1] + 1], n, max_bits)
                held = held[:, ends[-1] + 1:]
            if limit and held.shape[1] > limit:
                skipped = held[0, 0]
                yield pa.record_batch({"a": pa.array([skipped], pa.int64()), "b": pa.array([None], pa.int64())})
                held = held[:, :0]
        yield _edges(held, n, max_bits)

    return each


def _edges(rows: np.ndarray, n: int, max_bits: Closeness) -> pa.RecordBatch:
    changes = (rows[:n, 1:] != rows[:n, :-1]).any(axis=0)
    a, b = link_groups(np.cumsum(np.r_[False, changes])[:rows.shape[1]],
                       rows[n + 1] if len(rows) == n + 2 else rows[n + 1:].T, max_bits)
    pairs = np.unique(np.stack([rows[n][a], rows[n][b]]), axis=1)
    return pa.record_batch({"a": pairs[0], "b": pairs[1]})


def _grouped(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_hash, fp, group, component_id) for every row; ``group`` is one of its group's fingerprints."""
    found = cut(fingerprints(docs, words))
    distinct = cut(found.groupBy("fp").agg(F.min("doc_id").alias("low")))

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy(zero_copy_only=False)
            rows, keys = anchors_of(fps)
            for at in range(0, len(rows), 100_000):
                part = slice(at, at + 100_000)
                yield pa.record_batch({"key": keys[part], "node": fps[rows[part]], "fp": fps[rows[part]]})

    keyed = distinct.select("fp").mapInArrow(copies, "key long, node long, fp long")
    components = whole_number_components(links_within_keys(keyed, MAX_BITS))
    of_print = (distinct.join(components, distinct["fp"] == components["node"], "left")
                .select("fp", "low", F.coalesce("component", "fp").alias("group")))
    lowest = of_print.groupBy("group").agg(F.min("low").alias("component_id"))
    return found.join(of_print.drop("low").join(lowest, "group"), "fp", "left")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``fingerprint`` is the SimHash as 16 hex digits. ``component_id`` is the smallest
    ``doc_id`` that links of at most three differing bits reach. Null and empty texts have
    fingerprint zero and link like any other. Rows without ``doc_id`` take the component of
    their fingerprint, null if no row of it has an id. Repeated rows stay repeated.
    """
    return _grouped(docs, words).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row from each near-duplicate group: the one of smallest id, without id only if all are.

    Of rows that share this id, one stays too, unless their texts belong to other groups.
    """
    rows = docs.withColumn("_text", F.xxhash64("text"))
    found = _grouped(docs, words)
    kept = found.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    counted = cut(found.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n")).join(kept, "group"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    repeated = counted.where(is_first & (F.col("n") > 1))

    def of(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        return rows.join(keys, (rows["_text"] == keys["_hash"]) & rows["doc_id"].eqNullSafe(keys["_id"]), how)

    if repeated.isEmpty():
        return of(rows, counted.where(~is_first), "left_anti").select(docs.columns)
    single = of(rows, counted.where(~is_first | (F.col("n") > 1)), "left_anti")
    return single.union(of(rows, repeated, "left_semi").dropDuplicates(["doc_id", "_text"])).select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(load(spark, tables_dir, "documents"))
