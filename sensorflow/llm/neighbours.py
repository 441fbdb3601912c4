"""Nearest neighbours by randomly rotated one-bit codes.

A vector is stored as the signs of its randomly rotated direction from the centre of all
vectors, plus two numbers: its distance from the centre, and the inner product between
its direction and its code. They give an estimate of any distance and a bound on the
estimate's error (Gao and Long, "RaBitQ", 2024). Only vectors that may lie among the
nearest by this bound are compared with the query exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import cut, load

# Standard errors within which an estimate is trusted; 4 misses fewer than one in 10,000.
CERTAINTY = 4.0
# Queries of one pass over the candidates; more queries take more passes.
QUERIES_PER_PASS = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, size) of rows with an id and finite components that aren't all zero; repeated rows once."""
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .where(F.expr("vec_id is not null and embedding is not null and exists(embedding, x -> x != 0) and "
                          "forall(embedding, x -> x is not null and abs(x) < double('infinity'))"))
            .dropDuplicates(["vec_id", "embedding"]).withColumn("size", F.size("embedding")))


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed sign bits, distances from the centre, inner products of direction and code)."""
    turned = (vectors - centre) @ rotation(len(centre))
    norms = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.where(norms > 0, norms, 1) / np.sqrt(len(centre))
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, fit, 1.0)


def distance_bounds(bits: np.ndarray, norms: np.ndarray, fit: np.ndarray, queries: np.ndarray,
                    centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, a row per code and a column per query."""
    size = len(centre)
    turned = (queries - centre) @ rotation(size)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    product = (signs @ turned.T.astype(np.float32)).astype(float) / np.sqrt(size) / fit[:, None]
    lengths = np.linalg.norm(turned, axis=1)
    spread = np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit / np.sqrt(max(1, size - 1))
    error = 2 * norms[:, None] * lengths * (CERTAINTY * spread[:, None] + 1e-5)
    middle = norms[:, None] ** 2 + lengths ** 2 - 2 * norms[:, None] * product
    return middle - error, middle + error


def centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean vector for each vector size that occurs."""
    means = (vectors.select("size", F.posexplode("embedding")).groupBy("size", "pos").agg(F.avg("col").alias("mean"))
             .groupBy("size").agg(F.sort_array(F.collect_list(F.struct("pos", "mean"))).alias("means")))
    return {r.size_: np.array([m.mean for m in r.means]) for r in
            means.withColumnRenamed("size", "size_").toLocalIterator()}


def build_index(vectors: DataFrame, middle: dict[int, np.ndarray]) -> DataFrame:
    """Every usable vector with its ``code``, ``norm`` and ``fit``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part in _by_size(batch):
                bits, norms, fit = encode(_matrix(part, size), middle[size])
                yield pa.record_batch({
                    **{c: part[c] for c in ("vec_id", "embedding", "size")},
                    "code": pa.array([b.tobytes() for b in bits], pa.binary()), "norm": norms, "fit": fit})

    return vectors.mapInArrow(each, "vec_id long, embedding array<double>, size int, code binary, norm double, fit double")


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch["size"].to_numpy()
    for size in np.unique(sizes):
        yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


class Nearest:
    """The nearest candidates so far for queries of one vector size."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray, k: int):
        self.ids, self.vectors, self.centre, self.k = ids, vectors, centre, k
        self.found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, norms: np.ndarray, fit: np.ndarray) -> None:
        low, high = distance_bounds(bits, norms, fit, self.vectors, self.centre)
        for q, own in enumerate(self.ids):
            scores, known = self.found[q]
            limit = scores[-1] ** 2 * (1 + 1e-9) if len(scores) == self.k else np.inf
            if len(ids) > self.k:  # one of the k + 1 may be the query itself
                limit = min(limit, np.partition(high[:, q], self.k)[self.k])
            near = np.flatnonzero((low[:, q] <= limit) & (ids != own))
            if len(near):
                exact = np.sqrt(((vectors[near] - self.vectors[q]) ** 2).sum(axis=1))
                scores, known = np.r_[scores, exact], np.r_[known, ids[near]]
                best = np.lexsort((known, scores))[:self.k]
                self.found[q] = scores[best], known[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact Euclidean
    distance; ties go to the smaller id. A row with the query's id is not its neighbour.
    Rows without id and vectors that are null, zero or hold null or non-finite components
    take no part, and vectors of different sizes don't meet. Fewer candidates give fewer
    rows. All vectors are indexed; queries are taken in blocks of about ``per_pass``.
    """
    spark = vectors.sparkSession
    vectors, asked = cut(usable(vectors)), cut(usable(queries))
    middle = centres(vectors)
    index = cut(build_index(vectors, middle))
    passes = asked.count() // per_pass + 1
    results = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number)
        block: dict[int, list] = {}
        for row in part.toLocalIterator():
            block.setdefault(row["size"], []).append((row.vec_id, row.embedding))
        sent = spark.sparkContext.broadcast({
            size: (np.array([i for i, _ in rows], dtype=np.int64), np.array([v for _, v in rows]))
            for size, rows in block.items() if size in middle})
        found = index.mapInArrow(_searcher(sent, middle, k), "query_id long, vec_id long, score double")
        results = found if results is None else results.union(found)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (results.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(sent, middle: dict[int, np.ndarray], k: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {size: Nearest(ids, asked, middle[size], k) for size, (ids, asked) in sent.value.items()}
        for batch in batches:
            for size, part in _by_size(batch):
                if size in state:
                    bits = np.frombuffer(b"".join(part["code"].to_pylist()), dtype=np.uint8).reshape(part.num_rows, -1)
                    state[size].add(part["vec_id"].to_numpy(), _matrix(part, size), bits,
                                    part["norm"].to_numpy(), part["fit"].to_numpy())
        for held in state.values():
            for query, (scores, ids) in zip(held.ids, held.found):
                yield pa.record_batch({"query_id": np.full(len(ids), query), "vec_id": ids, "score": scores})

    return each


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``, over the whole table."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
