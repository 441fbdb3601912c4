"""Sequence packing along a space-filling curve.

Documents become hashed vectors of their byte 4-grams, projected to three dimensions. Their
place on a Hilbert curve through that space is the sort key, so neighbours on the curve
have similar text. Spark range-sorts the documents by it, and each partition fills its
sequences with the documents in that order, cutting one where a sequence is full. Only the
last sequence of a partition has padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import add_columns, load

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
DIMENSIONS, BITS, BUCKETS = 3, 16, 4096

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space that a splitting pattern would give up on, from its first character on.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's ids. Very long runs of white space are encoded apart.

    A run's last character belongs to what follows it.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32))
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def load_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """Byte-level BPE with 50,257 ids, from its rank file in ``folder`` (or TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe-50k", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))


def document_point(text: bytes, projection: np.ndarray) -> np.ndarray:
    """A text's coordinates: its hashed, damped and normalised 4-gram counts, projected."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, max(1, len(data) - 3), 1_000_000):
        part = data[at:at + 1_000_003].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts @ projection / max(1.0, np.sqrt(counts @ counts))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point on a Hilbert curve through the cube from -4 to 4 (Skilling, 2004)."""
    top = 1 << BITS
    x = np.clip((points + 4) * (top / 8), 0, top - 1).astype(np.int64).T.copy()
    bit = top >> 1
    while bit > 1:
        for i in range(DIMENSIONS):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(upper, bit - 1, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros_like(x[0]), top >> 1
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            key = key << 1 | x[i] >> b & 1
    return key


def pack_documents(docs: DataFrame, encoding: tiktoken.Encoding, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all rows of ``docs`` (``doc_id``, ``text``; others are ignored) in sequences.

    A document's tokens are those of its text plus an end token, so null and empty texts
    have one. Per piece: ``doc_id``; ``start`` in its document; ``length``; ``ids`` as
    little-endian 32-bit numbers; ``doc_tokens``; ``sequence_id``; ``offset`` in the
    sequence. Copies lie side by side; repeated rows are packed once each. An empty table
    gives no pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(encoding)
    projection = _projection()

    def place(batch: pa.RecordBatch) -> dict:
        points = [document_point(x or b"", projection) for x in batch["text"].cast(pa.binary()).to_pylist()]
        return {"curve": hilbert_keys(np.array(points).reshape(-1, DIMENSIONS))}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode_text(vocabulary.value, text or ""), END_OF_TEXT).astype("<u4")
                start = 0
                while start < len(ids):
                    part = ids[start:start + length - filled]
                    out.append((doc_id, start, len(part), part.tobytes(), len(ids), sequence, filled))
                    start, filled, size = start + len(part), filled + len(part), size + len(part)
                    if filled == length:
                        sequence, filled = sequence + 1, 0
                if size > 1_000_000:
                    yield _pieces(out, names)
                    out, size = [], 0
            if out:
                yield _pieces(out, names)

    placed = add_columns(docs, place, "curve long", {"text": "string"}, ["doc_id", "text"])
    return (placed.select(F.col("doc_id").cast("long"), "text", "curve")
            .repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text")
            .mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long"))


def _pieces(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = {"ids": pa.binary()}
    return pa.record_batch({n: pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, zip(*rows))})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of 2048, with checksums of the ids."""
    pieces = pack_documents(load(spark, tables_dir, "documents"), load_encoding())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
