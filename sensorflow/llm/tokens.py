"""Token ids of a corpus in compact binary files.

Ids are numbered by frequency, so that common ones are small, and each number takes one to
four bytes. Their lengths stand apart in control bytes, two bits for each id, which numpy
turns into positions by table lookup without reading byte by byte.

Tasks write ``*.tokens`` files of independent blocks in the order of document ids. Besides
them the folder holds ``ids``, the ids by rank (32 bits each), and ``index``, a Parquet table
with one row per block. Only indexed blocks count, so files of failed tasks do no harm. A
block is, in little-endian order: the number of documents (64 bits); per document a record
(``DOCUMENT``); the control bytes of all documents; their data bytes.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm.common import load
from sensorflow.session import new_work_dir, shuffle_parallelism

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 2
# Bytes of encoded ids in a block; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20
# Ids of a file at least, while there are fewer files than shuffle partitions.
FILE_IDS = 1 << 22
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("ids", "<u8"), ("data", "<u8")])
# By control byte, the bytes that each of its four ids takes.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1


# Words that normalising only lower-cases: printable letters and signs below U+0250, but for İ.
_PLAIN = "^[!-~\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]+$"
# Byte-level vocabularies write each byte as a letter: itself if printable, else the next from U+0100 on.
_BYTE_LETTERS = {byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class _Remembered(dict):
    """Ids by text, from ``encode``, which takes a list of texts not met before."""

    def __init__(self, encode: Callable[[list[str]], Iterator[tuple[int, ...]]], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def pool(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, how many each text has)."""
        if len(self) > self.most:
            self.clear()
        new = [t for t in texts if t not in self]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.update(zip(part, self.encode(part)))
        found = [self[t] for t in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()), sizes


def _picked(pool: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, ends) of the texts ``which``, in that order, from the pool of all texts' ids."""
    starts, parts, ends = np.cumsum(sizes) - sizes, [np.zeros(0, "<u4")], np.zeros(len(which) + 1, dtype=np.int64)
    for at in range(0, len(which), 1 << 20):
        part = which[at:at + (1 << 20)]
        size = sizes[part]
        end = np.cumsum(size)
        ends[at + 1:at + 1 + len(part)] = ends[at] + end
        parts.append(pool[np.repeat(starts[part] - end + size, size) + np.arange(size.sum())])
    return np.concatenate(parts), ends[1:]


class WordTokenizer:
    """Ids of whole texts, for tokenizers that drop white space and so encode each word by itself.

    Every different word of a batch is encoded once. Plain words go straight to the tokenizer's
    model, split by its own pattern, which saves most of the time; others, and those that may
    hold special tokens, take all its steps.
    """

    def __init__(self, definition: str, remembered: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition)
        self.words = _Remembered(lambda words: (
            tuple(x.ids) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)), remembered // 5)
        model = tokenizer.model

        def pieces(texts: list[str]) -> Iterator[tuple[int, ...]]:
            for text in texts:
                letters = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
                yield () if text == " " else tuple([token.id for token in model.tokenize(letters)])

        self.pieces = _Remembered(pieces, remembered)
        parts = json.loads(definition)
        normal = (parts.get("normalizer") or {}).get("normalizers", [])
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
        plain = [s["type"] for s in normal + splits] == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        self.split = regex.compile(splits[0]["pattern"]["Regex"] + "| ").findall if plain else None

    def _pool(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, how many each word has) of different words."""
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring(words, "<|"))
        if self.split is None or not pc.any(plain).as_py():
            return self.words.pool(words.to_pylist())
        chosen = words.filter(plain)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(chosen)], chosen), " ")[0].as_py() + " "
        coded = pa.array(self.split(joined.lower()), pa.string()).dictionary_encode()
        which = coded.indices.to_numpy(zero_copy_only=False)
        ids, ends = _picked(*self.pieces.pool(coded.dictionary.to_pylist()), which)
        ends = ends[which == coded.dictionary.index(" ").as_py()]  # a space ends each word
        others, sizes = self.words.pool(words.filter(pc.invert(plain)).to_pylist())
        sizes = np.r_[np.diff(ends, prepend=0), sizes]
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        found, ends = _picked(np.concatenate([ids, others]), sizes, order)
        return found, np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """By text, its ids and ``end_id`` as little-endian 32-bit numbers; null is an empty text."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        found, ends = _picked(*self._pool(coded.dictionary), coded.indices.to_numpy(zero_copy_only=False))
        ends = np.r_[0, ends][np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)]
        offsets = 4 * np.r_[0, ends + np.arange(1, len(texts) + 1)].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.insert(found, ends, end_id))])


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of numbers below 2**32."""
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), data[np.arange(4) < sizes[:, None]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`encode_ranks` wrote."""
    sizes = LENGTHS[control].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(sizes > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(doc_id, ids) per row: the text's ids and ``end_id``, as little-endian 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(shared.value)
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"], end_id)})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(each, "doc_id long, ids binary"))


def ids_by_frequency(tokens: DataFrame) -> tuple[np.ndarray, int]:
    """(all ids that occur, the most frequent first; how many there are with repeats)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = (tokens.select("ids").mapInArrow(each, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").collect())  # no more rows than the vocabulary has
    return np.array([r.id for r in counts], dtype="<u4"), sum(r.n for r in counts)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = END_OF_TEXT) -> None:
    """Write the ids of all rows of ``docs`` (``doc_id``, ``text``; others are ignored) to a new ``folder``.

    ``definition`` is the tokenizer's JSON text. Null and empty texts have the end id only.
    Documents ascend by id, those without one first; repeated rows are written once each. No
    rows give an index without blocks. All executors must reach ``folder``, by a path or by
    an address that Arrow's file systems know.
    """
    spark = docs.sparkSession
    tokenized(docs, definition, end_id).write.option("compression", "zstd").parquet(f"{folder}/unordered")
    tokens = spark.read.parquet(f"{folder}/unordered")
    order, total = ids_by_frequency(tokens)
    storage, path = _storage(folder)
    with storage.open_output_stream(f"{path}/ids") as out:
        out.write(order.tobytes())
    ranks = np.zeros(int(order.max(initial=0)) + 1, dtype=np.uint32)
    ranks[order] = np.arange(len(order))
    rank_of = spark.sparkContext.broadcast(ranks)
    # Documents go to files by bounds on their ids, found without encoding anything.
    files = max(1, min(total // FILE_IDS, shuffle_parallelism(spark)))
    cuts = F.percentile_approx("doc_id", [n / files for n in range(1, files)] or [0.5], 10 * files)
    bounds = np.unique(np.array(tokens.agg(cuts).first()[0] or [], dtype=np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(rank_of.value[np.frombuffer(ids.as_buffer(), "<u4")]) for ids in batch["ids"]]
            file = np.searchsorted(bounds, batch["doc_id"].fill_null(-2**63).to_numpy(zero_copy_only=False))
            yield pa.record_batch({
                "file": file.astype(np.int32), "doc_id": batch["doc_id"], "ids": pa.array([len(i.as_buffer()) // 4 for i in batch["ids"]], pa.int64()),
                "control": pa.array([c for c, _ in coded], pa.binary()), "data": pa.array([d for _, d in coded], pa.binary())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        index, held, size, earlier = [], [], 0, 0
        storage, path = _storage(folder)
        with storage.open_output_stream(f"{path}/{name}") as out:

            def finish() -> None:
                nonlocal held, size, earlier
                table = np.array([(i or 0, i is not None, n, len(data)) for i, n, _, data in held], DOCUMENT)
                start, ids = out.tell(), int(table["ids"].sum())
                out.write(b"".join([np.array(len(held), "<u8").tobytes(), table.tobytes(), *(h[2] for h in held), *(h[3] for h in held)]))
                index.append({"part": part, "file": name, "start": start, "bytes": out.tell() - start, "earlier": earlier})
                held, size, earlier = [], 0, earlier + ids

            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "control", "data"))):
                    if held and size + len(row[3]) > BLOCK_BYTES:
                        finish()
                    held.append(row)
                    size += len(row[3])
            if held:
                finish()
        schema = pa.schema({"part": pa.int32(), "file": pa.string(), "start": pa.int64(), "bytes": pa.int64(), "earlier": pa.int64()})
        yield pa.RecordBatch.from_pylist(index, schema)
        yield pa.RecordBatch.from_pylist([{"part": part, "earlier": earlier}], schema)  # the file's ids in all

    (tokens.mapInArrow(encode, "file int, doc_id long, ids long, control binary, data binary")
     .repartitionById(files, "file").sortWithinPartitions("doc_id", "ids", "data")
     .mapInArrow(write, "part int, file string, start long, bytes long, earlier long")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document: ``start`` counts the ids of all documents before it."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.where("file is null").select(
        "part", F.coalesce(F.sum("earlier").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    blocks = index.where("file is not null").join(files, "part")
    storage, path = _storage(folder)
    with storage.open_input_stream(f"{path}/ids") as source:
        order = spark.sparkContext.broadcast(np.frombuffer(source.read(), "<u4"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _storage(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with storage.open_input_file(f"{path}/{block['file']}") as source:
                    found = np.frombuffer(source.read_at(block["bytes"], block["start"]), np.uint8)
                table = found[8:8 + int(found[:8].view("<u8")[0]) * DOCUMENT.itemsize].view(DOCUMENT)
                counts = table["ids"].astype(np.int64)
                control = 8 + table.nbytes + np.r_[0, np.cumsum(-(-counts // 4))]
                data = control[-1] + np.r_[0, np.cumsum(table["data"].astype(np.int64))]
                ids = [order.value[decode_ranks(found[control[n]:control[n + 1]], found[data[n]:data[n + 1]], count)].tobytes()
                       for n, count in enumerate(counts)]
                yield pa.record_batch({
                    "doc_id": pa.array(table["doc_id"], mask=table["has_id"] == 0),
                    "start": block["before"] + block["earlier"] + np.cumsum(counts) - counts,
                    "n_tokens": counts, "ids": pa.array(ids, pa.binary())})

    spread = blocks.repartition(max(spark.sparkContext.defaultParallelism, blocks.count() // 64), "file", "start")
    return spread.mapInArrow(each, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ids of each document lie in the token files of ``documents``, with their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    folder = new_work_dir(spark, "tokens")
    write_token_files(load(spark, tables_dir, "documents"), folder, definition)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
