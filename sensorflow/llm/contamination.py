"""Benchmark decontamination: Wu-Manber search for many test passages at once.

The symbols are words. For patterns of one length the search looks at the last two words
under the pattern's end. A shift table says how far the next position lies at which these
two words could belong to any pattern, so most words are never looked at. Where the shift
is zero, the two words select a bucket of patterns with this suffix, and comparing word by
word confirms an occurrence (Wu and Manber, "A fast algorithm for multi-pattern
searching", 1994).
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import add_columns, cut, load

WINDOW_WORDS = 10
# Benchmark text that one pass over the documents searches for; more takes more passes. Its
# search tables take about 120 times as much memory.
PASS_BYTES = 8_000_000

# Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return (text or b"").translate(WORD_BYTES).split()


class Patterns:
    """Word sequences of one length, each with the items it comes from."""

    def __init__(self, length: int, items: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, ids in items.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(length - end, self.shift.get(part, self.longest_shift))
            self.buckets[pattern[-self.block:]][pattern] = ids

    def occurrences(self, words: list[bytes]):
        """(position of the first word, items) of every occurrence, in order."""
        length, block, longest, shift = self.length, self.block, self.longest_shift, self.shift
        end, n = length, len(words)
        while end <= n:
            suffix = tuple(words[end - block:end])
            step = shift.get(suffix, longest)
            if step:
                end += step
                continue
            ids = self.buckets[suffix].get(tuple(words[end - length:end]))
            if ids is not None:
                yield end - length, ids
            end += 1


def build_patterns(items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables for all windows of ``window`` words; a shorter item is one window."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1) if size else ():
            by_length[size][tuple(words[at:at + size])].update([item_id] if item_id is not None else [])
    return [Patterns(length, dict(found)) for length, found in by_length.items()]


def search(words: list[bytes], patterns: list[Patterns]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans (first word, word after the last) of all occurrences, and their items."""
    spans, ids = [], set()
    for group in patterns:
        for start, found in group.occurrences(words):
            spans.append((start, start + group.length))
            ids |= found
    return _merged(spans), ids


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


FOUND = ("benchmark_words long, benchmark_spans array<struct<start: int, end: int>>, "
         "benchmark_items array<string>")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                        window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``keep`` columns of ``docs`` (default: all) plus what benchmark items occur in ``text``.

    ``benchmark_words`` counts the words of the text, ``benchmark_spans`` holds the word
    spans that occur in an item, merged and in order, and ``benchmark_items`` the sorted
    ids (as strings) of items with an occurring window. Null and empty texts have no words
    and no spans. Items without words are never found; items without an id give spans but
    are not listed; items that share an id count once. An empty benchmark finds nothing.

    The benchmark is read in blocks of about ``pass_bytes`` of text. Each block is one
    pass over the documents, so memory stays bounded however large the benchmark is.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary")
                             .alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // pass_bytes + 1
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        tables = docs.sparkSession.sparkContext.broadcast(
            build_patterns([(r.item_id, bytes(r.text)) for r in block.toLocalIterator()], window))
        last = k == passes - 1
        docs = _one_pass(docs, tables, bool(k), keep if last else [*{*keep, "text"}])
        docs = docs if last else cut(docs)
    return docs.select(*[c for c in keep if c not in _NAMES], *_NAMES)


_NAMES = ["benchmark_words", "benchmark_spans", "benchmark_items"]


def _one_pass(docs: DataFrame, tables, again: bool, keep: list[str]) -> DataFrame:
    earlier = {"benchmark_spans": "array<struct<start: int, end: int>>", "benchmark_items": "array<string>"}

    def compute(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        before = zip(*(batch[c].to_pylist() for c in earlier)) if again else [((), ())] * len(texts)
        counts, spans, items = [], [], []
        for text, (old_spans, old_items) in zip(texts, before):
            words = words_of(text)
            found, ids = search(words, tables.value)
            counts.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in
                          _merged([*found, *((s["start"], s["end"]) for s in old_spans)])])
            items.append(sorted(ids.union(old_items)))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return {"benchmark_words": pa.array(counts, pa.int64()), "benchmark_spans": pa.array(spans, span),
                "benchmark_items": pa.array(items, pa.list_(pa.string()))}

    return add_columns(docs, compute, FOUND, {"text": "string", **(earlier if again else {})}, keep)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those whose text holds any window of a benchmark item."""
    return (find_benchmark_text(docs, benchmark).where(F.size("benchmark_spans") == 0)
            .select(docs.columns))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and from which items."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, load(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("benchmark_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "benchmark_items"), 256).alias("items_sha256"),
        (F.size("benchmark_spans") > 0).alias("contaminated"))
