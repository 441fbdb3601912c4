"""Repair of conversation structure with the fewest edits, found once for repeated patterns.

A sound conversation is an optional system row, then user and assistant rows in turn. For the
search a row is one of 16 symbols: its role and its fault. What a symbol can do to a
conversation is a small matrix: from each state of the conversation to each other, the
cheapest edits. Matrices of neighbouring rows multiply (costs add, the lesser one wins), so a
matrix can stand for any number of rows.

Most conversations share their patterns. Frequent pairs of symbols therefore become rules of a
grammar (Re-Pair), counted over all conversations, and each rule's matrix is computed once
from those of its two parts. The edits in it are ropes that point to the parts' edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import cut

SPACE = " \t\n\x0b\x0c\r"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SYMBOLS = 16
# How a conversation can end so far: empty, or after a row of one of the three roles.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_AFTER = {SYSTEM: {EMPTY: AFTER_SYSTEM},
          USER: dict.fromkeys((EMPTY, AFTER_SYSTEM, AFTER_ASSISTANT), AFTER_USER),
          ASSISTANT: {AFTER_USER: AFTER_ASSISTANT}}
RETITLE, DELETE, INSERT, LEFT_TRUNCATED = 2, 3, 2, 1
# Rounds in which pairs are counted. More rules save work, they don't change results.
ROUNDS = 6

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _joined(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 64 else (a, b)


def before(a: Rope, b: Rope) -> bool:
    """Whether the text of ``a`` sorts before that of ``b``; parts that both share aren't read."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            same = min(len(x), len(y))
            if x[:same] != y[:same]:
                return x[:same] < y[:same]
            x, y = x[same:], y[same:]
        for parts, rope in ((left, x), (right, y)):
            if rope:
                parts.extend([rope] if isinstance(rope, str) else reversed(rope))
    return bool(right)


def text_of(rope: Rope) -> str:
    parts, out = [rope], []
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            parts.extend(reversed(part))
    return "".join(out)


def _keep_best(found: Matrix, step: tuple[int, int], cost: int, edits: Rope) -> None:
    best = found.get(step)
    if best is None or cost < best[0] or cost == best[0] and before(edits, best[1]):
        found[step] = cost, edits


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits for the rows of ``first``, then those of ``second``.

    All edits of a matrix end with a row's own edit and hold one for each row. So none is the
    beginning of another, and the least text of two parts gives the least of the whole.
    """
    found: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for (entry, end), (more, rest) in second.items():
            if entry == middle:
                _keep_best(found, (start, end), cost + more, _joined(edits, rest))
    return found


def _inserted() -> dict[tuple[int, int], int]:
    """Rows to insert to get from one state to another; none leads back to an earlier row's role."""
    steps = {(state, state): 0 for state in range(4)}
    for _ in range(2):
        for (start, end), count in list(steps.items()):
            for role in (USER, ASSISTANT):
                if end in _AFTER[role]:
                    steps.setdefault((start, _AFTER[role][end]), count + 1)
    return steps


def symbol_matrix(symbol: int) -> Matrix:
    """What inserting rows and then keeping, retitling or deleting the symbol's row can do."""
    role, fault = divmod(symbol, 4)
    found: Matrix = {}
    for (start, entry), count in _inserted().items():
        ways = [("D", DELETE, entry)]
        if fault not in (BLANK, DUPLICATE):
            left = LEFT_TRUNCATED if fault == TRUNCATED else 0
            if entry in _AFTER.get(role, ()):
                ways.append(("K", left, _AFTER[role][entry]))
            ways += [("R", RETITLE + left, _AFTER[to][entry]) for to in (USER, ASSISTANT) if entry in _AFTER[to]]
        for letter, cost, end in ways:
            _keep_best(found, (start, end), INSERT * count + cost, "I" * count + letter)
    return found


def matrices(rules: list[tuple[int, int]]) -> list[Matrix]:
    """One matrix per symbol, then one per rule from those of its parts."""
    found = [symbol_matrix(s) for s in range(SYMBOLS)]
    for left, right in rules:
        found.append(product(found[left], found[right]))
    return found


def cheapest_edits(symbols: list[int], of: list[Matrix]) -> tuple[int, str]:
    """(cost, edits) for a conversation of these symbols and rules; ties go to the least text."""
    state: Matrix = {(EMPTY, EMPTY): (0, "")}
    for symbol in symbols:
        state = product(state, of[symbol])
    ends: Matrix = {}
    for (_, end), (cost, edits) in state.items():
        count = {EMPTY: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}[end]
        _keep_best(ends, (0, 0), cost + INSERT * count, _joined(edits, "I" * count))
    cost, edits = ends[0, 0]
    return cost, text_of(edits)


def apply_rules(text: np.ndarray, rules: list[tuple[int, int]]) -> np.ndarray:
    """``text`` (symbols, -1 between conversations) with each rule's pair replaced, in order."""
    for number, (left, right) in enumerate(rules, SYMBOLS):
        at = np.flatnonzero((text[:-1] == left) & (text[1:] == right))
        if left == right and len(at):  # of a run, every second pair
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - run) % 2 == 0]
        text[at] = number
        text = np.delete(text, at + 1)
    return text


def _symbols(texts: list[str]) -> np.ndarray:
    """Letters from ``a`` as numbers, -1 after each text."""
    found = np.frombuffer("".join(t + "`" for t in texts).encode(), np.uint8).astype(np.int32)
    return found - ord("a")


def learn_rules(conversations: DataFrame, rounds: int = ROUNDS) -> list[tuple[int, int]]:
    """Rules for the most frequent pairs of symbols in column ``symbols`` of all conversations."""
    rules: list[tuple[int, int]] = []
    for _ in range(rounds):
        def pairs(batches: Iterator[pa.RecordBatch], known: tuple = tuple(rules)) -> Iterator[pa.RecordBatch]:
            size = SYMBOLS + len(known)
            counts = np.zeros(size * size, dtype=np.int64)
            for batch in batches:
                text = apply_rules(_symbols(batch["symbols"].to_pylist()), known)
                inside = (text[:-1] >= 0) & (text[1:] >= 0)
                counts += np.bincount(text[:-1][inside] * size + text[1:][inside], minlength=size * size)
            pair = np.flatnonzero(counts)
            yield pa.record_batch({"a": pair // size, "b": pair % size, "n": counts[pair]})

        counts = (conversations.select("symbols").mapInArrow(pairs, "a long, b long, n long")
                  .groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "a", "b"))
        used: set[int] = set()
        for pair in counts.collect():  # at most the square of the symbols and rules so far
            if not used & {pair.a, pair.b}:  # so this round's rules don't depend on their order
                rules.append((pair.a, pair.b))
                used |= {pair.a, pair.b}
        if not used:
            break
    return rules


def _sequences(rows: DataFrame) -> DataFrame:
    """(conv_id, symbols, runs): each conversation's rows as letters, and where runs of them start."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("at")) > 1
    fault = (F.when(F.col("end") == "", BLANK).when(seen, DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    slim = rows.select("conv_id", "at", role.alias("role"), F.substring(text, -1, 1).alias("end"),
                       F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"))
    letters = slim.select("conv_id", "at", F.char(F.lit(ord("a")) + 4 * F.col("role") + fault).alias("letter"))
    runs = (letters.groupBy("conv_id", F.shiftright("at", 33).alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("rows"))
            .select("conv_id", F.col("rows")[0]["at"].alias("at"), F.array_join("rows.letter", "").alias("symbols")))
    return (runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "symbols"))).alias("runs"))
            .select("conv_id", F.array_join("runs.symbols", "").alias("symbols"),
                    F.transform("runs", lambda r: F.struct(r["at"].alias("at"), F.length(r["symbols"]).alias("rows"))).alias("runs")))


def _findings(symbols: str, text: list[int], of: list[Matrix]) -> tuple:
    numbers = np.frombuffer(symbols.encode(), np.uint8) - ord("a")
    faults, roles = np.bincount(numbers % 4, minlength=4), numbers // 4
    pairs = 4 * roles[:-1] + roles[1:]
    legal = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    return (*faults[[BLANK, DUPLICATE, TRUNCATED]].tolist(), int((~legal).sum()), *cheapest_edits(text, of))


def _repaired(conversations: DataFrame, rules: list[tuple[int, int]]) -> DataFrame:
    """Faults, cost and edits by conversation."""
    shared = conversations.sparkSession.sparkContext.broadcast(matrices(rules))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            texts = batch["symbols"].to_pylist()
            short = apply_rules(_symbols(texts), rules)
            ends = np.flatnonzero(short < 0)
            found = []
            for symbols, start, end in zip(texts, np.r_[0, ends[:-1] + 1], ends):
                if symbols not in known:
                    if len(known) > 50_000:
                        known.clear()
                    known[symbols] = _findings(symbols, short[start:end].tolist(), shared.value)
                found.append(known[symbols])
            names = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
            kinds = [pa.int64()] * 5 + [pa.string()]
            yield pa.record_batch({"conv_id": batch["conv_id"], "runs": batch["runs"], **{
                name: pa.array([f[n] for f in found], kind) for n, (name, kind) in enumerate(zip(names, kinds))}})

    return conversations.mapInArrow(each, "conv_id long, runs array<struct<at:long,rows:int>>, blank long, duplicate long, "
                                          "truncated long, illegal long, cost long, audit string")


def _edits(repaired: DataFrame) -> DataFrame:
    """One row per edit: its ``place`` among the rows that stay, its role, and ``at``, the row it edits.

    Inserted rows have a negative ``at``, which no row has.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, runs, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "runs", "audit"))):
                letters = np.frombuffer(audit.encode(), "S1")
                stays, own = letters != b"D", letters != b"I"
                place = np.cumsum(stays) - stays
                at = -1 - runs[0]["at"] - np.arange(len(letters))
                at[own] = np.concatenate([r["at"] + np.arange(r["rows"]) for r in runs])
                turn = place - stays.sum() % 2  # an odd number of rows starts with a system row
                role = np.where(turn < 0, "system", np.where(turn % 2 == 0, "user", "assistant"))
                yield pa.record_batch({"conv_id": pa.array([conv_id] * len(letters), pa.int64()), "place": place,
                                       "at": at, "edit": pa.array(letters.astype(str)), "new_role": pa.array(role)})

    return repaired.select("conv_id", "runs", "audit").mapInArrow(
        each, "conv_id long, place long, at long, edit string, new_role string")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, edits) for ``rows`` with ``conv_id, turn, role, text``; others are ignored.

    Rows are taken by ``turn``, nulls first; equal turns by role and a hash of their text. A
    row's fault is the first of: blank; duplicate of an earlier row's role and text; truncated,
    so not ending with a full stop, exclamation or question mark. Roles count by their first
    letter. Null roles and texts count as empty. Edits keep (K), retitle (R), delete (D) or
    insert (I) a row; blank and duplicate rows must go.

    ``conversations``: ``conv_id``; ``gaps``, missing turn numbers; how many rows are ``blank``,
    ``duplicate``, ``truncated``; ``illegal`` neighbours; the ``cost`` of the cheapest edits and
    their letters, ``audit``. ``edits``: one row per edit with ``conv_id, place, edit, turn,
    role, text``, where ``place`` orders the rows that stay. No rows give no rows.
    """
    keys = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.xxhash64("text").alias("tie"))
    order = ["conv_id", "turn", "role", "tie"]
    placed = cut(keys.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
                 .withColumn("at", F.monotonically_increasing_id()))
    sequences = cut(_sequences(placed))
    found = cut(_repaired(sequences, learn_rules(sequences)))
    turns = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = found.withColumnRenamed("conv_id", "_id").join(turns, F.col("_id").eqNullSafe(turns["conv_id"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = _edits(found).join(placed.drop("conv_id"), "at", "left")
    return report, edits.select(
        "conv_id", "place", "edit", "turn", F.when(F.col("edit").isin("I", "R"), F.col("new_role")).otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_hashes(edits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of ``role:text`` of all rows that stay, line by line.

    Rows are hashed as they stream by, so a conversation may be of any length.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            ids, hashes = zip(*finished) if finished else ((), ())
            return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(hashes, pa.string())})

        current, running = None, None
        for batch in batches:
            finished = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role or ''}:{text or ''}".encode()
                if running is None or conv_id != current:
                    if running is not None:
                        finished.append((current, running.hexdigest()))
                    current, running = conv_id, sha256(line)
                else:
                    running.update(b"\n" + line)
            yield done()
        finished = [] if running is None else [(current, running.hexdigest())]
        yield done()

    return (edits.where("edit != 'D'").select("conv_id", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").mapInArrow(each, "conv_id long, repaired_sha256 string"))


def repair_report(rows: DataFrame, all_ids: DataFrame) -> DataFrame:
    """What :func:`repair_conversations` finds for every ``conv_id`` of ``all_ids``, with the repaired text's hash.

    A conversation without rows has zeros and no edits.
    """
    report, edits = repair_conversations(rows)
    hashes = conversation_hashes(edits)
    ids = all_ids.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    joined = (ids.join(report, ids["_id"].eqNullSafe(report["conv_id"]), "left").drop("conv_id")
              .join(hashes, ids["_id"].eqNullSafe(hashes["conv_id"]), "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
