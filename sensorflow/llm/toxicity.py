"""Toxicity scores from a small recurrent network over overlapping windows of words.

Each word enters as its own embedding, if it is known from training, next to the mean
embedding of its hashed character n-grams, which also covers inflected and unseen words. A
bidirectional gated recurrent network reads windows of words, attention pools its states,
and a text scores as its highest-scoring window does. The network is trained here, with
numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import add_columns, load

WINDOW, STRIDE = 32, 24
# Labelled texts to learn from, at most so many of each label.
TOXIC_TEXTS, OTHER_TEXTS = 1500, 2500
THRESHOLD = 0.3
# A word gets an embedding of its own if it occurs in so many of them.
KNOWN_IN_TEXTS = 8

_GRAM_SIZES, _GRAM_BUCKETS = (3, 5), 1 << 15
_WORD_DIM, _GRAM_DIM, _STATE = 8, 8, 8
# Row 0 of the gate inputs is padding: its update gate keeps the state as it is.
_PADDING = np.repeat(np.float32([30, 0, 0]), _STATE)


def words_of(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """The texts' words (runs of letters, in lower case) and the distinct ones among them.

    Each text's words are numbers: 1 is the first of the distinct words.
    """
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast("string"), "")), r"[^\pL]+")
    parts = lists.flatten()
    filled = pc.not_equal(parts, "")
    words = parts.filter(filled).dictionary_encode()
    before = np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))]
    ends = before[np.cumsum(pc.list_value_length(lists).to_numpy())]
    return np.split(words.indices.to_numpy() + 1, ends)[:-1], words.dictionary


def character_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, one word after the other, and where each word's begin.

    The second array has one entry more than there are words.
    """
    letters = np.frombuffer("".join(f"<{w}>" for w in words.to_pylist()).encode("utf-32-le"), dtype="<u4")
    sizes, grams = pc.utf8_length(words).to_numpy() + 2, np.array(_GRAM_SIZES)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters up to the word's end
    following = np.r_[letters, np.zeros(max(_GRAM_SIZES), np.uint32)]
    code, codes = np.zeros(len(letters), np.uint32), []
    for i in range(max(_GRAM_SIZES)):
        code = (code ^ following[i:i + len(letters)]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        if i + 1 in _GRAM_SIZES:
            codes.append(code % np.uint32(_GRAM_BUCKETS))
    counts = np.maximum(sizes[:, None] - grams + 1, 0).sum(axis=1)
    return np.stack(codes, axis=1)[left[:, None] >= grams].astype(np.int64), np.r_[0, np.cumsum(counts)]


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text's word ids; the last ones are padded with 0."""
    if not len(ids):
        return np.zeros((0, WINDOW), dtype=np.int32)
    count = max(1, -(-(len(ids) - WINDOW + STRIDE) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, dtype=np.int32)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _read(gates: np.ndarray, steps: np.ndarray, recurrent: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States after each step (time first); ``kept`` receives what the way back needs."""
    h, states = np.zeros((steps.shape[1], _STATE), np.float32), np.empty((*steps.shape, _STATE), np.float32)
    recurrent = recurrent.reshape(_STATE, 3, _STATE).swapaxes(0, 1).copy()
    for t, words in enumerate(steps):
        inputs, pushed = gates.take(words, axis=1), h @ recurrent
        z, r = _sigmoid(inputs[:2] + pushed[:2])
        new = np.tanh(inputs[2] + r * pushed[2])
        if kept is not None:
            kept.append((h, z, r, new, pushed[2]))
        h = np.add(new, z * (h - new), out=states[t])
    return states


def _read_back(slopes: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and the recurrent weights, from those of the states."""
    inputs, weights = np.empty((*slopes.shape[:2], 3 * _STATE), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(slopes[0])
    for t in range(len(slopes) - 1, -1, -1):
        h, z, r, new, pushed = kept[t]
        slope = slopes[t] + carried
        d_new = slope * (1 - z) * (1 - new * new)
        d_z = slope * (h - new) * z * (1 - z)
        d_r = d_new * pushed * r * (1 - r)
        inputs[t] = np.hstack([d_z, d_r, d_new])
        d_pushed = np.hstack([d_z, d_r, d_new * r])
        weights += h.T @ d_pushed
        carried = slope * z + d_pushed @ recurrent.T
    return inputs, weights


@dataclass
class Model:
    """The network's weights and the words it knows."""
    known: pa.Array
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, known: pa.Array, seed: int = 5) -> Model:
        draw = np.random.default_rng(seed).standard_normal

        def make(scale: float, *shape: int) -> np.ndarray:
            return (draw(shape) * scale).astype(np.float32)

        return cls(known, {
            "words": make(0.1, len(known) + 1, _WORD_DIM), "grams": make(0.3, _GRAM_BUCKETS, _GRAM_DIM),
            "in_f": make(0.3, _WORD_DIM + _GRAM_DIM, 3 * _STATE), "in_b": make(0.3, _WORD_DIM + _GRAM_DIM, 3 * _STATE),
            "bias_f": make(0, 3 * _STATE), "bias_b": make(0, 3 * _STATE),
            "rec_f": make(0.3, _STATE, 3 * _STATE), "rec_b": make(0.3, _STATE, 3 * _STATE),
            "attend": make(0.3, 2 * _STATE), "out": make(0.3, 2 * _STATE), "out_bias": make(0, 1)})

    def parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``embed`` needs: the words' places among the known ones, and their n-grams."""
        ids = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy() + 1
        return ids, *character_grams(words)

    def embed(self, ids: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Word and character embeddings side by side."""
        sums = np.add.reduceat(self.weights["grams"][grams], starts[:-1], axis=0)
        return np.hstack([self.weights["words"][ids], sums / np.diff(starts).astype(np.float32)[:, None]])

    def gates(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Each word's share in the gates, for reading forwards and backwards.

        The three gates come first, then the words, of which row 0 is padding.
        """
        w = self.weights
        return [np.vstack([_PADDING, inputs @ w[f"in_{way}"] + w[f"bias_{way}"]])
                .reshape(-1, 3, _STATE).swapaxes(0, 1).copy() for way in "fb"]

    def pool(self, windows: np.ndarray, gates: list[np.ndarray],
             kept: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, tuple]:
        """A logit per window of rows of the gates, and states, their shares and their worths."""
        w, steps = self.weights, np.ascontiguousarray(windows.T)
        forwards = _read(gates[0], steps, w["rec_f"], kept[0])
        backwards = _read(gates[1], steps[::-1], w["rec_b"], kept[1])
        states = np.concatenate([forwards, backwards[::-1]], axis=2)
        score, worth = (states.reshape(-1, 2 * _STATE) @ np.stack([w["attend"], w["out"]], axis=1)).T.reshape(2, *steps.shape)
        score = np.where(steps > 0, score, np.float32(-1e9))
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        return (share * worth).sum(axis=0) + w["out_bias"], (states, share, worth)


class _Trainer:
    """Gradient steps (Adam) on windows of the training texts."""

    def __init__(self, model: Model, words: pa.Array):
        self.model = model
        self.ids, self.grams, self.starts = model.parts(words)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
        self.steps = 0

    def prepared(self, windows: np.ndarray) -> tuple[np.ndarray, tuple, np.ndarray, list[np.ndarray]]:
        """Local rows for the words of some windows (0 stays padding), with their gates."""
        used, local = np.unique(np.r_[0, windows.ravel()], return_inverse=True)
        rows = used[1:] - 1
        counts = np.diff(self.starts)[rows]
        starts = np.r_[0, np.cumsum(counts)]
        grams = self.grams[np.repeat(self.starts[rows] - starts[:-1], counts) + np.arange(starts[-1])]
        made = (self.ids[rows], grams, starts)
        inputs = self.model.embed(*made)
        return local[1:].reshape(windows.shape), made, inputs, self.model.gates(inputs)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        local, _, _, gates = self.prepared(windows)
        return self.model.pool(local, gates)[0]

    def step(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        w = self.model.weights
        local, (ids, grams, starts), inputs, gates = self.prepared(windows)
        kept_f, kept_b = [], []
        logits, (states, share, worth) = self.model.pool(local, gates, (kept_f, kept_b))
        d_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_worth, d_share = share * d_logit, worth * d_logit
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_states = np.stack([d_worth, d_score], axis=2) @ np.stack([w["out"], w["attend"]])
        flat = states.reshape(-1, 2 * _STATE)
        slopes = {"out": d_worth.ravel() @ flat, "attend": d_score.ravel() @ flat, "out_bias": d_logit.sum(keepdims=True)}
        d_inputs = np.zeros_like(inputs)
        for way, steps, kept, part in (("f", local.T, kept_f, d_states[:, :, :_STATE]),
                                       ("b", local.T[::-1], kept_b, d_states[::-1, :, _STATE:])):
            d_gates, slopes[f"rec_{way}"] = _read_back(part, kept, w[f"rec_{way}"])
            per_word = _sum_rows(steps.ravel(), d_gates.reshape(-1, 3 * _STATE), len(inputs) + 1)[1:]
            slopes[f"in_{way}"], slopes[f"bias_{way}"] = inputs.T @ per_word, per_word.sum(axis=0)
            d_inputs += per_word @ w[f"in_{way}"].T
        slopes["words"] = _sum_rows(ids, d_inputs[:, :_WORD_DIM], len(w["words"]))
        counts = np.diff(starts)
        spread = np.repeat(d_inputs[:, _WORD_DIM:] / counts[:, None], counts, axis=0)
        slopes["grams"] = _sum_rows(grams, spread, _GRAM_BUCKETS)
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            if name in ("words", "grams"):
                w[name] *= 1 - rate * 0.05
            w[name] -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)


def _sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the ``rows`` that share a position."""
    return np.stack([np.bincount(at, column, size) for column in rows.T], axis=1).astype(np.float32)


def train(texts: list[str | None], toxic: list[int], steps: int = 250, seed: int = 5) -> Model:
    """Train on labelled texts: first each window by its text's label, then by the top window.

    The number of steps is fixed, so training takes the same time for any number of texts.
    Without texts of both labels, the model is as it started.
    """
    found, vocabulary = words_of(pa.array(texts, "string"))
    seen = np.bincount(np.concatenate([[0], *map(np.unique, found)]), minlength=len(vocabulary) + 1)[1:]
    model = Model.start(vocabulary.filter(pa.array(seen >= KNOWN_IN_TEXTS)), seed)
    parts = [windows_of(ids) for ids in found]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    if len(set(np.array(toxic)[owner])) < 2:
        return model
    windows, labels = np.concatenate(parts), np.array(toxic, dtype=np.float32)
    trainer, rng = _Trainer(model, vocabulary), np.random.default_rng(seed)
    for step in range(steps):
        picked = rng.integers(0, len(windows), 256)
        trainer.step(windows[picked], labels[owner[picked]], 0.01 if step < steps // 2 else 0.005)
    starts = np.searchsorted(owner, np.arange(len(parts) + 1))
    filled = np.flatnonzero(np.diff(starts))
    for _ in range(steps * 3 // 2):
        some = rng.choice(filled, min(48, len(filled)), replace=False)
        rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in some])
        logits, first = trainer.logits(windows[rows]), np.cumsum(np.r_[0, np.diff(starts)[some]])
        top = np.array([rows[a + np.argmax(logits[a:b])] for a, b in zip(first[:-1], first[1:])])
        trainer.step(windows[top], labels[some], 0.004)
    return model


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """The highest probability of any window, by text; 0 for texts without words."""
    out, (found, words) = np.zeros(len(texts)), words_of(texts)
    if not len(words):
        return out
    gates = model.gates(model.embed(*model.parts(words)))
    parts = [windows_of(ids) for ids in found]
    owner, windows = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
    for k in range(0, len(windows), 1024):
        logits, _ = model.pool(windows[k:k + 1024], gates)
        np.maximum.at(out, owner[k:k + 1024], _sigmoid(logits).astype(float))
    return out


def held_out(doc_id: str = "doc_id"):
    """Whether a document is set aside for measuring, so its label is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled rows of ``docs`` that aren't held out.

    At most ``TOXIC_TEXTS`` and ``OTHER_TEXTS`` of them are used, chosen by a hash of the id.
    Labels other than 0 and 1 and rows without text are passed over.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held_out())
    chosen = None
    for label, most in ((1, TOXIC_TEXTS), (0, OTHER_TEXTS)):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``docs`` (default: all) plus ``toxicity``, from 0 to 1.

    Every window of the whole text is read. Null texts and texts without letters score 0.
    Repeated rows score alike; a column named ``toxicity`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict:
        return {"toxicity": score_texts(sent.value, batch["text"])}

    return add_columns(docs, compute, "toxicity double", {"text": "string"}, docs.columns if keep is None else keep)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return score_toxicity(docs, model).where(F.col("toxicity") < threshold).select(docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the ``labels`` that aren't held out."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, load(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
