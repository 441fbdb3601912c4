import os
import random

import numpy as np
import pyarrow as pa

from sensorflow.llm.toxicity import (WINDOW, Model, _Trainer, character_grams, drop_toxic, held_out, score_texts,
                                     score_toxicity, train, train_on_labels, windows_of, words_of)
from tests.conftest import data_dir


def test_windows_cover_every_word():
    for n in (1, 24, 32, 33, 56, 57, 1000):
        windows = windows_of(np.arange(1, n + 1))
        assert set(windows.ravel()) - {0} == set(range(1, n + 1)) and windows.shape[1] == WINDOW
        assert (windows > 0).any(axis=1).all()


def test_words_are_runs_of_letters():
    found, words = words_of(pa.array(["Über 12 cats, cats", None, "", "..!", " cats über"]))
    assert [[words[i - 1].as_py() for i in ids] for ids in found] == [["über", "cats", "cats"], [], [], [], ["cats", "über"]]


def test_every_word_has_character_grams():
    grams, starts = character_grams(pa.array(["a", "longer", "ß"]))
    assert np.diff(starts).tolist() == [1, 6 + 4, 1] and starts[-1] == len(grams)
    alone, _ = character_grams(pa.array(["longer"]))
    assert (alone == grams[1:11]).all(), "neighbours don't matter"


def test_gradients_lower_the_loss():
    words = pa.array([f"word{n}" for n in range(40)])
    trainer = _Trainer(Model.start(words[:20]), words)
    windows = np.random.default_rng(1).integers(1, 41, (16, WINDOW))
    labels = np.float32(np.arange(16) % 2)
    loss = lambda: np.logaddexp(0, np.where(labels > 0, -1, 1) * trainer.logits(windows)).mean()
    before = loss()
    for _ in range(60):
        trainer.step(windows, labels, 0.01)
    assert loss() < before / 3


def _area_under_curve(scores, labels):
    ranks = np.argsort(np.argsort(scores, kind="stable")) + 1.0
    ones = labels == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_held_out_documents_are_told_apart(spark):
    # The smaller tables have too few toxic texts to learn the words of four languages from.
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_on_labels(docs, labels)
    scored = score_toxicity(docs, model, ["doc_id"]).where(held_out()).join(labels, "doc_id").where("toxic is not null").toPandas()
    assert _area_under_curve(scored.toxicity.to_numpy(), scored.toxic.to_numpy()) > 0.95


def test_odd_rows(spark):
    rng = random.Random(2)
    mild = lambda n: " ".join(f"mild{rng.randrange(50)}" for _ in range(n))
    texts = [mild(40) + (" vile scum " if n % 3 == 0 else " ") + mild(20) for n in range(300)]
    model = train(texts, [int(n % 3 == 0) for n in range(300)], steps=60)
    rows = [(1, None), (2, ""), (3, "12 ?!"), (4, mild(3000)), (5, mild(3000) + " vile scum " + mild(3000)), (5, None), (None, mild(9))]
    docs = spark.createDataFrame([(*r, "x", 9) for r in rows], "doc_id long, text string, row string, toxicity int")
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.toxicity <= 1 for r in found)
    assert all(r.toxicity == 0 for r in found if r.doc_id in (1, 2, 3))
    alone = {r.doc_id: r.toxicity for r in found if r.text}
    assert alone[5] > 0.5 > alone[4], "one window is enough, wherever it stands"
    assert sorted(r.doc_id or 0 for r in drop_toxic(docs, model, 0.5).collect()) == [0, 1, 2, 3, 4, 5]
    assert drop_toxic(docs, model).columns == docs.columns
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_no_labels_give_the_starting_model():
    model = train([], [])
    assert len(model.known) == 0 and 0 < score_texts(model, pa.array(["some words"]))[0] < 1
