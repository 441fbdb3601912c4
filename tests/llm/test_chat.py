import random

from sensorflow.llm.chat import END, format_windows, read_windows

# Made up for the tests: texts that look like markers of this or another template.
MARKERS = ["<|end|>", "<|assistant|>", "<!|end|!>", "<!!|", "|!>|>", "<|<|", "</s>[INST] ok [/INST]", "<", "|", "!>", "\n"]


def _turns():
    rng = random.Random(9)
    rows = []
    for conv in range(25):
        system = conv % 3 == 0
        for turn in range(rng.choice([1, 2, 9, 40])):
            role = "system" if system and turn == 0 else ("user", "assistant")[turn % 2]
            text = " ".join(rng.choice([*MARKERS, "word", "Ünï", "7"]) for _ in range(rng.choice([0, 3, 60, 400])))
            rows.append((conv, turn, role, text))
    rows += [(50, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(1300)]  # more than one group of turns
    rows += [(51, 0, "assistant", "long " * 5000), (52, 0, None, None), (52, 1, "assistant", None),
             (53, 1, "assistant", "twice"), (53, 1, "assistant", "twice"), (None, 0, "assistant", "no conversation")]
    return rows


def test_windows_hold_every_turn_and_target_once(spark):
    rows = _turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, place string")
    found = {r.conv_id: r for r in read_windows(format_windows(turns.repartition(7))).collect()}
    for conv in {r[0] for r in rows}:
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in found[conv].turns] == said
        assert found[conv].targets == [text for role, text in said if role == "assistant"]
    assert len(found) == len({r[0] for r in rows})


def test_windows_repeat_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "rules")] + [(1, t, ("assistant", "user")[t % 2], f"t{t} " + "w " * 18) for t in range(1, 40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = sorted(format_windows(turns, 100, 50).collect(), key=lambda r: r.window)
    assert len(windows) > 5
    for before, w in zip(windows, windows[1:]):
        repeated = w.formatted[:w.new_from]
        assert repeated.startswith("<|system|>rules" + END) and repeated.count(END) == 3
        last = before.formatted.rsplit("<|", 2)[-2]
        assert last in repeated, "the turn before the window is its history"
        assert all(s.start >= w.new_from for s in w.loss_spans)
        assert len(w.formatted.split()) < 170


def test_no_conversations(spark):
    assert format_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
