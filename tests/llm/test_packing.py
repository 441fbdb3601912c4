import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sensorflow.llm.packing import encode_text, hilbert_keys, load_encoding, pack_documents

TEXTS = [None, "", " ", "\n\n  \t x", "Hello  world's 12 ½ ٣", "naïve Ünïcode 漢字 \U0001F600\u200d\U0001F525", "a<|endoftext|>b", "e\u0301 \u00a0\u2003 z\u0085\u2028",
         "\x00\x1c\x1f \x7f", "y" * 3000, "one two " * 4000, "don't DON'T we'll"]


def test_pieces_give_back_every_token(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {n: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for n, t in enumerate(TEXTS)}
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id int, text string, curve string")
    pieces = pack_documents(docs, load_encoding()).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.doc_tokens == len(want[p.doc_id])
        texts[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for n, ids in want.items():
        assert [i for _, part in sorted(texts[n]) for i in part] == ids, repr(TEXTS[n][:30])
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_long_runs_of_white_space():
    tokenizer, encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), load_encoding()
    for text in ["a" + " " * 250_000 + "b", "a" + " \n" * 60_000 + "b c", "\n" * 150_000, " " * 120_001 + "\nx", "x " + "\t" * 100_000 + " y"]:
        assert encode_text(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoding.decode(encode_text(encoding, "a" + " " * 1_200_000 + "b").tolist()) == "a" + " " * 1_200_000 + "b"


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same")] * 3 + [(None, "x")], "doc_id long, text string")
    assert sorted((p.doc_id or 0) for p in pack_documents(docs, load_encoding()).collect()) == [0, 1, 1, 1]
    assert pack_documents(docs.limit(0), load_encoding()).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = (np.arange(16) + 0.5) / 2 - 4
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    walk = points[np.argsort(hilbert_keys(points))]
    assert np.allclose(np.abs(np.diff(walk, axis=0)).sum(axis=1), 0.5)
