import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorflow.llm.tokens import VOCABULARY, WordTokenizer, decode_ranks, encode_ranks, read_token_files, write_token_files

# Made up for the test: odd white space, joined and decomposed letters, markers inside a text.
TEXTS = [None, "", " ", "\n\n \t x", "Hello  WORLD's 12 ½ ٣", "naïve Ünïcode 漢字漢 \U0001F600‍\U0001F525", "a<|endoftext|>b <|startoftext|>",
         "é ́x    z\u0085 y \x0b\x0c\x1c\x1f\x00", "y" * 3000, "one two " * 40_000, "don't DON'T we'll\r\n'S", "İstanbul 가"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_files_give_back_every_id_in_order(spark, definition, tmp_path):
    tokenizer = Tokenizer.from_str(definition)
    rows = [((n * 5) % 12, t) for n, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (3, "other"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, ids string")
    write_token_files(docs.repartition(4), str(tmp_path), definition)
    found = read_token_files(spark, str(tmp_path)).collect()

    def want_ids(text):
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]

    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == \
        sorted((i or -1, want_ids(t)) for i, t in rows)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_every_letter_is_encoded_as_by_the_tokenizer(definition):
    letters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = ["".join(letters[at:at + 40]) for at in range(0, len(letters), 40)] + letters[:0x600]
    texts += [f"x{c}y'S{c}'ll {c}{c}" for c in letters[:0x600]] + ["<|x|> a<|endoftext|>", "Σ ΑΣ. ǅ ß ẞ"]
    tokenizer = Tokenizer.from_str(definition)
    found = WordTokenizer(definition).encode(pa.array(texts), 2).to_pylist()
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], ascii(text)


def test_many_blocks(spark, definition, tmp_path):
    docs = spark.createDataFrame([(i, f"word{i} " * (400_000 if i == 7 else 20_000)) for i in range(60)], "doc_id long, text string")
    write_token_files(docs, str(tmp_path), definition)
    assert spark.read.parquet(f"{tmp_path}/index").where("file is not null").count() > 2
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path)).collect()}
    tokenizer = WordTokenizer(definition)
    for i in (0, 7, 59):
        word, end = tokenizer.encode(pa.array([f"word{i}", None]), 2).to_pylist()
        want = word[:-4] * (400_000 if i == 7 else 20_000) + end
        assert zlib.crc32(found[i].ids) == zlib.crc32(want)
    assert max(r.start + r.n_tokens for r in found.values()) == sum(r.n_tokens for r in found.values())


def test_no_documents(spark, definition, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path), definition)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_numbers_of_every_length_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    for count in range(len(ranks) + 1):
        control, data = (np.frombuffer(x, np.uint8) for x in encode_ranks(ranks[:count]))
        assert len(control) == -(-count // 4)
        assert decode_ranks(control, data, count).tolist() == ranks[:count].tolist()
