"""Results over whole tables, with their checksums and digests, against plain Python."""

import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import contamination, neighbours, packing, sharding, tokens

# Made up for the test: plain, empty, null, repeated and long texts, some with a benchmark passage.
PASSAGE = "Seven small ships left the old harbour before dawn and never came back again"
TEXTS = ["One line.\nAnother line here.", "", None, "naïve Ünïcode 漢字 🔥", f"Before it: {PASSAGE.upper()}! And after.", "word " * 5000,
         "One line.\nsomething else", PASSAGE, PASSAGE, "short"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(n, t, "en", "web", len(t or "")) for n, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(2, PASSAGE), (10, "harbour"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(n, [float(n % 7), 1.0, float(n)]) for n in range(120)]
    spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    spark.createDataFrame([(1, "http://a.net/x", ""), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _tokens(name, text, end):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_contamination_report(spark, tables):
    found = {r.doc_id: r for r in contamination.contamination_report(spark, tables).collect()}
    for n, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        items = [i for i, ok in (("10", "harbour" in words), ("2", "ships" in words)) if ok]
        digest = sha256(",".join(items).encode()).hexdigest()
        assert tuple(found[n])[1:] == (len(words), 14 if items else 0, len(items), digest, bool(items))


def test_document_shards(spark, tables):
    found = {r.doc_id: r for r in sharding.document_shards(spark, tables).collect()}
    places = defaultdict(list)
    for n, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (found[n]["size"], found[n].text_crc32, found[n].law) == (len(data) + 16, zlib.crc32(data), "bytes")
        assert 0 <= found[n].shard < 40
        places[found[n].shard].append(found[n].slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_packed_documents(spark, tables):
    found, filled = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, tables).collect():
        found[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    for n, text in enumerate(TEXTS):
        ids, at = _tokens("byte_bpe_50k.json", text, 1), 0
        for r in sorted(found[n], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 2048


def test_document_tokens(spark, tables):
    found, start = {r.doc_id: r for r in tokens.document_tokens(spark, tables).collect()}, 0
    for n, text in enumerate(TEXTS):
        ids = _tokens(tokens.VOCABULARY, text, 2)
        assert tuple(found[n]) == (n, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_embedding_neighbours(spark, tables):
    vectors = np.array([[n % 7, 1.0, n] for n in range(120)])
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.embedding_neighbours(spark, tables).collect()}
    for query in (0, 100):
        scores = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        near = [n for n in np.lexsort((np.arange(120), scores)) if n != query][:10]
        assert [found[query, k][0] for k in range(1, 11)] == near
        assert [found[query, k][1] for k in range(1, 11)] == scores[near].tolist()
