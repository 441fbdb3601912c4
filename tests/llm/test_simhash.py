import random
import re

import numpy as np
import xxhash

from sensorflow.llm.components import connected_components
from sensorflow.llm.simhash import (anchors_of, fingerprint, keep_one_of_each, link_groups, links_within_keys,
                                    near_duplicates)
from tests.llm.models import components


def _slow_fingerprint(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _texts():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one", "ein Wort", "ÄRGER\u00a0x \x0b y\u2028z", "a b " * 700]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 400, 900]))]
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(len(words))] = "other"
            texts.append("  ".join(words))
    return texts + texts[5:20]


def test_fingerprint_counts_bits_of_all_shingles():
    for text in _texts():
        assert fingerprint(text and text.encode()) == _slow_fingerprint(text)


def test_close_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(2)
    left = rng.integers(-2 ** 63, 2 ** 63 - 1, 3000)
    right = left.copy()
    for _ in range(3):
        right ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(left)))
    met = [set(zip(*map(np.ndarray.tolist, anchors_of(fps)))) for fps in (left, right)]
    assert {at for at, _ in met[0] & met[1]} == set(range(len(left)))


def test_the_highest_bit_counts_as_one():
    for lower in (1, 1 << 40, 1 << 62 | 1):
        pair = np.array([5, 5 ^ lower ^ -2 ** 63], dtype=np.int64)
        for copies in (1, 20):  # small and large groups are compared in different ways
            fps = np.repeat(pair, copies)
            a, b = link_groups(np.zeros(len(fps), dtype=np.int64), fps, 3)
            assert (fps[a] != fps[b]).any()


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(_texts(), 10))
    prints = {i: _slow_fingerprint(t) for i, t in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(want.values())) < len(set(prints.values())), "some different fingerprints are linked"
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, fp string, node int")
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_large_groups_are_dealt_out_without_losing_links(spark):
    rng = random.Random(4)
    fps = {n: 0 for n in range(90)}
    for n in fps:
        for _ in range(rng.randrange(7)):
            fps[n] ^= 1 << rng.randrange(20)
    keyed = spark.createDataFrame([(n % 2 and 5 or 9, n, fp) for n, fp in fps.items()], "key long, node long, fp long")
    want = components(fps, lambda a, b: a % 2 == b % 2 and (fps[a] ^ fps[b]).bit_count() <= 3)
    for tile in (8, 1000):
        found = {r.node: r.component for r in connected_components(links_within_keys(keyed, 3, tile)).collect()}
        assert {n: found.get(n, n) for n in fps} == want


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "only here"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicates(docs.limit(0)).collect() == []
    assert keep_one_of_each(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "something else here"), (7, "A B C"), (None, "only here"), (None, "only here"), (9, None)]
    kept = keep_one_of_each(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string"))
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == [
        (0, "only here"), (4, "a b c"), (4, "something else here"), (9, "")]
    assert kept.columns == ["doc_id", "text", "fp"]


def test_a_group_with_few_links_is_compared_at_once():
    fps = np.random.default_rng(4).integers(1 << 62, size=300)
    fps[200:] = fps[:100] ^ 1
    compared = []

    def close(a, b):
        compared.append(1)
        return np.bitwise_count(a ^ b) <= 3

    a, b = link_groups(np.zeros(300, dtype=np.int64), fps, close)
    assert sorted(zip(a.tolist(), b.tolist())) == [(i, 200 + i) for i in range(100)]
    assert len(compared) == 1
