import zlib
from collections import Counter, defaultdict

from sensorflow.llm.sharding import assign_slots, read_slot_map, rebalance, shard_records, write_slot_map


def test_shards_are_even_and_places_have_no_gaps(spark, tmp_path):
    rows = [(n, "é" * (n * 37 % 500)) for n in range(3000)] + [(None, None), (None, "x"), (5, ""), (5, ""), (6, "l" * 40_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, slot string")
    found = shard_records(docs, 8, str(tmp_path / "map")).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    places, sizes = defaultdict(list), Counter()
    for r in found:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(places) == set(range(8))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    stored = read_slot_map(spark, str(tmp_path / "map"), 1)
    assert all(stored[r.virtual_slot] == r.shard for r in found)
    assert shard_records(docs.limit(0), 8, str(tmp_path / "none")).collect() == []


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, tmp_path):
    loads = {s: 100 + s % 7 for s in range(800)}
    first = assign_slots(loads, 10, 800)
    grown = rebalance(first, loads, 11)
    moved = [s for s in range(800) if first[s] != grown[s]]
    assert {grown[s] for s in moved} == {10} and len(moved) < 800 / 11 * 1.1
    fewer = rebalance(first, loads, 9)
    assert set(fewer) == set(range(9))
    assert sum(a != b for a, b in zip(first, fewer)) < 100
    for version, made in ((1, first), (2, grown)):
        write_slot_map(spark, str(tmp_path), version, made)
    assert [read_slot_map(spark, str(tmp_path), v) for v in (1, 2)] == [first, grown]
