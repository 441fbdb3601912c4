import random
import re

import pytest

from sensorflow.llm.contamination import drop_contaminated, find_benchmark_text


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _rows():
    rng = random.Random(8)
    item = lambda n: " ".join(rng.choice(["a", "B", "c", "é", "9"]) for _ in range(n))
    items = [(f"i{n}", item(rng.choice([1, 4, 9, 10, 11, 25]) + 5 * (n > 3))) for n in range(12)]
    items += [(None, "p q r s t u"), ("none", None), ("empty", " ?! "), ("i1", "again the same id")]
    docs = [(n, item(rng.choice([0, 3, 12, 80]))) for n in range(40)]
    docs += [(100 + n, f"before, {(t or '').upper()}. after") for n, (_, t) in enumerate(items)]
    return [*docs, (200, None), (201, ""), (201, ""), (None, items[5][1]), (202, "x " * 50_000 + items[6][1])], items


@pytest.mark.parametrize("pass_bytes", [1_000_000, 60])
def test_equals_looking_up_every_window(spark, pass_bytes):
    docs, items = _rows()
    want = []
    for doc_id, text in docs:
        words, hit, ids = _words(text), set(), set()
        places = {}
        for size in range(1, 11):
            for at in range(len(words) - size + 1):
                places.setdefault(tuple(words[at:at + size]), []).append(at)
        for item_id, passage in items:
            parts = _words(passage)
            size = min(10, len(parts))
            for at in range(len(parts) - size + 1) if size else ():
                for start in places.get(tuple(parts[at:at + size]), ()):
                    hit.update(range(start, start + size))
                    ids |= {item_id} - {None}
        want.append((doc_id or 0, len(words), len(hit), tuple(sorted(ids))))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, row string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = [(r.doc_id or 0, r.benchmark_words, sum(s.end - s.start for s in r.benchmark_spans), tuple(r.benchmark_items))
             for r in find_benchmark_text(table, benchmark, pass_bytes=pass_bytes).collect()]
    assert sorted(found) == sorted(want)
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(i for i, _, hit, _ in want if not hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    assert drop_contaminated(docs, items).count() == 1
    assert drop_contaminated(docs.limit(0), items).count() == 0
