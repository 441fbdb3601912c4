from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm.manifest import folded, inclusion_proofs, leaf_digest, positions, proof_report, write_log


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _tree(leaves):
    """(root, siblings by leaf) of a tree built level by level."""
    siblings = [[] for _ in leaves]
    level, under = list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    siblings[leaf] += [level[other] for other in run if other != node]
        level, under = [_hash(*(level[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return level[0], siblings


@pytest.mark.parametrize("log_leaves", [4, 1024])
def test_every_row_proves_the_root(spark, log_leaves):
    rows = [(i * 7 % 101, ("en", "de", None, "é", "=")[min(i % 9, 4)], f"text {i}") for i in range(101)]
    rows += [(3, "en", "repeated"), (3, "en", "repeated"), (None, "en", None), (None, None, ""), (1000, "single", "x")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, root int").repartition(5)
    leaf = leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    found = inclusion_proofs(docs.withColumn("leaf", leaf), "lang", "doc_id", "leaf", log_leaves)
    found = found.withColumn("folded", folded(F.col("leaf"), F.col("steps"))).collect()

    def want_leaf(row):
        return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in row))

    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[1]].append((-1 if row[0] is None else row[0], want_leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _tree([leaf for _, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, upper = _tree([trees[lang][0] for lang in langs])
    want = sorted((leaf, trees[lang][0], root, "".join(siblings + upper[n])) for n, lang in enumerate(langs)
                  for (_, leaf), siblings in zip(sorted(by_lang[lang]), trees[lang][1]))
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.steps)) for r in found) == want
    assert {r.folded for r in found} == {root}


def test_changed_row_does_not_verify(spark):
    rows = spark.createDataFrame([(i, "en", _hash(str(i)), _hash(str(i if i != 2 else 99))) for i in range(5)],
                                 "doc_id int, lang string, leaf string, claimed string")
    assert {r.doc_id: r.verified for r in proof_report(rows).collect()} == {i: i != 2 for i in range(5)}
    assert proof_report(rows.limit(0)).collect() == []


@pytest.mark.parametrize("leaves", range(1, 18))
def test_positions_address_every_node_of_a_log(leaves):
    digests = [_hash(str(i)).encode() for i in range(leaves)]
    log = write_log(digests, (leaves - 1).bit_length())
    level, height = digests, 0
    seen = set()
    while True:
        at = positions(np.arange(len(level) + 1), height, leaves)
        assert [log[p] for p in at[:-1]] == level and at[-1] == -1
        seen.update(at[:-1].tolist())
        if len(level) == 1:
            break
        level = [sha256(b"".join(level[i:i + 2])).hexdigest().encode() for i in range(0, len(level), 2)]
        height += 1
    assert seen == set(range(len(log)))
