import random

from sensorflow.llm.components import connected_components, contracted, whole_number_components
from tests.llm.models import components


def _found(edges):
    return {r.node: r.component for r in connected_components(edges).collect()}


def test_random_graph_and_long_chain(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    pairs += [(1000 + i, 1001 + i) for i in range(60)] + [(7, None), (None, 8), (5000, 5000)]
    whole = {(a, b) for a, b in pairs if a is not None and b is not None}
    want = components([n for p in whole for n in p], lambda a, b: (a, b) in whole or (b, a) in whole)
    edges = spark.createDataFrame(pairs, "a long, b long")
    assert _found(edges) == want
    assert _found(contracted(edges.repartition(5), held=20)) == want
    for held in (20, 200, 1_000_000):
        assert {r.node: r.component for r in whole_number_components(edges.repartition(5), held).collect()} == want


def test_no_edges(spark):
    assert _found(spark.createDataFrame([], "a long, b long")) == {}
    assert whole_number_components(spark.createDataFrame([], "a long, b long")).collect() == []
