"""Key-value hashes and search indexes, written per partition through a client factory.

The client factory runs on the executors (one client per task), so connections are
never shipped from the driver. Clients need two methods:

* hash stores: ``hset_many(hash_key, mapping)`` (e.g. a pipelined ``HSET``);
* search indexes: ``bulk_index(index, docs, ids)`` where ``ids`` may be None (append).

Writes are idempotent when fields or document ids are stable, so replayed batches are
harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sensorflow.session import ship_package


def write_hash_fields(updates: DataFrame, client_factory: Callable[[], object],
                      hash_key: str = "sensor_temperature", batch_rows: int = 5000) -> int:
    """Set ``field -> value`` in hash ``hash_key``; returns the number of fields written."""
    ship_package(updates.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        n = 0
        for batch in batches:
            rows = batch.to_pylist()
            for i in range(0, len(rows), batch_rows):
                chunk = rows[i:i + batch_rows]
                client.hset_many(hash_key, {r["field"]: r["value"] for r in chunk})
                n += len(chunk)
        close = getattr(client, "close", None)
        if close:
            close()
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    out = updates.select("field", "value").mapInArrow(run, "n long")
    return int(out.agg({"n": "sum"}).first()[0] or 0)


def index_documents(docs: DataFrame, client_factory: Callable[[], object], index: str = "sensor",
                    id_col: str | None = None, batch_rows: int = 1000) -> int:
    """Bulk-index every row as a document of string fields; ``id_col`` makes replays safe."""
    ship_package(docs.sparkSession)
    fields = [c for c in docs.columns if c != id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        n = 0
        for batch in batches:
            rows = batch.to_pylist()
            for i in range(0, len(rows), batch_rows):
                chunk = rows[i:i + batch_rows]
                ids = [str(r[id_col]) for r in chunk] if id_col else None
                client.bulk_index(index, [{f: r[f] for f in fields} for r in chunk], ids)
                n += len(chunk)
        close = getattr(client, "close", None)
        if close:
            close()
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    out = docs.mapInArrow(run, "n long")
    return int(out.agg({"n": "sum"}).first()[0] or 0)
