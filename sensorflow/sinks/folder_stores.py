"""A key-value store and a search index kept as files, with the clients that delivery jobs use.

They stand in for real stores where none is at hand, such as a trial run: every client writes
files of entries in a folder named for its batch, and the newest batch of an entry counts.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES = "store string, name string, entry string, value string"
#: Entries that a client holds at most before it writes them to a file.
FILE_ENTRIES = 100_000


class FolderClient:
    """Writes what it is given to ``folder``, as entries of batch ``batch_id``.

    Each file is written whole. What a failed task has written is written again by its next try,
    as the same entries of the same batch.
    """

    def __init__(self, folder: str, batch_id: int):
        self.folder, self.batch_id = folder, batch_id
        self.lines: list[str] = []

    def hset_many(self, hash_key: str, mapping: dict[str, str]) -> None:
        self._add("hash", hash_key, mapping.items())

    def bulk_index(self, index: str, docs: list[dict], ids: list[str]) -> None:
        self._add("index", index, ((i, json.dumps(doc)) for i, doc in zip(ids, docs)))

    def _add(self, store: str, name: str, entries) -> None:
        self.lines += [json.dumps({"store": store, "name": name, "entry": e, "value": v}) for e, v in entries]
        if len(self.lines) >= FILE_ENTRIES:
            self._write()

    def close(self) -> None:
        self._write()

    def _write(self) -> None:
        if self.lines:
            storage, path = (fs.FileSystem.from_uri(self.folder) if "://" in self.folder
                             else (fs.LocalFileSystem(), self.folder))
            path = f"{path}/batch_id={self.batch_id}"
            storage.create_dir(path)
            with storage.open_output_stream(f"{path}/{uuid.uuid4().hex}.json") as out:
                out.write("\n".join(self.lines).encode())
            self.lines = []


def folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stores' contents: ``store, name, entry, value``."""
    written = spark.read.schema(f"{ENTRIES}, batch_id long").json(folder)
    return written.groupBy("store", "name", "entry").agg(F.max_by("value", "batch_id").alias("value"))
