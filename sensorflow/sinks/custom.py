"""Exports through user-written writers: the store shows all rows of an export, or none.

A writer has hooks for its tasks (``open``, ``write``, ``close``) and one that makes the whole
export visible (``commit``). Spark's data source writer calls them: the commit comes once,
after every task has succeeded, and a task that fails is tried again from its first row.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from sensorflow.session import ship_package


class ExportWriter:
    """Base class for user writers. Every try of a task gets a copy of its own.

    ``open`` prepares the task's part of the store, ``write`` takes its rows, in batches, and
    ``close`` ends the part and returns a receipt. ``commit`` gets the receipts of all tasks.
    ``abort`` gets those of the tasks that had succeeded when the export failed. Rows must not
    show in the store before ``commit``.
    """

    def open(self, schema: pa.Schema) -> None:
        return None

    def write(self, batch: pa.RecordBatch) -> None:
        raise NotImplementedError

    def close(self) -> str:
        return ""

    def commit(self, receipts: list[str]) -> None:
        return None

    def abort(self, receipts: list[str]) -> None:
        return None


class _Receipt(WriterCommitMessage):
    def __init__(self, text: str):
        self.text = text


class _Tasks(DataSourceArrowWriter):
    def __init__(self, writer: ExportWriter):
        self.writer = writer

    def write(self, iterator) -> WriterCommitMessage:
        opened = False
        for batch in iterator:
            if not opened:
                self.writer.open(batch.schema)
                opened = True
            self.writer.write(batch)
        return _Receipt(self.writer.close() if opened else "")

    def commit(self, messages) -> None:
        self.writer.commit([m.text for m in messages if m is not None and m.text])

    def abort(self, messages) -> None:
        self.writer.abort([m.text for m in messages if m is not None and m.text])


def export(rows: DataFrame, writer: ExportWriter) -> None:
    """Send all ``rows`` through ``writer``. If it fails, the store stays as it was."""
    spark = rows.sparkSession
    ship_package(spark)
    format_name = f"export_{uuid.uuid4().hex}"

    class Export(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            return _Tasks(writer)

    spark.dataSource.register(Export)
    rows.write.format(format_name).mode("append").save()


class FolderStoreWriter(ExportWriter):
    """Keeps exports as Parquet files in any folder that Arrow can reach.

    Only files that an export's list names belong to the store. The list is written last, in
    one piece, so readers see the whole export at once, and files of failed tasks never.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _storage(self) -> tuple[fs.FileSystem, str]:
        storage, path = fs.FileSystem.from_uri(self.folder) if "://" in self.folder else (fs.LocalFileSystem(), self.folder)
        storage.create_dir(path)
        return storage, path

    def open(self, schema: pa.Schema) -> None:
        storage, path = self._storage()
        self.file = f"{uuid.uuid4().hex}.parquet"
        self.out = pq.ParquetWriter(f"{path}/{self.file}", schema, filesystem=storage)

    def write(self, batch: pa.RecordBatch) -> None:
        self.out.write_batch(batch)

    def close(self) -> str:
        self.out.close()
        return self.file

    def commit(self, receipts: list[str]) -> None:
        storage, path = self._storage()
        name = f"{path}/{uuid.uuid4().hex}"
        with storage.open_output_stream(f"{name}.new") as out:
            out.write(json.dumps(receipts).encode())
        storage.move(f"{name}.new", f"{name}.export")

    def contents(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows of all exports that were committed."""
        storage, path = self._storage()
        lists = [f for f in storage.get_file_info(fs.FileSelector(path)) if f.path.endswith(".export")]
        files = []
        for found in lists:
            with storage.open_input_stream(found.path) as source:
                files += json.loads(source.read())
        if not files:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.folder}/{name}" for name in files])
