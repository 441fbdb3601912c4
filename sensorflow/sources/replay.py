"""A replayable streaming source over a landed Parquet table, in order of one column.

Offsets are values of the order column (``seq``, ``msg_id``, ``line_id``): a batch
covers ``(start, end]``. The visible end of the stream is the ``until`` option (or the
largest value in the data), so a job can be run to a horizon, stopped, and resumed from
its checkpoint with a later horizon: exactly what a topic with a retention log offers.
Each batch is read in parallel, one partition per Parquet row group overlapping the
range (large row groups as several row slices); only footers are read when planning.

With ``close=true`` the stream ends with one marker row whose order value is past the
end, whose key columns are null and whose event-time column is far in the future. It
is the bounded source's end-of-input signal: it moves the watermark past every pending
window and timer, and stateful operators ignore it.
"""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "sensorflow_replay"
# Far future, yet inside the range pandas can hold in nanoseconds.
END_MARKER_TIME = "2262-01-01T00:00:00"


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))
    return [path]


#: Large row groups are read as several tasks, each keeping this many rows of it.
SLICE_ROWS = 131_072


class _RowGroup(InputPartition):
    def __init__(self, file: str, group: int, start, end, marker: bool = False,
                 offset: int = 0, length: int | None = None):
        super().__init__((file, group, offset))
        self.file, self.group, self.start, self.end, self.marker = file, group, start, end, marker
        self.offset, self.length = offset, length


class _ReplayReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.order = options.get("order", "seq")
        self.until = options.get("until")
        self.close = options.get("close", "false").lower() == "true"
        self.time_col = options.get("time_col")

    def _groups(self):
        import pyarrow.parquet as pq

        out = []
        for f in _files(self.path):
            meta = pq.ParquetFile(f).metadata
            idx = meta.schema.to_arrow_schema().get_field_index(self.order)
            for g in range(meta.num_row_groups):
                st = meta.row_group(g).column(idx).statistics
                lo, hi = (st.min, st.max) if st is not None and st.has_min_max else (None, None)
                out.append((f, g, lo, hi, meta.row_group(g).num_rows))
        return out

    def initialOffset(self) -> dict:
        return {"pos": None, "closed": False}

    def latestOffset(self) -> dict:
        if self.until is not None:
            end = int(self.until)
        else:
            highs = [g[3] for g in self._groups() if g[3] is not None]
            end = int(max(highs)) if highs else None
        return {"pos": end, "closed": self.close}

    def partitions(self, start: dict, end: dict):
        lo, hi = start.get("pos"), end.get("pos")
        parts = []
        if hi is not None and (lo is None or hi > lo):
            for f, g, gmin, gmax, rows in self._groups():
                if gmax is not None and lo is not None and gmax <= lo:
                    continue
                if gmin is not None and gmin > hi:
                    continue
                for offset in range(0, max(rows, 1), SLICE_ROWS):
                    parts.append(_RowGroup(f, g, lo, hi, offset=offset, length=SLICE_ROWS))
        if end.get("closed") and not start.get("closed"):
            parts.append(_RowGroup(_files(self.path)[0], -1, hi, hi, marker=True))
        return parts

    def read(self, partition):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        names = [f.name for f in self.schema.fields]
        if partition.marker:
            import datetime

            arrow_schema = pq.read_schema(partition.file)
            arrow_schema = self._with_instants(pa.schema([arrow_schema.field(n) for n in names]))
            row = {n: None for n in names}
            row[self.order] = (partition.end or 0) + 1
            if self.time_col:
                end = datetime.datetime.fromisoformat(END_MARKER_TIME).replace(
                    tzinfo=datetime.timezone.utc)
                kind = arrow_schema.field(self.time_col).type
                row[self.time_col] = end if pa.types.is_timestamp(kind) else int(end.timestamp())
            yield from pa.Table.from_pylist([row], schema=arrow_schema).to_batches()
            return
        table = pq.ParquetFile(partition.file).read_row_group(partition.group, columns=names)
        if partition.length is not None:
            table = table.slice(partition.offset, partition.length)
        table = table.cast(self._with_instants(table.schema), safe=False)
        col = table.column(self.order)
        mask = pc.less_equal(col, pa.scalar(partition.end, col.type))
        if partition.start is not None:
            mask = pc.and_(mask, pc.greater(col, pa.scalar(partition.start, col.type)))
        for batch in table.filter(mask).to_batches(max_chunksize=65536):
            yield batch

    def _with_instants(self, arrow_schema):
        """The schema with every timestamp as Spark expects it, however the file stores it."""
        import pyarrow as pa

        instant = pa.timestamp("us", tz="UTC")
        return pa.schema([f.with_type(instant) if self.schema[f.name].dataType.typeName() == "timestamp" else f
                          for f in arrow_schema])

    def commit(self, end: dict) -> None:
        return None


class ReplaySource(DataSource):
    """Streaming source ``sensorflow_replay``: options path, order, until, close, time_col."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("give the schema with .schema(...)")

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ReplayReader(schema, self.options)


def register(spark: SparkSession) -> None:
    from sensorflow.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ReplaySource)


def replay_stream(spark: SparkSession, path: str, order: str = "seq", until: int | None = None,
                  close: bool = False, time_col: str | None = None) -> DataFrame:
    """Stream the rows of the Parquet table at ``path`` in ``order``, up to ``until``."""
    register(spark)
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.format(FORMAT).schema(schema).option("path", path)
              .option("order", order).option("close", str(close).lower()))
    if until is not None:
        reader = reader.option("until", str(int(until)))
    if time_col:
        reader = reader.option("time_col", time_col)
    return reader.load()


def stop_points(df: DataFrame, order: str, steps: int) -> list[int]:
    """Horizons that cut ``order`` into ``steps`` runs of similar size, last = the maximum."""
    top = df.agg({order: "max"}).first()[0]
    if steps <= 1 or top is None:
        return [int(top)] if top is not None else []
    probs = [i / steps for i in range(1, steps)]
    cuts = [int(x) for x in df.approxQuantile(order, probs, 0.001)]
    return sorted(set(c for c in cuts if c < top)) + [int(top)]


__all__ = ["ReplaySource", "replay_stream", "stop_points", "register", "json"]
