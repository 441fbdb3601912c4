"""Session helpers: building a session and finding a durable working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sensorflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    ``master`` is only set when given, so on a cluster the launcher decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions, the unit used to size chunks and buckets."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and landed outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, which is then registered as the checkpoint
    folder so later calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.removeprefix("file:")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable state")
    path = tempfile.mkdtemp(prefix="sensorflow-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the work root for one run of one job."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its rows and partitions settled.

    Later steps then agree on them, also after executors were lost.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable in Python workers without installing it.

    Operators that run Python inside tasks (Arrow-batched functions, stateful stream
    functions, the replay source) call this. Functions and classes of this package are
    then serialized by value with the task, so executors and the driver-side planner
    need nothing beyond PySpark, pandas and PyArrow.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
