"""Session defaults and shared storage locations.

Every job in the package assumes UTC for dates, months and load times, and
writes its intermediate and published tables below one shared folder: the
folder the cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"

#: Tables stored by :func:`materialize` inside each open :func:`scratch` block.
_scratch: list[list[str]] = []


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; months and load days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def builder_defaults(
    builder: SparkSession.Builder, shuffle_partitions: int = 2000
) -> SparkSession.Builder:
    """Settings a production session should carry for these jobs.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions (one customer may hold a tenth of all orders).
    ``shuffle_partitions`` is the upper bound AQE coalesces down from; size
    it so the largest shuffle (the raw order deduplication) gives partitions
    of a few hundred megabytes, about input bytes / 256 MB. Stream state uses
    the RocksDB store so redelivery digests and running totals spill to disk
    instead of living on the executor heap.
    """
    return (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be set: any default would be a folder of one machine, where the
    other machines couldn't read what a job stores between its steps.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/ordersmith/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back:
    later plans start from the stored rows instead of recomputing (and
    re-sampling) the lineage. One write job, no second pass."""
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/data"
    if _scratch:
        _scratch[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside the block hand ``rows`` rows at a time to Python
    functions. Both sides hold a whole batch in memory, so Spark's default of
    10,000 is a lot for whole documents."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def at_once(steps: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run steps that don't need each other at the same time and return their
    results by name. While the last tasks of one step run, the others use the
    free cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        started = {name: pool.submit(step) for name, step in steps.items()}
    return {name: step.result() for name, step in started.items()}


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the intermediate tables that
    :func:`materialize` stored inside it. Store the block's result elsewhere
    before it ends."""
    _scratch.append([])
    try:
        yield
    finally:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for stored in _scratch.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored)
            path.getFileSystem(conf).delete(path, True)
