"""Parallel extraction from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_parallel(
    spark: SparkSession,
    url: str,
    query: str,
    split_column: str,
    lower: int,
    upper: int,
    sessions: int = 16,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read the result of ``query`` over ``sessions`` parallel connections,
    each reading one stride of ``split_column``. The bounds only set the
    stride: the first and last ranges are open-ended, so rows outside
    ``[lower, upper]`` are still read, each exactly once."""
    options = dict(properties or {})
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract_source")
        .option("partitionColumn", split_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(sessions))
        .option("fetchsize", str(fetch_size))
        .options(**options)
        .load()
    )


def load_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Write ``df`` into a database table over parallel connections, one per
    task, in batches of ``batch_size`` rows."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**dict(properties or {}))
        .mode("overwrite")
        .save()
    )
