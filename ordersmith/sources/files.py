"""Delimited text files: reading by header name with line positions, and
writing with a fixed column order.

Reading keeps every field as text and recovers each line's position in its
file without funnelling a file through one task: rows are numbered within
each file split, split sizes are summed per file (one small row per split),
and the offsets are joined back.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Dialect shared by reader and writer: RFC 4180 quoting (a quote inside a
# quoted field is doubled) and no trimming on either side.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _line_positions(lines: DataFrame) -> DataFrame:
    """Add ``_pos``: 0-based position of each row among its file's rows.

    Requires ``_file``, ``_block`` (split start) and ``_mid`` (a
    monotonically increasing id taken right at the scan, so it follows file
    order inside each split)."""
    splits = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0")
    )
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return lines.join(splits.drop("_n"), ["_file", "_block"]).withColumn(
        "_pos", F.col("_offset") + F.col("_mid") - F.col("_mid0")
    )


def _widest_header(spark: SparkSession, path: str, sep: str) -> int:
    """The most columns that the first line of any file names. Files may
    differ in width; the reader would otherwise take the first file's."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return headers.agg(F.max(F.size(F.split("header", re.escape(sep), -1)))).first()[0] or 1


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = ",",
    multi_line: bool = False,
    number_by_folder: bool = False,
) -> DataFrame:
    """Read delimited files whose first line names the columns, each file
    mapped by its own header. Returns ``columns`` as text plus ``_file``
    (the file path) and ``line_no`` (1-based among the data lines of the
    file), and any partition columns found in the folder layout. With
    ``number_by_folder`` the part files of one folder form one logical file:
    lines are numbered across them in file-name order, as written by
    ``write_files_per_key``. A missing ``path`` raises. Empty fields read as
    null."""
    width = _widest_header(spark, path, sep)
    partitions = [c for c in spark.read.text(path).columns if c != "value"]
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .options(header="false", sep=sep, multiLine=str(multi_line).lower(), mode="PERMISSIVE")
        .csv(path)
    )
    fields = [c for c in raw.columns if c.startswith("_c")]
    extra = partitions
    scanned = raw.select(
        *raw.columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    positioned = _line_positions(scanned)
    headers = positioned.where(F.col("_pos") == 0).select(
        "_file", F.array(*[F.col(c) for c in fields]).alias("_header")
    )
    data = positioned.where(F.col("_pos") > 0).join(headers, "_file", "left")
    line_no = F.col("_pos")
    if number_by_folder:
        # Data lines of the earlier part files of the same folder: one small
        # row per file, summed in file-name order.
        folder = F.regexp_extract(F.col("_file"), r"^(.*)/[^/]*$", 1)
        per_file = data.groupBy("_file").agg(F.count(F.lit(1)).alias("_lines"))
        earlier = Window.partitionBy(folder).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_file.select("_file", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_skip"))
        data = data.join(offsets, "_file")
        line_no = F.col("_skip") + F.col("_pos")
    values = F.array(*[F.col(c) for c in fields])
    out = []
    for name in columns:
        at = F.array_position(F.col("_header"), name).cast("int")
        value = F.when(at > 0, F.element_at(values, F.greatest(at, F.lit(1))))
        out.append(F.when(value != "", value).alias(name))
    return data.select(*extra, "_file", line_no.alias("line_no"), *out)


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
) -> int:
    """Overwrite ``path`` with delimited files holding ``columns`` in that
    order under a header line, values untrimmed; returns the number of data
    rows written, counted while writing."""
    seen = Observation("rows_written")
    observed = df.select(*columns).observe(seen, F.count(F.lit(1)).alias("n"))
    (
        observed.write.mode("overwrite")
        .options(**CSV_DIALECT)
        .options(header="true", sep=sep, dateFormat=date_format, nullValue="", emptyValue='""')
        .csv(path)
    )
    return int(seen.get["n"])


def write_files_per_key(
    df: DataFrame,
    path: str,
    key: str,
    order: str,
    columns: Sequence[str],
    sep: str = ",",
) -> None:
    """Write the lines of each value of ``key`` as headed part files in a
    ``key=value`` folder, in ``order``. Rows are range-partitioned on
    (key, order), so a key holding a large share of the lines is written by
    several tasks, each to its own part file; part files sort by name in
    line order (read them back with ``number_by_folder=True``)."""
    (
        df.repartitionByRange(key, order)
        .sortWithinPartitions(key, order)
        .select(*columns, key)
        .write.mode("overwrite")
        .partitionBy(key)
        .options(**CSV_DIALECT)
        .options(header="true", sep=sep, nullValue="", emptyValue='""')
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = "|", multi_line: bool = True
) -> DataFrame:
    """Read headed delimited files with a declared schema (no inference).
    Quoted fields may hold the separator, quotes and line breaks; an empty
    unquoted field is null and a quoted empty field is the empty string."""
    return (
        spark.read.options(**CSV_DIALECT)
        # Unquoted empty fields take the null value, which no quoted text equals.
        .options(header="true", sep=sep, multiLine=str(multi_line).lower(), nullValue="\x01", emptyValue="")
        .options(mode="FAILFAST", enforceSchema="false")
        .schema(schema)
        .csv(path)
    )


def _field(column: Column, sep: str) -> Column:
    """A value as a delimited field: null is empty; text that is empty, has
    outer spaces or holds the separator, a quote or a line break is quoted."""
    text = column.cast("string")
    special = (text == "") | text.rlike(r'^\s|\s$|["\r\n]') | text.contains(sep)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(special, quoted).otherwise(text), F.lit(""))


def export_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write ``df`` as headed delimited text files in parallel, one per task.
    Null is an empty unquoted field, the empty text a quoted one."""
    header = sep.join(df.columns)
    line = F.concat_ws(sep, *[_field(df[c], sep) for c in df.columns])
    # The first row of every task carries the header of its file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")).write.mode(
        "overwrite"
    ).text(path)
