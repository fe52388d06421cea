"""Readers for export lines.

An export reaches the jobs either as text files (one record per line) or as a
Parquet table of lines with ``line_no`` (position in the export), ``file`` and
``line``.  Both readers give the same three columns, so every job runs on
either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Columns of a line table.
LINE_COLUMNS = ("line_no", "file", "line")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def line_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet line table (``line_no``, ``file``, ``line``) under ``root``."""
    return read_table(spark, root, name).select(*LINE_COLUMNS)


def read_lines(spark: SparkSession, paths: str | list[str], by_folder: bool = False) -> DataFrame:
    """Scan line-delimited text files into a line table.

    ``line_no`` counts the lines from 0: files in path order, then lines in
    file order.  Each file split is read in order by one task, so a line's
    number is the count of lines in the splits before its own plus its index
    within it.  One row per split is aggregated; the lines never shuffle.
    ``file`` is the name of the text file, or with ``by_folder`` what its
    folder ``file=<name>`` says.
    """
    path = F.col("_metadata.file_path")
    text = spark.read.schema("value string, file string" if by_folder else "value string").text(paths)
    df = text.select(
        F.col("value").alias("line"),
        (F.col("file") if by_folder else F.element_at(F.split(path, "/"), -1)).alias("file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    before = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (df.groupBy("_path", "_block")
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_ahead", F.coalesce(F.sum("_lines").over(before), F.lit(0))))
    return df.join(splits, ["_path", "_block"]).select(
        (F.col("_ahead") + F.col("_pos") - F.col("_first")).alias("line_no"),
        "file", "line")


def with_positions(lines: DataFrame) -> DataFrame:
    """Add ``position``, which counts the lines of each file from 1, to what
    :func:`read_lines` gives."""
    first = lines.groupBy("file").agg(F.min("line_no").alias("_first"))
    return (lines.join(first, "file").withColumn("position", F.col("line_no") - F.col("_first") + 1)
            .drop("_first"))
