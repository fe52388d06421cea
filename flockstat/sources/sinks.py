"""Sinks: tab-separated key/value text and named outputs.

Results stay typed DataFrames; rendering them as ``key<TAB>value`` text
records is a separate last step done here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """One ``value`` column holding ``key<TAB>value`` per row."""
    return df.select(F.concat(_col(key).cast("string"), F.lit("\t"),
                              _col(value).cast("string")).alias("value"))


def write_key_value(df: DataFrame, key: str | Column, value: str | Column,
                    path: str, order_by: list[str | Column] | None = None) -> None:
    """Write ``key<TAB>value`` text lines to ``path``; fail if it exists.

    ``order_by`` sorts the report with a distributed range sort, so the part
    files read in order.
    """
    out = df
    if order_by:
        out = out.orderBy(*[_col(c) for c in order_by])
    key_value_lines(out, key, value).write.mode("errorifexists").text(path)


def write_named_outputs(df: DataFrame, output_col: str, key: str | Column,
                        value: str | Column, path: str) -> None:
    """Write several named outputs of one job as ``path/<output_col>=<name>/``.

    A folder is created only for outputs that have rows.  All outputs are
    written by the same job from one pass over ``df``.
    """
    lines = df.select(
        F.col(output_col),
        F.concat(_col(key).cast("string"), F.lit("\t"),
                 _col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").partitionBy(output_col).text(path)


def write_partitioned(df: DataFrame, partition_col: str, path: str,
                      fmt: str = "parquet") -> None:
    """Write one folder per value of ``partition_col``; fail if ``path`` exists."""
    df.write.mode("errorifexists").partitionBy(partition_col).format(fmt).save(path)
