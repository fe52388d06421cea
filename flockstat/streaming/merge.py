"""Profile table merged one export file at a time.

A handle already in the table keeps its row, so a merge only ever *adds*
handles: each merge writes the new handles of one file to its own
``merge_id=K`` partition, and a small log records which file each merge
consumed.  Merging a file again adds nothing, and a stopped run resumes at the
first file without a log entry; a merge interrupted before its log entry is
rewritten as a whole because it only compares with earlier merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flockstat.functions.fields import comma_fields, first_field
from flockstat.operators.aggregates import first_row_per_key
from flockstat.session import scratch_path
from flockstat.sources.tables import line_table

PROFILE_SCHEMA = "handle string, line_no bigint, line string, file string"


def profiles(spark: SparkSession, table: str) -> DataFrame:
    """The merged profile table: handle, line_no, line, file."""
    try:
        return spark.read.parquet(f"{table}/rows").select("handle", "line_no", "line", "file")
    except AnalysisException:
        return spark.createDataFrame([], PROFILE_SCHEMA)


def _log(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{table}/log")
    except AnalysisException:
        return spark.createDataFrame([], "file string, merge_id int")


def not_merged(first: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rows of ``first`` whose handle is not in ``earlier``."""
    # That table grows with every merge, so it is never sent to all tasks.
    return first.join(earlier.select("handle").hint("merge"), "handle", "left_anti")


def merge_file(spark: SparkSession, table: str, file_lines: DataFrame, merge_id: int) -> None:
    """Merge one export file's lines (``line_no``, ``file``, ``line``)."""
    u = file_lines.select("line_no", "line", "file",
                          first_field(comma_fields(F.col("line"))).alias("handle"))
    u = u.where((F.col("handle") != "") & (F.col("handle") != "Handle"))
    first = first_row_per_key(u, "handle", "line_no", "line", "file")
    try:
        earlier = spark.read.parquet(f"{table}/rows").where(F.col("merge_id") < merge_id)
        fresh = not_merged(first, earlier)
    except AnalysisException:
        fresh = first
    fresh.write.mode("overwrite").parquet(f"{table}/rows/merge_id={merge_id}")
    files = file_lines.select("file").distinct()
    files.write.mode("overwrite").parquet(f"{table}/log/merge_id={merge_id}")


def merge_exports(spark: SparkSession, user_lines: DataFrame, table: str) -> DataFrame:
    """Merge every export file of ``user_lines`` not merged yet, in file order.

    Only the list of file names (one per export file) reaches the driver; each
    merge is a Spark job over that file's lines.
    """
    log = _log(spark, table)
    done = {r["file"] for r in log.select("file").collect()}
    next_id = (log.agg(F.max("merge_id")).first()[0] or 0) + 1 if done else 0
    # A line's number grows from file to file; names such as users_10.csv don't sort so.
    order = user_lines.groupBy("file").agg(F.min("line_no").alias("first")).orderBy("first", "file")
    names = [r["file"] for r in order.collect()]
    for name in names:
        if name in done:
            continue
        merge_file(spark, table, user_lines.where(F.col("file") == name), next_id)
        next_id += 1
    return profiles(spark, table)


def run_user_profile_merge(spark: SparkSession, root: str) -> DataFrame:
    table = scratch_path(spark, "profiles")
    return merge_exports(spark, line_table(spark, root, "user_lines"), table)
