"""Streaming sources and per-batch result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

#: Schema of an export line table.
LINE_SCHEMA = "line_no bigint, file string, line string"
#: Size of the files that a micro-batch takes at most, or one file if that is larger.
BATCH_BYTES = 1 << 30


def line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet line tables in ``folder`` whose names match
    ``pattern``, as files arrive (``files_per_batch`` files per micro-batch)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str,
                 bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the line table ``name`` under ``root``, which may be one Parquet
    file or a folder of part files.

    A batch takes files up to ``bytes_per_batch``.  Each batch updates state and
    tables, so their number follows the size of the input, not how many part
    files it was cut into."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
    # As a pattern, the path may name a file; a plain path has to be a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def run_available(writer) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=N`` (idempotent)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``.

    A table no batch has written yet reads as empty when ``schema`` is given.
    """
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, batch_id int")


def latest_per_key(df: DataFrame, keys: list[str], *cols: str) -> DataFrame:
    """Keep, for every key, the row written by the greatest ``batch_id``."""
    packed = F.struct(*[F.col(c) for c in cols])
    if not keys:
        w = Window.orderBy(F.col("batch_id").desc())
        return (df.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                .select(*cols))
    return (df.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in cols]))


def upsert_batch(changed: DataFrame, table: str, batch_id: int, keys: list[str]) -> None:
    """Write the table as it is after a micro-batch: its ``changed`` rows, and
    every earlier row whose key they don't hold.

    Two copies take turns.  A batch reads the one that the batch before it wrote
    and overwrites the other, so a batch that was cut short can run again.
    """
    cols = [c for c in changed.columns if c not in keys]
    rows = changed.withColumn("batch_id", F.lit(batch_id))
    if batch_id > 0:
        earlier = changed.sparkSession.read.parquet(f"{table.rstrip('/')}/copy={(batch_id - 1) % 2}")
        rows = rows.unionByName(earlier)
    merged = latest_per_key(rows, keys, *cols).withColumn("batch_id", F.lit(batch_id))
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/copy={batch_id % 2}")


def read_upserted(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest copy of a table that :func:`upsert_batch` keeps."""
    copies = read_batches(spark, table, schema)
    newest = copies.agg(F.max("batch_id")).first()[0]
    return copies.where(F.col("batch_id") == newest).drop("batch_id", "copy")
