"""Profile handles that differ by so little that one can pass for the other.

Handles within two edits have a common form once up to two characters of each
are deleted.  Those forms are joined, and only handles that share one are
compared.  A long handle has too many forms.  Cut in three, at least one of its
parts stands unchanged in any handle within two edits, and the parts are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import comma_fields, first_field
from flockstat.plans.common import USERS, tables

#: Characters that both handles need for one edit, and for two.
ONE_EDIT, TWO_EDITS = 5, 10
#: From this length on, handles are compared by their parts.
LONG = 24


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _forms(handle: Column) -> Column:
    """Hashes of the handle with no, one or two characters deleted."""
    once = F.transform(F.sequence(F.lit(1), F.length(handle)), lambda i: _without(handle, i))
    twice = F.flatten(F.transform(once, lambda x: F.transform(F.sequence(F.lit(1), F.length(x)), lambda i: _without(x, i))))
    forms = F.concat(F.array(handle), once, F.when(F.length(handle) >= TWO_EDITS, twice).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.transform(forms, lambda x: F.xxhash64(x)))


def _parts(handle: Column, length: Column, shifts: range) -> Column:
    """Hashes of the thirds that a handle of ``length`` has, read from ``handle`` with each shift."""
    return F.array(*[
        F.xxhash64(length, F.lit(k), F.substring(handle, F.floor(length * k / 3).cast("int") + 1 + shift,
                                                 (F.floor(length * (k + 1) / 3) - F.floor(length * k / 3)).cast("int")))
        for k in range(3) for shift in shifts])


def lookalike_handles(user_lines: DataFrame) -> DataFrame:
    """Pairs of handles one edit apart (from five characters on) or two (from ten on).

    Quotes around handles don't count.  An edit inserts, deletes or replaces one
    character.  Columns: handle_a, handle_b, distance.
    """
    handle = F.translate(first_field(comma_fields(F.col("line"))), '"', "")
    handles = user_lines.select(handle.alias("handle")).where(~F.col("handle").isin("", "Handle")).distinct()
    # Handles are small and their forms many: a few tasks would make them all.
    parts = int(user_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    handles = handles.where(F.length("handle") >= ONE_EDIT).repartition(parts, "handle")
    length = F.length("handle")
    long_ = handles.where(length >= LONG)
    forms = handles.where(length < LONG + 2).select("handle", _forms(F.col("handle")).alias("keys"))
    parts = long_.select("handle", _parts(F.col("handle"), length, range(1)).alias("keys"))
    probes = long_.select("handle", F.explode(F.sequence(length - 2, length + 2)).alias("length")).select(
        "handle", _parts(F.col("handle"), F.col("length"), range(-2, 3)).alias("keys"))
    forms, parts, probes = (x.select("handle", F.explode("keys").alias("key")) for x in (forms, parts, probes))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        # A short handle has hundreds of forms, which its size in the export doesn't tell.
        return left.join(right.withColumnRenamed("handle", "other").hint("merge"), "key").where(F.col("handle") != F.col("other")).select(
            F.least("handle", "other").alias("handle_a"), F.greatest("handle", "other").alias("handle_b"))

    found = pairs(forms, forms).unionByName(pairs(parts, probes)).distinct()
    found = found.withColumn("distance", F.levenshtein("handle_a", "handle_b"))
    shorter = F.least(F.length("handle_a"), F.length("handle_b"))
    return found.where((F.col("distance") == 1) | (F.col("distance") == 2) & (shorter >= TWO_EDITS))


def run_lookalike_handles(spark: SparkSession, root: str) -> DataFrame:
    return lookalike_handles(*tables(spark, root, USERS))
