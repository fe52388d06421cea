"""Attribute maps of the one-element-per-line XML dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# name="value": the name has no whitespace, '=', '<' or '"'; the value is kept
# exactly as written (still entity-escaped).
_PAIR = r'([^\s=<"]+)="([^"]*)"'


def xml_attributes(line: Column) -> Column:
    """``map<string,string>`` of a line's ``name="value"`` pairs.

    Values stay escaped.  An empty value of the line's *last* pair counts as
    absent (``Text="" />`` at the end gives no ``Text``), and a repeated name
    keeps its last value.  Lines without pairs give an empty map.

    The pairs are walked from the end: the first one is dropped when its value
    is empty, and a name already taken is skipped.  The expression reads
    ``line`` once, so it stays cheap wherever the optimizer moves it.
    """
    pairs = F.reverse(F.regexp_extract_all(line, F.lit(_PAIR), 0))
    kept = F.filter(pairs, lambda p, i: ~((i == 0) & p.endswith('=""')))
    empty = F.create_map().cast("map<string,string>")

    def add(acc: Column, p: Column) -> Column:
        key = F.substring_index(p, '="', 1)
        value = F.substring(p, F.length(key) + 3, F.length(p) - F.length(key) - 3)
        return F.when(F.map_contains_key(acc, key), acc).otherwise(
            F.map_concat(acc, F.create_map(key, value)))

    return F.aggregate(kept, empty, add)


def with_xml_attributes(df: DataFrame, line: str = "line", out: str = "attrs") -> DataFrame:
    """Add ``out`` = :func:`xml_attributes` of ``line``."""
    return df.withColumn(out, xml_attributes(F.col(line)))


def xml_pair_count(line: Column) -> Column:
    """Number of ``name="value"`` pairs written in the line."""
    return F.size(F.regexp_extract_all(line, F.lit(_PAIR), 0))
