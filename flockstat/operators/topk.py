"""Top-k operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The usual top-k: the first ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every task keeps its own k best and
    only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_k_collapsed(df: DataFrame, score: str, survivor: str, k: int) -> DataFrame:
    """Top-k with equal scores collapsed to one row.

    For each of the ``k`` greatest distinct values of ``score`` keep the row
    with the greatest ``survivor`` (code-point order for strings).  The k
    distinct scores are found first with a partial aggregate on the score
    alone; only rows carrying one of them (a broadcast of at most k values)
    are grouped to pick the survivor, so the wide rows never shuffle in full.
    """
    scores = (df.select(score).where(F.col(score).isNotNull()).distinct()
              .orderBy(F.col(score).desc()).limit(k))
    kept = df.join(F.broadcast(scores), score, "left_semi")
    return kept.groupBy(score).agg(F.max(survivor).alias(survivor))
