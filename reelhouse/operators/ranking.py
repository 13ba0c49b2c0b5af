"""Top-k operators that plan as partial top-k before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (plans as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ties broken by ``order`` only.

    ``row_number`` with a ``<= n`` filter plans as a WindowGroupLimit, which keeps
    at most ``n`` rows per group in each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
