"""Integrity rules as data-quality jobs: each returns a DataFrame of violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import fold


def _union_all(frames: list[DataFrame], empty_like: DataFrame) -> DataFrame:
    if not frames:
        return empty_like
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, violations) for required columns holding NULLs.

    One aggregation pass per table counts NULLs of all its required columns.
    """
    frames = []
    for table, cols in required.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
                                for c in cols])).alias("s")
        ).select(F.lit(table).alias("table_name"), "s.column_name", "s.violations")
        frames.append(stacked)
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.filter(F.col("violations") > 0)


def key_violations(table: str, df: DataFrame, column: str, text: bool) -> DataFrame:
    """Key values held by two or more rows (text ignoring case and accents).

    ``value`` is the smallest spelling in binary order; NULLs are never compared.
    """
    as_text = F.col(column).cast("string")
    key = fold(F.col(column)) if text else F.col(column)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(key.alias("_k"))
        .agg(F.min(as_text).alias("value"), F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def domain_violations(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose non-NULL ``column`` equals none of ``values`` ignoring case and accents."""
    allowed = [v.lower() for v in values]
    return df.filter(F.col(column).isNotNull() & ~fold(F.col(column)).isin(allowed))


def length_violations(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]]) -> DataFrame:
    """One row per table row and column whose value is longer than its limit."""
    frames = []
    for table, cols in limits.items():
        df = tables[table]
        for col, max_len in cols.items():
            frames.append(
                df.filter(F.char_length(col) > max_len).select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(col).alias("value"),
                    F.char_length(col).cast("int").alias("value_length"),
                    F.lit(max_len).cast("int").alias("max_length"),
                )
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphans(fact: DataFrame, dims: dict[str, DataFrame], large: tuple[str, ...] = ()) -> DataFrame:
    """(fk_column, orphan_facts): non-NULL fact keys missing from their dimension.

    Keys named in ``large`` belong to dimensions that grow with the fact. Their ids are few bytes on disk, but many in a
    hash table, which a broadcast would build in the memory of the Spark driver; they are merged instead.
    """
    frames = []
    for key, dim in dims.items():
        ids = dim.select(key).hint("merge") if key in large else dim.select(key)
        missing = fact.filter(F.col(key).isNotNull()).join(ids, key, "left_anti")
        frames.append(missing.agg(F.count(F.lit(1)).alias("orphan_facts")).select(
            F.lit(key).alias("fk_column"), "orphan_facts"))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.filter(F.col("orphan_facts") > 0)


def range_violations(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside [lo, hi]."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).between(lo, hi))
