"""Ordered positions without single-task windows: prefix sums and dense ids.

A global ``row_number()`` runs in one task, and a window per group puts a hot
group (one key may hold a third of the rows) into one task. Instead the frame is
range-partitioned on (group, order), so a hot group is spread over consecutive
partitions. Each (partition, group) slice is numbered locally; a small summary
with one row per slice supplies the offsets of the slices before it. The layout
is checkpointed once, so both passes see the same partitions even if executors
are lost and range boundaries would be re-sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir, materialise, persist_adaptive


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def _range_partition(df: DataFrame, num_partitions: int | None, *cols: Column) -> DataFrame:
    """Range-partition ``df`` on ``cols``.

    Without an explicit count, adaptive execution sizes the partitions from the
    data; it only merges neighbouring ranges, so partition order still follows
    the range order.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *cols)
    return df.repartitionByRange(*cols)


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` within each group, in ``order``.

    Rows tied in the order get consecutive positions in an unspecified but fixed
    order. Group columns may hold NULLs; NULL groups are one group.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    vals = {f"_v_{k}": v for k, v in values.items()}
    base = persist_adaptive(df.select("*", *[v.alias(k) for k, v in vals.items()]))
    try:
        laid = _range_partition(base, num_partitions, *[F.col(g) for g in group_cols], *order_exprs)
        laid = materialise(laid.withColumn("_pid", F.spark_partition_id()))
    finally:
        base.unpersist()

    local_w = (
        Window.partitionBy("_pid", *group_cols)
        .orderBy(*order_exprs)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = laid.select("*", *[F.sum(k).over(local_w).alias(f"_l{k}") for k in vals])

    slices = laid.groupBy("_pid", *group_cols).agg(*[F.sum(k).alias(f"_t{k}") for k in vals])
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_pid", *group_cols,
        *[F.coalesce(F.sum(f"_t{k}").over(before), F.lit(0)).alias(f"_o{k}") for k in vals],
    )
    key_cols = ["_pid", *group_cols]
    on = _null_safe_on(local, offsets, key_cols)
    joined = local.join(offsets, on, "inner")
    out_cols = [local[c] for c in df.columns]
    results = [(local[f"_l{k}"] + offsets[f"_o{k}"]).alias(name) for name, k in zip(values, vals)]
    return joined.select(*out_cols, *results)


def with_dense_id(df: DataFrame, id_col: str, order_cols: list[str | Column], start: int = 1,
                  num_partitions: int | None = None) -> DataFrame:
    """Assign ids ``start, start+1, ...`` without gaps following ``order_cols``.

    Rows are range-partitioned and sorted within partitions, then checkpointed,
    which keeps both the partitions and their row order. A row's id is its
    position inside its partition plus the number of rows in earlier
    partitions; that offsets table has one row per partition, so its broadcast
    has a proven bound. Ids depend only on the data and the order (rows tied in
    the order are identical for every caller here), never on partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    source = persist_adaptive(df)
    try:
        laid = materialise(_range_partition(source, num_partitions, *order_exprs).sortWithinPartitions(*order_exprs)
                           .withColumn("_pid", F.spark_partition_id()))
    finally:
        source.unpersist()
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    placed = laid.withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_pid")
    ident = (F.col("_row") + F.col("_offset") + F.lit(start)).cast("long")
    return numbered.select(*[F.col(c) for c in df.columns], ident.alias(id_col))


def with_group_position(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                        out: str = "row_num", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group (``ROW_NUMBER``), skew-safe."""
    res = prefix_sums(df, group_cols, order_cols, {out: F.lit(1).cast("long")}, num_partitions)
    return res.withColumn(out, F.col(out).cast("long"))


def first_by_order(df: DataFrame, key_cols: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order_cols``.

    A plain aggregate (partial aggregation before the shuffle), so hot keys are
    combined map-side instead of being collected into one task.
    """
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    picked = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*[F.col(c) for c in value_cols]), order_struct).alias("_first"),
        F.min(order_struct).alias("_order"),
    )
    return picked.select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in value_cols],
                         *[F.col(f"_order.{c}").alias(f"first_{c}") for c in order_cols])


def insert_if_absent(dim: DataFrame, id_col: str, name_col: str, candidates: DataFrame,
                     order_cols: list[str]) -> DataFrame:
    """Add candidate names not yet in ``dim`` (ignoring case and accents), keeping ids.

    Each new name is spelled as on its first candidate row by ``order_cols``
    (ties: smallest spelling) and gets the next ids after the largest existing
    one, in that first-row order. Returns the whole dimension with ``is_new``.
    """
    from reelhouse.functions.text import fold

    existing = dim.select(fold(F.col(name_col)).alias("_k")).distinct()
    fresh = candidates.filter(F.col(name_col).isNotNull()).withColumn("_k", fold(F.col(name_col)))
    fresh = fresh.join(existing, "_k", "left_anti")
    first = first_by_order(fresh, ["_k"], [*order_cols, name_col], [name_col])
    first_order = [f"first_{c}" for c in order_cols]
    numbered = with_dense_id(first, "_pos", [*first_order, name_col])
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_m")).scalar()
    added = numbered.select(F.col(name_col), (F.col("_pos") + top).cast("long").alias(id_col),
                            F.lit(True).alias("is_new"))
    kept = dim.select(F.col(name_col), F.col(id_col).cast("long"), F.lit(False).alias("is_new"))
    return kept.unionByName(added)
