"""Helpers shared by the corpus operators: staged tables, row keys, positions in groups."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

# The white space that separates words: space, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then see one fixed set of rows, whatever executors are lost.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *names: str) -> DataFrame:
    """Rename columns of ``df`` that are called like one of ``names``, so that an operator can add these.

    A column ``x`` becomes ``x_1``, or the next number that is free.
    """
    taken = {c.lower() for c in (*df.columns, *names)}
    renamed = {}
    for column in df.columns:
        if column.lower() in {n.lower() for n in names}:
            number = next(i for i in range(1, len(taken) + 2) if f"{column}_{i}".lower() not in taken)
            renamed[column] = f"{column}_{number}"
            taken.add(renamed[column].lower())
    return df.withColumnsRenamed(renamed)


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of (doc_id, text); rows equal in both share it, NULLs have keys too."""
    return F.xxhash64(F.coalesce(doc_id.cast("string"), F.lit("\u0000")), F.coalesce(text, F.lit("")))


def laid_out(df: DataFrame) -> DataFrame:
    """Stage ``df`` with the partition each row came from in ``_part``, as ``with_slots`` needs it."""
    return staged(df.withColumn("_part", F.spark_partition_id()))


def with_slots(laid: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Number the rows of each group 0, 1, ... without gaps in ``out``.

    Rows are numbered inside each (group, partition) slice and shifted by the rows
    of the slices before, so a group holding a third of all rows is numbered by
    many tasks. ``laid`` comes from ``laid_out``.
    """
    sizes = laid.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (laid.withColumn("_row", within).join(shifts, [group, "_part"])
            .withColumn(out, (F.col("_row") - 1 + F.col("_shift")).cast("long"))
            .drop("_part", "_row", "_shift"))
