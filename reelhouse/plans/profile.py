"""Column profiles of export batches, to see missing, blank or unusual values before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.tables import CATALOG_COLUMNS


def profile_batches(rows: DataFrame, batch: Column, columns: tuple[str, ...] = CATALOG_COLUMNS) -> DataFrame:
    """One row per ``batch`` and column: rows, NULLs, blanks, distinct values, lengths and the most frequent value.

    Values compare exactly, as text; of equally frequent ones the first in binary order is named. Equal values are counted together
    before anything is gathered, so a value that most rows share weighs no more than any other.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counted = (rows.select(batch.cast("long").alias("batch_id"), F.inline(cells)).groupBy("batch_id", "column_name", "value")
               .agg(F.count(F.lit(1)).alias("n")))
    value, known = F.col("value"), F.col("value").isNotNull()
    blank = F.length(F.trim("value")) == 0
    first = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), value)))
    return counted.groupBy("batch_id", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"), F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"), F.max(F.char_length("value")).alias("max_length"),
        first["value"].alias("top_value"), (-first["n"]).alias("top_count"))
