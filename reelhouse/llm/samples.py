"""Bounded samples of labelled documents that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SLICES = 64  # tasks that the documents of one label are dealt over


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, most_chars: int) -> list[tuple[object, str]]:
    """Up to ``most`` (label, text) pairs per label, from texts of 1 to ``most_chars`` characters.

    ``labels`` has one row (doc_id, label) per labelled document. The choice follows a hash
    of doc_id, so it doesn't depend on the order of rows; documents that repeat an id
    are drawn together.
    """
    short = docs.select("doc_id", "text").filter(F.char_length("text").between(1, most_chars))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = (short.select("doc_id").join(labels.select("doc_id", "label"), "doc_id").distinct()
             .withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SLICES))))
    # Each slice keeps the first ``most`` of a label; the first of all are among them, and few enough for one task.
    for group in (["label", "slice"], ["label"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        known = known.withColumn("turn", turn).filter(F.col("turn") <= most)
    chosen = known.select("doc_id", "label")
    # ``most`` rows per label bound what is broadcast and what comes to the driver.
    return [(r["label"], r["text"]) for r in short.join(F.broadcast(chosen), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id", "text").select("label", "text").collect()]
