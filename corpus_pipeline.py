"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what is left for the next one.
``run`` writes every stage's result as Parquet and reads it back, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import jaccard, line_dedup, packing, quality, toxicity
from reelhouse.llm.common import staged, tokenizer_file
from reelhouse.llm.jobs import SEQUENCE, fit_toxicity
from reelhouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = toxicity.score_documents(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.filter("toxicity < 0.5").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, whose cutoffs are proven per language."""
    counted = staged(quality.with_counts(docs))
    return quality.apply_rules(counted, read_table(spark, data_dir, "labels"), F.col("lang")).filter("kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.filter("removed_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard.one_of_each_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack: one row per piece, with its ids, its sequence and its place there."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", cut_repeated_passages),
    ("similar documents", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
