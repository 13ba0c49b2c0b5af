"""Corpus jobs as functions of (spark, data_dir) over the tables ``documents``, ``labels``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    byte_pairs,
    exact_dedup,
    jaccard,
    language,
    lexical_search,
    line_dedup,
    merkle,
    packing,
    pieces,
    quality,
    sharding,
    toxicity,
    urls,
)
from reelhouse.llm.common import staged, tokenizer_file
from reelhouse.llm.samples import labelled_sample
from reelhouse.sources.tables import read_table

SEQUENCE = 2048
SHARDS = 24

# Hosts and paths that are decided by hand.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _remainder(divisor: int) -> Column:
    """The fold of a document: crc32 of doc_id as text, modulo ``divisor``; a NULL doc_id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.shard_documents(sized, [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the one that stays of all with the same text, and how many there are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("ids_text", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document's quality rules count, and whether it is kept. Cutoffs are proven per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    counted = staged(quality.with_counts(docs).drop("text"))
    judged = quality.apply_rules(counted, read_table(spark, data_dir, "labels"), F.col("lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_upper_words")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1500, most_chars: int = 8000) -> toxicity.ToxicityModel:
    """Fit the toxicity model to up to ``most`` documents per label, of up to ``most_chars`` characters.

    Labels outside fold 0 of five are used; fold 0 is held out.
    """
    known = labels.filter((_remainder(5) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    return toxicity.ToxicityModel().fit(labelled_sample(docs, known, most, most_chars), share or 0.0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, with the offsets of its toxic words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def document_languages(spark: SparkSession, data_dir: str, most: int = 250, most_chars: int = 10_000) -> DataFrame:
    """Each document's likeliest language.

    Learned from up to ``most`` documents per language, of up to ``most_chars`` characters, outside fold 1 of three.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    known = docs.filter((_remainder(3) != 1) & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    shares = {k: n / sum(counts.values()) for k, n in counts.items()}
    model = language.LanguageModel(language.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))).fit(
        labelled_sample(docs, known, most, most_chars), shares)
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by curated rules and the path templates learned from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links: five-word n-grams, similarity 0.8 or more."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "class_id", "class_size", "links")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    docs, vocabulary = read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode_texts(docs, vocabulary).withColumns({
        "n_tokens": (F.octet_length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    return byte_pairs.decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle digests and proofs of all documents, and an audit that must find every document altered on purpose.

    A fifth of the documents, by their doc_id, get their text lower-cased (A-Z only) before they are verified.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", merkle.digest(*fields, F.col("text")).alias("leaf"), merkle.digest(
        *fields, F.when(_remainder(5) == 0, altered).otherwise(F.col("text"))).alias("found"))
    proven = merkle.with_proofs(leaves, "leaf", "source", "doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
                         merkle.folded_root(F.col("found"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the terms they share."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
