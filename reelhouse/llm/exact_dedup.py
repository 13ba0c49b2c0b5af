"""Exact duplicates of whole texts through an extendible-hash index on shared files.

Texts are equal when they agree after all white space is deleted. A first pass over the texts' hashes lays out the
directory: buckets over the leading bits of the hash, where a bucket that holds too many hashes is split by one more
bit, which doubles the directory, until every bucket fits the task that owns its key range. The texts then go to the owner of their bucket, which
chains different texts of one hash by comparing their bytes. Every document reads its group from the index so written.

A text that many documents share would burden its owner: the few hashes with more than one in ``BUSY`` of all rows are dealt
over ``LANES`` owners each, whose groups, then one row per lane, are put together.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import SPACE, staged

DEEPEST = 16  # bits of the deepest directory: at most 65,536 buckets
BUSY = 256  # so there are at most 256 busy hashes, whatever the number of rows
LANES = 64


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def split_buckets(counts: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """Split buckets of more than ``capacity`` entries: (depth, prefix) per bucket, in key order.

    ``counts`` holds the entries per prefix of ``DEEPEST`` bits, so its size has a fixed
    bound. A bucket at the deepest level may stay overfull; its task takes it as it is.
    """
    levels = [dict(counts)]
    for _ in range(DEEPEST):
        wider: dict[int, int] = {}
        for prefix, n in levels[-1].items():
            wider[prefix >> 1] = wider.get(prefix >> 1, 0) + n
        levels.append(wider)
    levels.reverse()  # levels[d]: entries per prefix of d bits
    done, pending = [], [(0, 0)]
    while pending:
        depth, prefix = pending.pop()
        if depth < DEEPEST and levels[depth].get(prefix, 0) > capacity:
            pending += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            done.append((depth, prefix))
    return done


def _best_row(points: Column, doc_id: Column) -> Column:
    """One number that is largest for the row to keep: most code points, then smallest id, NULL ids last.

    As a decimal it is combined inside Spark's hash aggregation, before the shuffle.
    """
    span = F.lit("18446744073709551616").cast("decimal(20,0)")  # 2 ** 64
    back = F.lit("9223372036854775808").cast("decimal(20,0)") - F.coalesce(doc_id.cast("decimal(20,0)"), F.lit(
        "9223372036854775808").cast("decimal(20,0)"))
    return (points.cast("decimal(12,0)") * span + back.cast("decimal(20,0)")).cast("decimal(38,0)")


def _lane(busy: Column, doc_id: Column) -> Column:
    """The lane of a row: one of ``LANES`` if its hash is busy, else 0."""
    return F.when(busy, F.pmod(F.xxhash64(doc_id), F.lit(LANES))).otherwise(0).cast("int")


def _directory(hashes: DataFrame, capacity: int) -> DataFrame:
    """(prefix, bucket): the owner of every prefix of ``DEEPEST`` bits that occurs, so at most 65,536 rows."""
    prefix = F.shiftrightunsigned("key", 64 - DEEPEST).cast("int")
    counts = {r[0]: r[1] for r in hashes.groupBy(prefix.alias("p")).count().collect()}
    buckets = split_buckets(counts, capacity)
    ends = [(p + 1) << (DEEPEST - d) for d, p in buckets]
    # The owner of a key: the first bucket whose range ends behind its prefix.
    entries = [{"prefix": cell, "bucket": b} for b, (start, end) in enumerate(zip([0, *ends], ends))
               for cell in range(start, end) if cell in counts]
    return hashes.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(entries)), "array<struct<prefix int, bucket int>>")))


def build_index(docs: DataFrame, capacity: int = 2_000) -> DataFrame:
    """Write the index of ``docs`` (doc_id long, text) and return it, one row per different text.

    Columns: bucket, key, text_sha256, chain (0, 1, ... among different texts of one
    key), group_size, keep_id and busy (whether its rows are dealt over lanes). ``capacity`` is the number of
    hashes that a bucket may hold before it is split.
    """
    norm = normalised(F.col("text"))
    rows = docs.select(F.xxhash64(norm).alias("key"), norm.alias("norm"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("points"), "doc_id")
    hashes = staged(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    total = hashes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    busy = hashes.filter(F.col("n") * BUSY > total).select("key", F.lit(True).alias("busy"))

    owned = (rows.withColumn("prefix", F.shiftrightunsigned("key", 64 - DEEPEST).cast("int"))
             .join(F.broadcast(_directory(hashes, capacity)), "prefix").join(F.broadcast(busy), "key", "left")
             .withColumns({"busy": F.coalesce("busy", F.lit(False)), "best": _best_row(F.col("points"), F.col("doc_id"))})
             .withColumn("lane", _lane(F.col("busy"), F.col("doc_id"))))
    # The owner has all rows of its bucket and lane, so grouping by the text itself needs no further exchange.
    chained = (owned.repartition("bucket", "lane").groupBy("bucket", "lane", "busy", "key", "norm")
               .agg(F.count(F.lit(1)).alias("n"), F.max("best").alias("best"), F.max("points").alias("points")))
    chained = staged(chained.select("bucket", "busy", "key", F.sha2("norm", 256).alias("text_sha256"), "n", "best", "points"))
    texts = chained.groupBy("bucket", "busy", "key", "text_sha256").agg(
        F.sum("n").alias("group_size"), F.max("best").alias("best"), F.max("points").alias("points"))

    span = F.lit("18446744073709551616").cast("decimal(20,0)")
    back = (F.col("best") - F.col("points").cast("decimal(12,0)") * span).cast("decimal(38,0)")
    keep = F.when(back != 0, F.lit("9223372036854775808").cast("decimal(20,0)") - back).cast("long")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256")) - 1
    indexed = texts.select("bucket", "key", "text_sha256", chain.alias("chain"), "group_size", keep.alias("keep_id"), "busy")
    return staged(indexed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "chain"))


def exact_groups(docs: DataFrame, capacity: int = 2_000) -> DataFrame:
    """Group ``docs`` (doc_id long, text) by equal text: one row per row of ``docs``.

    Adds keep_id (the doc_id of the row that stays: most code points, then smallest
    doc_id, NULL last), group_size, kept and text_sha256 to the columns of ``docs``,
    replacing columns of these names. Of repeated rows with one doc_id exactly one is kept.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    docs = docs.drop(*added)
    index = build_index(docs, capacity)
    busy = index.filter("busy").select(F.col("key").alias("_text_key"), F.lit(True).alias("_busy")).distinct()
    lanes = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(LANES - 1))).otherwise(F.array(F.lit(0)))
    entries = index.select(F.col("key").alias("_text_key"), "text_sha256", "group_size", "keep_id", F.explode(lanes).alias("_lane"))

    norm = normalised(F.col("text"))
    keyed = docs.withColumns({"_text_key": F.xxhash64(norm), "text_sha256": F.sha2(norm, 256),
                              "_points": F.char_length(F.coalesce("text", F.lit("")))})
    keyed = keyed.join(F.broadcast(busy), "_text_key", "left").withColumn(
        "_lane", _lane(F.coalesce("_busy", F.lit(False)), F.col("doc_id")))
    place = ["_text_key", "text_sha256", "_lane"]
    repeat = Window.partitionBy(*place, "doc_id").orderBy(F.desc("_points"))
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeat) == 1)
    return keyed.join(entries, place).withColumn("kept", best).select(*docs.columns, *added)
