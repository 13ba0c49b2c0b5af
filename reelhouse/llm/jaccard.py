"""Similarity join of documents on word n-grams, by MinHash banding.

Documents with equal n-gram sets are one class from the start, so copies cost nothing
more. Each class gets a MinHash signature, cut into bands; classes that share a band
are candidates. Numbers of bands and rows follow from the similarity to find and the
share of pairs at that similarity that may be missed. Candidates gather in groups, and every pair of a
group is verified on the full n-gram sets, in blocks of bounded size, so a large
group becomes many tasks and no pair is written out as a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import WORD, row_key, staged
from reelhouse.llm.components import connected_components
from reelhouse.operators.keys import prefix_sums

BLOCK = 600_000  # n-grams of a block
BLOCK_SETS = 1_500  # most sets of a block


def banding(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows per band that still find ``recall`` of the pairs at ``similarity``.

    A pair shares a band of r rows with probability ``similarity ** r``. More rows mean fewer false candidates.
    """
    best = (ceil(log(1 - recall) / log(1 - similarity)), 1)
    for rows in range(2, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity ** rows))
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of the text in lower case; NULL has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct n-grams of hashed words, as hashes; fewer than ``n`` words are one n-gram."""
    words = words.astype(np.uint64)
    size = min(n, len(words))
    if not size:
        return words
    mixed = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets, offsets[1:]))


def sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, row, grams, set_id, bands): the size, a 64-bit digest and the band hashes of each n-gram set.

    A text without words has no set (set_id NULL).
    """
    rng = np.random.default_rng(7)
    salts = rng.integers(0, 1 << 63, (bands * rows, 1), dtype=np.uint64)
    odd = rng.integers(0, 1 << 63, (bands * rows, 1), dtype=np.uint64) | np.uint64(1)
    mix = rng.integers(0, 1 << 63, (1, rows), dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, found = [], [], []
            for words in _lists(batch.column(2)):
                grams = shingles(words, n)
                sizes.append(len(grams))
                if not len(grams):
                    sets.append(None)
                    found.append([])
                    continue
                sets.append(int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True))
                least = np.full((bands * rows, 1), np.iinfo(np.uint64).max, dtype=np.uint64)
                for part in range(0, len(grams), 10_000):
                    hashes = (grams[part:part + 10_000] ^ salts) * odd
                    np.minimum(least, hashes.min(axis=1, keepdims=True), out=least)
                keys = (least.reshape(bands, rows) * mix).sum(axis=1, dtype=np.uint64) ^ np.arange(bands, dtype=np.uint64)
                found.append(keys.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(sets, pa.int64()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "row", "grams", "set_id", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"), word_hashes(F.col("text")))
    return hashed.mapInArrow(sketch, f"doc_id {kind}, row long, grams int, set_id long, bands array<long>")


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """[i, j]: the number of n-grams that ``left[i]`` and ``right[j]`` share.

    N-grams that many sets hold are counted by a matrix product, rare ones pair by pair.
    """
    shape = (len(left), len(right))
    every, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row_l, row_r = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    col_l, col_r = column[:len(row_l)], column[len(row_l):]
    n_l, n_r = np.bincount(col_l, minlength=len(every)), np.bincount(col_r, minlength=len(every))
    common = n_l * n_r > max(shape[0] * shape[1] / 100, 100)
    total = np.zeros(shape, dtype=np.float32)
    dense = np.flatnonzero(common)
    place = np.full(len(every), -1)
    width = max(1, 8_000_000 // sum(shape))
    for start in range(0, len(dense), width):
        place[:] = -1
        place[dense[start:start + width]] = np.arange(len(dense[start:start + width]))
        sides = []
        for rows, cols, n in ((row_l, col_l, shape[0]), (row_r, col_r, shape[1])):
            side = np.zeros((n, min(width, len(dense) - start)), dtype=np.float32)
            held = place[cols] >= 0
            side[rows[held], place[cols[held]]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    order = np.argsort(col_r, kind="stable")
    first = np.cumsum(n_r) - n_r
    rare = np.flatnonzero(~common[col_l] & (n_r[col_l] > 0))
    ends = np.cumsum(n_r[col_l[rare]])
    flat = total.ravel()
    start = 0
    while start < len(rare):  # about 8 million pairs at a time
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 8_000_000, side="right")))
        entries = rare[start:stop]
        times = n_r[col_l[entries]]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        partner = row_r[order[np.repeat(first[col_l[entries]], times) + step]]
        cells, counts = np.unique(np.repeat(row_l[entries], times) * shape[1] + partner, return_counts=True)
        flat[cells] += counts
        start = stop
    return flat.reshape(shape)


def _least_linked(linked: np.ndarray, rows: slice, columns: slice) -> np.ndarray:
    """For each set the smallest number of a set it is connected to, through others too.

    ``rows`` and ``columns`` are the numbers of the sets that the two sides of ``linked`` stand for.
    """
    root = np.arange(max(rows.stop, columns.stop))
    while True:
        best = root.copy()
        for side, other, links in ((rows, columns, linked), (columns, rows, linked.T)):
            nearest = np.where(links, best[other], len(root)).min(axis=1, initial=len(root))
            best[side] = np.minimum(best[side], nearest)
        best = best[best]
        if (best == root).all():
            return root
        root = best


def _verify(group: list[tuple], x: int, y: int, similarity: float) -> list[tuple[int, int, int]]:
    """(set_id, documents linked, a connected set_id) for the sets of blocks ``x`` and ``y``, over pairs across the two."""
    sides = [[g for g in group if g[2] == block] for block in (x, y)]
    if not all(sides):
        return []
    shared = intersections([g[3] for g in sides[0]], [g[3] for g in sides[1]])
    sizes = [np.array([len(g[3]) for g in side], dtype=float) for side in sides]
    linked = shared * (1 + similarity) >= similarity * (sizes[0][:, None] + sizes[1]) - 1e-3
    weights = [np.array([g[1] for g in side], dtype=np.int64) for side in sides]
    first = slice(0, len(sides[0]))
    if x == y:
        np.fill_diagonal(linked, False)
        members, second, counts = sides[0], first, linked @ weights[0]
    else:
        members, second = sides[0] + sides[1], slice(len(sides[0]), len(sides[0]) + len(sides[1]))
        counts = np.concatenate([linked @ weights[1], linked.T @ weights[0]])
    return [(g[0], int(n), members[r][0]) for g, n, r in zip(members, counts, _least_linked(linked, first, second))]


def verified_links(members: DataFrame, n: int, similarity: float) -> DataFrame:
    """(set_id, links, other): see ``_verify``, for all groups and pairs of blocks.

    ``members`` has group, x, y (the pair of blocks), set_id, documents, block and text.
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group, found, ids = None, [], [], set()

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)],
                                              ["set_id", "links", "other"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(6)]
            for *at, set_id, documents, block, words in zip(*columns, _lists(batch.column(6))):
                if at != key:
                    if key:
                        found += _verify(group, key[1], key[2], similarity)
                    key, group, ids = at, [], set()
                if set_id not in ids:  # repeated rows
                    ids.add(set_id)
                    group.append((set_id, documents, block, shingles(words, n)))
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        if key:
            found += _verify(group, key[1], key[2], similarity)
        yield batch_of(found)

    keys = ["group", "x", "y"]
    laid = members.repartition(*keys).sortWithinPartitions(*keys)
    return laid.select(*keys, "set_id", "documents", "block", word_hashes(F.col("text"))).mapInArrow(
        verify, "set_id long, links long, other long")


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, class_size, links, row, class_row): one row per row of ``docs`` (doc_id, text).

    ``links`` counts the other documents whose n-gram sets have a Jaccard similarity of at least
    ``similarity``, copies included. Documents connected by links share a class, named after its smallest doc_id.
    ``row`` is the key of a row's doc_id and text, ``class_row`` that of the row the class is named after. Words compare in lower case. A text without words is linked to nothing and is a class of its own; a NULL
    doc_id can be a member of a class, and names one only if it has no other. Each pair is missed with probability ``1 - recall`` at most.
    """
    sketch = staged(sketches(docs, n, *banding(similarity, recall)))
    sets = staged(sketch.filter("set_id is not null").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("documents"), F.min("row").alias("row"), F.max("grams").alias("grams")))
    bands = sketch.select("set_id", F.explode("bands").alias("band")).distinct()
    buckets = bands.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).filter("a < z").drop("z")
    groups = connected_components(bands.join(buckets, "band").select("a", F.col("set_id").alias("b")))

    weighed = sets.join(groups.select(F.col("node").alias("set_id"), F.col("root").alias("group")), "set_id").withColumn(
        "weight", F.greatest("grams", F.lit(BLOCK // BLOCK_SETS)).cast("long"))
    placed = staged(prefix_sums(weighed, ["group"], ["set_id"], {"end": F.col("weight")}).select(
        "set_id", "documents", "row", "group", F.floor((F.col("end") - F.col("weight")) / BLOCK).cast("int").alias("block")))
    last = placed.groupBy("group").agg(F.max("block").alias("last"))
    text = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), "text")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), "last"), lambda j: F.struct(
        F.least("block", j).alias("x"), F.greatest("block", j).alias("y"))))
    # A merge join at every size: what it moves then follows the texts, whatever fits a broadcast.
    members = text.join(placed.join(last, "group").hint("merge"), "row").select("*", pairs.alias("p")).select("*", "p.x", "p.y")
    found = staged(verified_links(members, n, similarity))

    linked = found.groupBy("set_id").agg(F.sum("links").alias("linked"))
    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    of_set = (sets.join(linked, "set_id", "left")
              .join(classes.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
              .select("set_id", F.coalesce("root", "set_id").alias("root"),
                      (F.col("documents") - 1 + F.coalesce("linked", F.lit(0))).alias("links")))
    known = sketch.select("doc_id", "row", "set_id").join(of_set, "set_id", "left")
    named = known.filter("set_id is not null").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("size"))
    own = F.struct(F.lit(False).alias("last"), "doc_id", "row")
    return known.join(named, "root", "left").withColumn("first", F.coalesce("first", own)).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), F.coalesce("size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"), "row", F.col("first.row").alias("class_row"))


def one_of_each_class(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of ``docs`` that stand for their class of similar documents: of each, the one with the smallest doc_id.

    All columns stay. Of rows that repeat both doc_id and text one remains.
    """
    found = similar_documents(docs, n, similarity, recall)
    chosen = found.filter("row = class_row").select(F.col("row").alias("_row")).distinct()
    keyed = docs.withColumn("_row", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(chosen.hint("merge"), "_row").dropDuplicates(["_row"]).select(*docs.columns)
