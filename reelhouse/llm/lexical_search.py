"""Ranked lexical search over a length-stratified index.

How much a term adds to a document's score depends on how often it occurs there and on
the document's length, which enters as a whole number, the normaliser. Documents that share a normaliser
form a stratum, and within it a term's postings are kept by frequency, so its impact
is computed once per frequency instead of once per document. The highest frequency of each term also bounds what any
document of the stratum can score: strata are visited in the order of that bound, and a query
ends when the next one cannot reach its list any more.

Spark counts the terms, sorts documents by length over all tasks, so that each task indexes its own
strata and a stratum of any size is shared out, and merges the tasks' best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import staged

SCALE = 1_000_000_000
# Bytes that belong to no term become spaces, A-Z lower case; all of other alphabets belongs to terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _query_blocks(queries: DataFrame, most: int) -> Iterator[list[tuple[object, Counter]]]:
    """Queries with their terms in blocks of up to ``most`` distinct terms each; a longer query is a block of its own."""
    block, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        asked = Counter(terms(row["text"]))
        if block and size + len(asked) > most:
            yield block
            block, size = [], 0
        block.append((row["item_id"], asked))
        size += len(asked)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, term, tf) per document that has terms: their number, and which of ``vocabulary`` occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held := terms(text.as_py()):
                    found = Counter(filter(known.__contains__, held))
                    rows.append((doc_id, len(held), [known[t] for t in found], list(found.values())))
            types = (batch.schema.field(0).type, pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)],
                                             ["doc_id", "n", "term", "tf"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, term array<int>, tf array<long>")


class Strata:
    """The index of some documents: strata by normaliser, and in each the documents of a term by frequency."""

    def __init__(self, norm: np.ndarray, term: np.ndarray, tf: np.ndarray, doc: np.ndarray):
        """One posting per place: its document's normaliser and number, the term and how often it occurs."""
        order = np.lexsort((tf, term, norm))
        norm, term, tf, self.doc = norm[order], term[order], tf[order], doc[order]
        new = np.ones(len(norm), bool)
        new[1:] = (norm[1:] != norm[:-1]) | (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])
        start = np.flatnonzero(new)
        self.start, self.stop = start, np.append(start[1:], len(norm))
        # One impact for all documents of a stratum in which a term is equally frequent.
        self.impact = (SCALE * tf[start]) // (1000 * tf[start] + 8 * norm[start])
        self.norms, self.stratum = np.unique(norm[start], return_inverse=True)
        runs = np.flatnonzero(np.append(True, (term[start][1:] != term[start][:-1]) | (self.stratum[1:] != self.stratum[:-1]))
                              ) if len(start) else start
        # A term's run of frequencies in a stratum ends with the highest one, which has the highest impact.
        self.by_term: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        ends = np.append(runs[1:], len(start)) if len(start) else runs
        of_term = term[start][runs] if len(start) else runs
        order = np.argsort(of_term, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(of_term[order])) + 1) if len(order) else ():
            self.by_term[int(of_term[rows[0]])] = (self.stratum[runs[rows]], runs[rows], ends[rows])

    def best(self, weights: dict[int, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` highest scores from ``floor`` on; of equal ones, the first documents."""
        asked = [(w, *self.by_term[t]) for t, w in weights.items() if w and t in self.by_term]
        bound = np.zeros(len(self.norms), np.int64)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in self.norms]
        for weight, strata, first, last in asked:
            bound[strata] += weight * self.impact[last - 1]
            for s, a, b in zip(strata.tolist(), first.tolist(), last.tolist()):
                runs[s].append((weight, a, b))
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for s in np.argsort(-bound, kind="stable"):
            if bound[s] < max(floor, 1):
                break
            held = [self.doc[self.start[a]:self.stop[b - 1]] for _, a, b in runs[s]]
            gained = [np.repeat(w * self.impact[a:b], self.stop[a:b] - self.start[a:b]) for w, a, b in runs[s]]
            found, place = np.unique(np.concatenate(held), return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, place, np.concatenate(gained))
            docs, scores = np.append(docs, found), np.append(scores, total)
            if len(scores) > k:
                first = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[first], scores[first]
                floor = max(floor, int(scores[-1]))
        return docs, scores


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = 1_000_000,
           postings: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents of each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text; both are read whole. Documents without terms,
    and NULL texts, count for nothing. Equal scores rank by ascending doc_id, NULL first; repeated queries and repeated documents each get rows of
    their own. A query without a matching document gives no row. Queries are worked on in blocks of
    ``block_terms`` terms, which bounds what is broadcast; a task indexes up to about
    ``postings`` postings at once.
    """
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), queries.schema["item_id"].dataType.simpleString()
    found, number = None, 0
    for block in _query_blocks(queries, block_terms):
        vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, asked in block for t in asked))}
        counted = staged(count_terms(docs, vocabulary))
        documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        holding = {r["term"]: r["count"] for r in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect()}
        asked = [{vocabulary[t]: n * term_weight(documents, holding[vocabulary[t]]) for t, n in words.items()
                  if vocabulary[t] in holding} for _, words in block]
        best = _best_per_task(counted, documents, length, asked, k, postings, kind)
        order = [F.desc("score"), F.col("doc_id").asc_nulls_first()]
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)
        names = queries.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {item_kind}")
        ranked = staged(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.unionAll(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {item_kind}, rank int, doc_id {kind}, score long")
    return found


def _best_per_task(counted: DataFrame, documents: int, length: int, asked: list[dict[int, int]], k: int,
                   postings: int, kind: str) -> DataFrame:
    """(query, doc_id, score): the best documents of every query among those that a task holds."""
    shared = counted.sparkSession.sparkContext.broadcast(asked)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [0] * len(shared.value)
        held, size = [], 0

        def answers() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table["doc_id"], null_placement="at_start"))  # numbered as equal scores rank
            ids, norm, term, tf = (column.combine_chunks() for column in table.columns)
            doc = np.repeat(np.arange(len(ids)), term.value_lengths().to_numpy())
            strata = Strata(norm.to_numpy()[doc], term.flatten().to_numpy(), tf.flatten().to_numpy(), doc)
            for query, weights in enumerate(shared.value):
                docs, scores = strata.best(weights, k, floors[query])
                if len(docs) >= k:
                    floors[query] = max(floors[query], int(scores.min()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), query), pa.int32()), ids.take(pa.array(docs)),
                                                  pa.array(scores)], ["query", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= postings:
                yield from answers()
                held, size = [], 0
        if held:
            yield from answers()

    norm = F.expr(f"25 + (75 * n * {documents}L) div {length}L")
    laid = counted.filter(F.size("term") > 0).select("doc_id", norm.alias("norm"), "term", "tf")
    return laid.repartitionByRange("norm", "doc_id").sortWithinPartitions("norm").mapInArrow(
        look, f"query int, doc_id {kind}, score long")
