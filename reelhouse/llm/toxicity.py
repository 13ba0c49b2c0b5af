"""Toxic spans by a linear-chain conditional random field.

The field tags each word of a text as toxic or not. A word's evidence comes from the
word itself, its beginnings and its ending; the chain lets neighbours support each
other. Document labels say which documents are toxic but not where, so words are
labelled first: within toxic documents, a word is toxic if documents that hold
it, or its beginning, are toxic far more often than not. Forward and backward passes over whole
texts give each word's probability; these add up to a document's score, and the
probable words are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
BITS = 20  # of the hashed features
FEATURES = 9  # per word


def word_keys(word: str) -> list[str]:
    """The word, and its beginnings of three to eight letters if it is longer."""
    return [f"{word}$", *(word[:k] for k in range(3, min(len(word), 9)))]


def word_features(word: str) -> list[int]:
    """``FEATURES`` hashed features of a lower-case word; 0 stands for none."""
    keys = [*word_keys(word), f"^{word[-3:]}", f"#{min(len(word), 12)}"]
    found = [1 + crc32(k.encode()) % ((1 << BITS) - 1) for k in keys]
    return (found + [0] * FEATURES)[:FEATURES]


class Chains:
    """Word sequences side by side, longest first, so that one step serves all of them."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        order = np.argsort(-self.lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.first = starts[order]
        longest = int(self.lengths.max(initial=0))
        # How many sequences have a word at each step.
        self.active = np.searchsorted(-self.lengths[order], -np.arange(longest), side="left")

    def marginals(self, evidence: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each word is toxic, and the expected counts of (previous, this) tags.

        ``evidence`` is the log-odds of each word by itself; ``links[a, b]`` is the score of tag b after tag a.
        """
        odds, k = np.exp(np.clip(evidence, -30, 30)), np.exp(links)
        forward, backward = np.empty_like(odds), np.ones_like(odds)  # odds of toxic given one side
        at = self.first
        for t, n in enumerate(self.active):
            here = at[:n] + t
            if t:
                before = forward[here - 1]
                forward[here] = odds[here] * (k[0, 1] + k[1, 1] * before) / (k[0, 0] + k[1, 0] * before)
            else:
                forward[here] = odds[here]
        for t in range(len(self.active) - 2, -1, -1):
            here = at[:self.active[t + 1]] + t
            after = odds[here + 1] * backward[here + 1]
            backward[here] = (k[1, 0] + k[1, 1] * after) / (k[0, 0] + k[0, 1] * after)
        both = forward * backward
        inside = np.ones(len(odds), dtype=bool)
        inside[self.first[:int((self.lengths > 0).sum())]] = False
        now = np.flatnonzero(inside)
        left, right = forward[now - 1], odds[now] * backward[now]
        joint = np.stack([np.full(len(now), k[0, 0]), k[0, 1] * right, k[1, 0] * left, k[1, 1] * left * right])
        return both / (1 + both), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)


def label_words(samples: Sequence[tuple[int, list[str]]], purity: float = 0.75,
                evidence: float = 12.0) -> list[np.ndarray | None]:
    """Label the words of (toxic, words) documents: 1 where a key marks toxic documents.

    A key marks them if the share of toxic ones among the documents that hold it is at least
    ``purity``, and so far above their share in the sample that chance has odds of
    about ``exp(-evidence)``. Toxic documents without any such word are left out
    (None): where they offend is unknown.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for toxic, words in samples:
        seen[toxic].update({k for w in set(words) for k in word_keys(w)})
    usual = sum(toxic for toxic, _ in samples) / max(len(samples), 1)
    marks = set()
    for key, n in seen[1].items():
        total = n + seen[0][key]
        share = min(n / total, 1 - 1e-9)
        if share >= purity and share > usual and total * (share * log(share / usual) + (1 - share) * log(
                (1 - share) / (1 - usual))) >= evidence:
            marks.add(key)
    labels: list[np.ndarray | None] = []
    for toxic, words in samples:
        tags = np.array([toxic and any(k in marks for k in word_keys(w)) for w in words], dtype=float)
        labels.append(None if toxic and not tags.any() else tags)
    return labels


def _document_signals(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, the log-odds of its most toxic word, and the log of how many are expected."""
    full = np.flatnonzero(lengths)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1][full]
    top, total = np.full(len(lengths), 1e-6), np.full(len(lengths), 1e-6)
    if len(full):
        top[full] = np.maximum.reduceat(marginals, starts)
        total[full] = np.add.reduceat(marginals, starts)
    top = np.clip(top, 1e-4, 1 - 1e-4)
    return np.stack([np.ones(len(lengths)), np.log(top / (1 - top)), np.log(total + 1e-3)], axis=1)


def unlike(samples: Sequence[tuple[int, list[str]]]) -> list[tuple[int, list[str]]]:
    """Leave out samples that are near copies of earlier ones, whose every word would count as evidence again.

    Two texts are taken for copies when one of three min-hashes of their word triples agrees.
    """
    seen, kept = set(), []
    for toxic, words in samples:
        triples = np.array([crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))], dtype=np.uint64)
        marks = {(k, int((triples * np.uint64(odd) % np.uint64(4294967291)).min())) for k, odd in enumerate((1, 48271, 69621))}
        if not marks & seen:
            kept.append((toxic, words))
        seen |= marks
    return kept


class ToxicityModel:
    """Weights of the word features, links between neighbouring tags, and the document score."""

    def __init__(self) -> None:
        self.weights = np.zeros(1 << BITS, dtype=np.float32)
        self.links = np.zeros((2, 2))
        self.score = np.array([-2.0, 0.0, 0.0])

    def fit(self, samples: Sequence[tuple[int, str]], toxic_share: float, steps: int = 50) -> ToxicityModel:
        """Fit to (toxic, text) samples of documents; ``toxic_share`` is the share of toxic ones in the corpus.

        Without samples of both kinds every document scores the same low value.
        """
        split = unlike([(int(y), [w.lower() for w in WORD.findall(t)]) for y, t in samples])
        if len({y for y, _ in split}) < 2:
            return self
        # Every fourth document of a kind is kept for the document score, which is so fitted to words the field hasn't seen.
        kinds = [[x for x in split if x[0] == kind] for kind in (0, 1)]
        learned = [x for kind in kinds for i, x in enumerate(kind) if i % 4]
        chosen = [(words, tags) for (_, words), tags in zip(learned, label_words(learned)) if tags is not None and words]
        if not chosen:
            return self
        index: dict[str, int] = {}
        ids = np.array([index.setdefault(w, len(index)) for words, _ in chosen for w in words], dtype=np.int64)
        features = np.array([word_features(w) for w in index], dtype=np.int64)
        gold = np.concatenate([tags for _, tags in chosen])
        chains = Chains([len(words) for words, _ in chosen])
        inside = np.ones(len(gold), dtype=bool)
        inside[chains.first] = False
        now = np.flatnonzero(inside)
        pairs = np.bincount((2 * gold[now - 1] + gold[now]).astype(int), minlength=4).reshape(2, 2)
        used, place = np.unique(features, return_inverse=True)
        place = place.reshape(features.shape)
        weights, mean, spread = np.zeros(len(used)), np.zeros(len(used) + 4), np.zeros(len(used) + 4)
        links = np.array([[0.0, -3.0], [0.0, 0.0]])
        for step in range(1, steps + 1):  # Adam on the log-likelihood
            weights[used == 0] = 0
            marginals, expected = chains.marginals(weights[place].sum(axis=1)[ids], links)
            by_word = np.bincount(ids, weights=gold - marginals, minlength=len(index))
            slope = np.bincount(place.ravel(), weights=np.repeat(by_word, FEATURES), minlength=len(used)) - 0.1 * weights
            slope = np.concatenate([slope, (pairs - expected).ravel() - 0.1 * links.ravel()])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            move = 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
            weights, links = weights + move[:-4], links + move[-4:].reshape(2, 2)
        self.weights[used], self.links = weights, links - links[0, 0]
        self.weights[0] = 0

        # The document score: logistic regression, weighted to the corpus's share of toxic documents.
        split = [x for kind in kinds for x in kind[::4]]
        y = np.array([t for t, _ in split], dtype=float)
        table: dict[str, float] = {}
        marginals, lengths = self.words([w for _, w in split], table)
        x = _document_signals(marginals, lengths)
        share = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
        beta = np.zeros(3)
        for _ in range(30):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            beta += np.linalg.solve(hessian, x.T @ (share * (y - p)) - 0.1 * beta)
        self.score = beta
        return self

    def words(self, texts: Sequence[list[str]], table: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability, texts end to end, and the texts' lengths. ``table`` keeps words' evidence."""
        new = list({w for words in texts for w in words if w not in table})
        if new:
            found = self.weights[np.array([word_features(w) for w in new], dtype=np.int64)].sum(axis=1)
            table.update(zip(new, found.tolist()))
        lengths = np.array([len(words) for words in texts], dtype=np.int64)
        evidence = np.fromiter((table[w] for words in texts for w in words), dtype=float, count=int(lengths.sum()))
        return Chains(lengths).marginals(evidence, self.links)[0], lengths

    def documents(self, texts: Sequence[str], table: dict[str, float]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Each text's score (0 to 1) and the (start, end) offsets of its toxic words."""
        marginals, lengths = self.words([[w.lower() for w in WORD.findall(t)] for t in texts], table)
        scores = 1 / (1 + np.exp(-np.clip(_document_signals(marginals, lengths) @ self.score, -30, 30)))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        ends = np.cumsum(lengths)
        toxic = np.flatnonzero(marginals >= 0.5)
        for i in np.unique(np.searchsorted(ends, toxic, side="right")):
            marked = marginals[ends[i] - lengths[i]:ends[i]] >= 0.5
            spans[i] = [m.span() for m, bad in zip(WORD.finditer(texts[i]), marked) if bad]
        return scores, spans


def score_documents(docs: DataFrame, model: ToxicityModel, most_words: int = 400_000) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_spans (start and end offsets of toxic words) to ``docs``.

    Columns of these names are replaced. NULL and empty texts get the score of a text without
    toxic words. ``most_words`` bounds the table of words that each task keeps.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))  # with its class
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType()),
                           T.StructField("toxic_spans", T.ArrayType(span))])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, table = cloudpickle.loads(shared.value), {}
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                if len(table) > most_words:
                    table.clear()
                scores, spans = fitted.documents([t or "" for t in batch.column(at).to_pylist()], table)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores), pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind)],
                    [*batch.schema.names, "toxicity", "toxic_spans"])

    return docs.mapInArrow(score, schema)
