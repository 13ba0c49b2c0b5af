"""Language identification by unigram pieces, summed over every segmentation.

Each language gives a probability to each piece of a fixed public vocabulary. A word
can be cut into pieces in many ways; a forward pass sums the probability of all of
them, so no single segmentation has to be the right one. The probabilities come from
labelled texts by expectation maximisation over the same sums. A text is as likely
in a language as its words together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD = regex.compile(r"\p{L}+")  # letters only: numerals such as fractions and Roman ones are none
UNKNOWN = "und"
LONGEST = 24  # letters of a piece; longer words are learned in runs of this length


def vocabulary_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary that are letters, in lower case, with the marker for a word's start as ``^``."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {processor.id_to_piece(i).lower().replace("▁", "^") for i in range(processor.get_piece_size())}
    return sorted(p for p in pieces if re.fullmatch(r"\^?[^\W\d_]+", p) and len(p) <= LONGEST)


class Pieces:
    """The vocabulary as a table of states: a state is the beginning of a piece, and a letter leads to the next one."""

    def __init__(self, pieces: Sequence[str]):
        letters = sorted({c for p in pieces for c in p})
        self.letters = np.array([ord(c) for c in letters] or [0], dtype=np.uint32)
        column = {c: i for i, c in enumerate(letters, 1)}
        states = {p[:k]: 0 for p in pieces for k in range(1, len(p) + 1)}
        states = {p: i for i, p in enumerate(states, 2)} | {"": 1}  # state 0: no piece begins like this
        self.next = np.zeros((len(states) + 1, len(letters) + 1), dtype=np.int32)
        for beginning, state in states.items():
            if beginning:
                self.next[states[beginning[:-1]], column[beginning[-1]]] = state
        self.row = np.zeros(len(states) + 1, dtype=np.int32)  # of the piece that a state completes; 0 stands for any other letter
        self.row[[states[p] for p in pieces]] = np.arange(1, len(pieces) + 1)

    def columns(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at + 1, 0)


class Lattice:
    """All pieces in all positions of some words, ordered so that one pass serves all words."""

    def __init__(self, words: Sequence[str], pieces: Pieces):
        self.ends = np.array([len(w) + 1 for w in words], dtype=np.int64)
        column = np.concatenate([pieces.columns("".join("^" + w for w in words)), [0]])
        word = np.repeat(np.arange(len(words)), self.ends)
        start = np.arange(len(word)) - np.repeat(np.cumsum(self.ends) - self.ends, self.ends)
        at = np.arange(len(word))
        state = pieces.next[1, column[:-1]]
        found = [(at, np.ones_like(at), pieces.row[state])]
        for length in range(2, LONGEST + 2):
            # "^" only begins pieces, so none runs into the next word.
            state = pieces.next[state, column[np.minimum(at + length - 1, len(word))]]
            at, state = at[state > 0], state[state > 0]
            whole = pieces.row[state] > 0
            found.append((at[whole], np.full(int(whole.sum()), length), pieces.row[state[whole]]))
        at, length, row = (np.concatenate(x) for x in zip(*found))
        span = ((start[at] + length) * 32 + start[at]).astype(np.int16)
        order = np.argsort(span, kind="stable")
        span, at, row = span[order], word[at[order]], row[order]
        cuts = np.flatnonzero(np.diff(span, prepend=-1, append=-1))
        self.spans = [(int(span[a]) >> 5, int(span[a]) & 31, at[a:b], row[a:b]) for a, b in zip(cuts, cuts[1:])]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """[word, position, language]: the summed probability of all ways to reach a position."""
        sums = np.zeros((len(self.ends), int(self.ends.max(initial=0)) + 1, chances.shape[1]))
        sums[:, 0] = 1
        for end, start, words, pieces in self.spans:
            sums[words, end] += sums[words, start] * chances[pieces]
        return sums

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language, with ``weights`` [word, language]."""
        forward = self.forward(chances)
        rows = np.arange(len(self.ends))
        backward = np.zeros_like(forward)
        backward[rows, self.ends] = weights / np.maximum(forward[rows, self.ends], 1e-300)
        counts = np.zeros_like(chances)
        for end, start, words, pieces in sorted(self.spans, key=lambda s: -s[1]):
            after = backward[words, end] * chances[pieces]
            np.add.at(counts, pieces, forward[words, start] * after)
            backward[words, start] += after
        return counts


class LanguageModel:
    """Piece probabilities per language, learned from (language, text) samples."""

    def __init__(self, vocabulary: Sequence[str]):
        self.vocabulary = vocabulary
        self.languages: list[str] = []

    def fit(self, samples: Sequence[tuple[str, str]], shares: dict[str, float], steps: int = 4) -> LanguageModel:
        """``shares`` are the languages' shares of the corpus. Languages without a sample are not learned.

        Pieces with letters that no sample has are left out; such letters count as unknown.
        """
        words: dict[str, Counter] = defaultdict(Counter)
        for language, text in samples:
            words[language].update(w for word in WORD.findall(text.lower()) for w in _runs(word))
        self.languages = sorted(k for k, v in words.items() if v)
        if not self.languages:
            return self
        every = sorted({w for counts in words.values() for w in counts})
        weights = np.array([[words[k][w] for k in self.languages] for w in every], dtype=float).reshape(len(every), -1)
        letters = {"^", *"".join(every)}
        pieces = [p for p in self.vocabulary if letters.issuperset(p)]
        self.pieces, self.vocabulary = Pieces(pieces), pieces
        lattice = Lattice(every, self.pieces)
        self.chances = np.full((len(pieces) + 1, len(self.languages)), 1 / (len(pieces) + 1))
        for _ in range(steps):
            counts = lattice.expected(self.chances, weights) + 0.01
            self.chances = counts / counts.sum(axis=0)
        self.prior = np.log([max(shares.get(k, 0), 1e-9) for k in self.languages])
        return self

    def score_words(self, words: Sequence[str]) -> np.ndarray:
        """[word, language]: the log-probability of each word."""
        found = np.empty((len(words), len(self.languages)))
        groups: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(word).bit_length() if len(word) > LONGEST else 0].append(i)
        for size, group in groups.items():
            held = [words[i] for i in group]
            if size:
                found[group] = self._score_long(held)
            else:
                lattice = Lattice(held, self.pieces)
                found[group] = np.log(np.maximum(lattice.forward(self.chances)[np.arange(len(held)), lattice.ends], 1e-300))
        return found

    def _score_long(self, words: list[str]) -> np.ndarray:
        """The same for words of any length, whose lengths should be alike.

        The forward pass goes from letter to letter. A piece has at most ``LONGEST`` letters and a marker, so only the sums at that many
        earlier positions are kept, relative to the newest one, whose logarithm adds up to the result.
        """
        words = sorted(enumerate(words), key=lambda w: -len(w[1]))
        ends = np.array([len(w) + 1 for _, w in words])
        columns = np.zeros((len(words), ends[0]), np.int32)
        for row, (_, word) in enumerate(words):
            columns[row, :ends[row]] = self.pieces.columns("^" + word)
        state = np.zeros((len(words), LONGEST + 1), np.int32)  # of the pieces begun at the last positions
        begun = np.zeros((*state.shape, len(self.languages)))
        total = np.zeros((len(words), len(self.languages)))
        for at in range(ends[0]):
            n = int(np.searchsorted(-ends, -at, side="left"))  # words that go on here
            state[:n, :-1], begun[:n, :-1] = state[:n, 1:], begun[:n, 1:]
            state[:n, -1], begun[:n, -1] = 1, 1.0
            state[:n] = self.pieces.next[state[:n], columns[:n, at, None]]
            piece = self.pieces.row[state[:n]]
            chance = self.chances[piece] * (piece > 0)[..., None]
            chance[:, -1] = self.chances[piece[:, -1]]  # a single letter counts even if no piece has it
            reached = (begun[:n] * chance).sum(axis=1)
            begun[:n] /= reached[:, None]
            total[:n] += np.log(reached)
        found = np.empty_like(total)
        found[[i for i, _ in words]] = total
        return found

    def documents(self, texts: Sequence[str], table: WordScores) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``UNKNOWN`` and 0 for a text without a letter."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [WORD.findall(t.lower()) for t in texts]
        if new := list(set().union(*split) - table.rows.keys()):
            table.rows.update(zip(new, range(len(table.rows), len(table.rows) + len(new))))
            table.scores = np.concatenate([table.scores.reshape(-1, len(self.languages)), self.score_words(new)])
        found = []
        for words in split:
            if not words:
                found.append((UNKNOWN, 0.0))
                continue
            total = table.scores[list(map(table.rows.__getitem__, words))].sum(axis=0) + self.prior
            chance = np.exp(total - total.max())
            found.append((self.languages[int(total.argmax())], float(1 / chance.sum())))
        return found


class WordScores:
    """The words that a task has scored so far."""

    def __init__(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros(0)


def _runs(word: str) -> list[str]:
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]


def identify_languages(docs: DataFrame, model: LanguageModel, most_words: int = 300_000) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to ``docs``, judged on whole texts; columns of these names are replaced.

    A text that is NULL or has no letter gets ``UNKNOWN``. ``most_words`` bounds the table of words that each task keeps.
    """
    docs = docs.drop("lang_pred", "lang_score")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))  # with its class
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, table = cloudpickle.loads(shared.value), WordScores()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                if len(table.rows) > most_words:
                    table = WordScores()
                found = fitted.documents([t or "" for t in batch.column(at).to_pylist()], table)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(identify, schema)
