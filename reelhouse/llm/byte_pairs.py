"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into chunks, each a run of white space with the other characters after it.
The vocabulary's own split never joins a character to white space that follows, so
the ids of a text are the ids of its chunks in order, and each distinct word is merged
once per task. Merging keeps contiguous arrays: one holds the parts between a word's boundaries, the
other the rank of joining each part with the next. The smallest rank is found by scanning, its
boundary is deleted and the two ranks beside it are refreshed, until no neighbours can be joined. Scanning
suits the short words that texts are made of, many of which take each step together; longer ones take the same steps from a heap.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelhouse.llm.common import set_aside
from reelhouse.llm.tokens import _byte_of_character as byte_of_character

_CHUNK = regex.compile(r"\p{White_Space}*\P{White_Space}+|\p{White_Space}+")
_SPACES = regex.compile(r"\p{White_Space} ")
# The vocabulary's split for ASCII text, where it needs no Unicode tables.
_ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
NEVER = 1 << 30  # the rank of parts that don't join


class Merges:
    """The joins of a vocabulary: ``pieces`` gives each piece's id, ``pairs`` the joins by rising rank."""

    def __init__(self, pieces: dict[str, int], pairs: list[tuple[str, str]]):
        self.pieces, self.ranks = pieces, {pair: rank for rank, pair in enumerate(pairs)}
        keys = np.array([pieces[a] << 32 | pieces[b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys)
        self._keys = keys[self._rank]
        self._joined = np.array([pieces[a + b] for a, b in pairs], np.int64)
        self._single = np.full(0x200, -1, np.int64)  # ids of single bytes, by the character that stands for each
        for char in filter(pieces.__contains__, map(chr, range(1, 0x200))):
            self._single[ord(char)] = pieces[char]

    def _cost(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (right >= 0), self._rank[at], NEVER)

    def short(self, words: list[str]) -> list[bytes]:
        """The ids of each of the ``words`` as little-endian unsigned 32-bit integers; about as long as the longest for all."""
        width = max(map(len, words)) + 1
        text = "".join(w.ljust(width, "\0") for w in words)
        parts = self._single[np.frombuffer(text.encode("utf-32-le"), "<u4")].reshape(-1, width)
        costs = np.full(parts.shape, NEVER, np.int64)
        costs[:, :-1] = self._cost(parts[:, :-1], parts[:, 1:])
        merged, place, column = np.empty_like(parts), np.arange(len(words)), np.arange(width)
        while len(place):
            at = costs.argmin(1)
            least = costs[np.arange(len(at)), at]
            open_ = least < NEVER
            if not open_.all():
                merged[place[~open_]] = parts[~open_]
                parts, costs, place, at, least = parts[open_], costs[open_], place[open_], at[open_], least[open_]
            row = np.arange(len(at))
            # Delete the boundary behind part ``at``: all that follows moves one place to the left.
            parts[:, :-1] = np.where(column[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            costs[:, :-1] = np.where(column[:-1] >= at[:, None], costs[:, 1:], costs[:, :-1])
            parts[row, at] = self._joined[least]
            costs[row, at] = self._cost(parts[row, at], parts[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            costs[row, at - 1] = self._cost(parts[row, at - 1], parts[row, at])
        sizes, held = (merged >= 0).sum(1) * 4, merged.astype("<u4").tobytes()
        return [held[start:start + size] for start, size in zip(range(0, len(held), 4 * width), sizes.tolist())]

    def long(self, word: str) -> bytes:
        """What ``short`` gives for one word, in time that hardly outgrows its length: joins wait in a heap."""
        size, ranks = len(word), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))  # neighbours of the part that starts here
        waiting = [(ranks[pair], i, i + 2) for i, pair in enumerate(zip(word, word[1:])) if pair in ranks]
        heapq.heapify(waiting)

        def offer(left: int) -> None:
            middle = after[left]
            if middle < size:
                end = after[middle]
                rank = ranks.get((word[left:middle], word[middle:end]))
                if rank is not None:
                    heapq.heappush(waiting, (rank, left, end))

        gone = bytearray(size + 1)
        while waiting:
            rank, left, end = heapq.heappop(waiting)
            middle = after[left]
            # Entries whose parts have changed since are passed over.
            if gone[left] or middle >= size or after[middle] != end or ranks.get((word[left:middle], word[middle:end])) != rank:
                continue
            gone[middle] = 1
            after[left] = end
            if end < size:
                before[end] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        ids, at = array("I"), 0
        while at < size:
            ids.append(self.pieces[word[at:after[at]]])
            at = after[at]
        return ids.tobytes()


class BytePairs(dict):
    """chunk -> its ids as little-endian unsigned 32-bit integers; also turns ids back into text.

    ``vocabulary`` is the content of a byte-level BPE file of the ``tokenizers`` library. The table starts anew
    before it holds more than ``most`` chunks, and forgets those of over ``longest`` characters at once, which bounds its
    memory and changes no result. Words of more than ``short`` bytes are merged with a heap.
    """

    def __init__(self, vocabulary: bytes, most: int = 500_000, longest: int = 100, short: int = 40):
        from tokenizers import Tokenizer

        super().__init__()
        self._most, self._longest, self._short = most, longest, short
        self._words: dict[str, bytes] = {}  # chunks differ in punctuation more than in words
        spec = json.loads(vocabulary)
        pieces = spec["model"]["vocab"]
        self.merges = Merges(pieces, [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]])
        self._split = Tokenizer.from_str(vocabulary.decode()).pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self._apart = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        byte_of = byte_of_character()
        self._written = {b: c for c, b in byte_of.items() if b < 0x80}
        self._bytes = {i: bytes(map(byte_of.__getitem__, piece)) for piece, i in pieces.items() if piece not in self._special}
        self._bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def _split_words(self, chunk: str) -> list[str]:
        if chunk.isascii():
            words = _ASCII_WORD.findall(chunk)
            if chunk.isprintable():  # of the printable bytes only a space has a stand-in
                return [w.replace(" ", self._written[0x20]) for w in words]
            return [w.translate(self._written) for w in words]
        return [w for w, _ in self._split(chunk)]

    def _merge(self, words: Iterable[str]) -> None:
        """Work out the ``words`` that are new, those of similar length together."""
        new = sorted(set(words) - self._words.keys(), key=len)
        until = next((i for i, w in enumerate(new) if len(w) > self._short), len(new))
        for start in range(0, until, 5000):
            some = new[start:min(start + 5000, until)]
            self._words.update(zip(some, self.merges.short(some)))
        self._words.update((w, self.merges.long(w)) for w in new[until:])

    def add(self, chunks: set[str]) -> None:
        """Work out the ``chunks`` that are new."""
        new = chunks - self.keys()
        if len(self) + len(new) > self._most:
            self.clear()
            self._words.clear()
            new = chunks
        special = {c for c in new if self._apart.search(c)} if self._apart else set()
        split = {c: self._split_words(c) for c in new - special}
        parts = {c: [p for p in self._apart.split(c) if p] for c in special}
        inner = {p: self._split_words(p) for ps in parts.values() for p in ps if p not in self._special}
        self._merge(chain.from_iterable(chain(split.values(), inner.values())))
        for chunk, words in split.items():
            self[chunk] = b"".join([self._words[w] for w in words])
        for chunk, ps in parts.items():
            self[chunk] = b"".join([self._special.get(p) or b"".join([self._words[w] for w in inner[p]]) for p in ps])
        if len(self._words) > self._most:
            self._words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, four bytes each."""
        cut = []
        for text in texts:
            if _SPACES.search(text):
                cut.append(_CHUNK.findall(text))
            else:  # every space then follows another character, so each one begins a chunk
                first, *others = text.split(" ")
                cut.append([first, *[" " + c for c in others]])
        self.add(set(chain.from_iterable(cut)))
        found = [b"".join([self[c] for c in chunks]) for chunks in cut]
        for chunk in {c for chunks in cut for c in chunks if len(c) > self._longest}:
            del self[chunk]
        return found

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts of ids; bytes that are no UTF-8 become replacement characters."""
        return [b"".join([self._bytes[i] for i in array("I", held)]).decode("utf-8", "replace") for held in ids]


def _convert(rows: DataFrame, source: str, target: str, kind: T.DataType, vocabulary_file: str,
             step: Callable[[BytePairs, list], list], empty: object, batch_size: int = 4_000_000) -> DataFrame:
    """``rows`` with column ``source`` replaced by ``target``, which ``step`` makes of up to ``batch_size`` characters at once."""
    with open(vocabulary_file, "rb") as file:
        vocabulary = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = set_aside(rows, target)
    kept = [f for f in rows.schema.fields if f.name != source]
    made = pa.string() if isinstance(kind, T.StringType) else pa.binary()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = BytePairs(vocabulary.value)
        for batch in batches:
            at = batch.schema.get_field_index(source)
            others = [i for i in range(batch.num_columns) if i != at]
            names = [batch.schema.names[i] for i in others] + [target]
            values, start, size = [], 0, 0
            for row, value in enumerate(batch.column(at), 1):
                values.append(value.as_py() or empty)
                size += len(values[-1])
                if size > batch_size or row == batch.num_rows:
                    held = [batch.column(i).slice(start, row - start) for i in others]
                    yield pa.RecordBatch.from_arrays([*held, pa.array(step(table, values), made)], names)
                    values, start, size = [], row, 0

    return rows.mapInArrow(convert, T.StructType([*kept, T.StructField(target, kind)]))


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``ids``: its ids as little-endian unsigned 32-bit integers.

    Ids are those of the ``tokenizers`` library for the byte-level BPE file ``vocabulary_file``, which is read on
    the driver; no special tokens are added, but those written in a text count as such. A NULL or
    empty text has no ids (an empty value). Repeated rows stay; an empty table stays empty. Another column
    called ``ids`` is kept under the next free name, ``ids_1``.
    """
    return _convert(docs, "text", "ids", T.BinaryType(), vocabulary_file, BytePairs.encode, "")


def decode_ids(rows: DataFrame, vocabulary_file: str) -> DataFrame:
    """The way back: ``rows`` with the column ``ids`` replaced by ``text``.

    NULL or no ids give an empty text; bytes that are no UTF-8 become replacement characters. Another column
    called ``text`` is kept as ``text_1``.
    """
    return _convert(rows, "ids", "text", T.StringType(), vocabulary_file, BytePairs.decode, b"")
