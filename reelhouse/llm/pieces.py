"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece turns each space into a marker and segments the marked text. When no
piece of the model holds a marker after another character, pieces never cross from
one marked word into the next, so the ids of a text are the ids of its marked words
in order. Each task keeps a table of the distinct marked words it has met, segments
new ones once with the library, and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


class WordTable(dict):
    """marked word -> its ids in decimal, joined by spaces.

    ``model`` is the content of a SentencePiece model that keeps white space as it is and puts a
    marker before each text. The table starts anew when it holds ``most`` words,
    which bounds its memory and changes no result.
    """

    def __init__(self, model: bytes, most: int = 400_000):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._most = most
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            raise ValueError("the model has pieces that cross white space")
        probe = "  a  b "
        if self.processor.decode(self.processor.encode(probe)) != probe:
            raise ValueError("the model changes white space")

    def add(self, words: Iterable[str]) -> None:
        """Segment the ``words`` that are new."""
        words = set(words)
        new = words - self.keys()
        if len(self) + len(new) > self._most:
            self.clear()
            new = words
        new = list(new)
        # The library puts a marker before each text itself, which stands for a word's first one.
        for word, ids in zip(new, self.processor.encode([w[1:] for w in new], num_threads=1)):
            if len(word) == 1:
                ids = [self.processor.piece_to_id(MARKER)]
            self[word] = " ".join(map(str, ids))

    def encoded(self, words: list[str]) -> str:
        """The ids of a text of known ``words`` and the end id, in decimal, joined by spaces."""
        return " ".join([*map(self.__getitem__, words), str(self.processor.eos_id())])


def marked_words(text: str) -> list[str]:
    """The marked words of a whole text; an empty text has none."""
    return _MARKED_WORD.findall(" " + text) if text else []


def encode_documents(docs: DataFrame, model_file: str, batch_chars: int = 4_000_000) -> DataFrame:
    """Encode whole texts: (doc_id, ids, ids_text, decoded), one row per row of ``docs``.

    ``ids`` ends with the model's end id; ``ids_text`` has the same ids in decimal, joined
    by spaces; ``decoded`` is what the library's decode makes of them. A NULL text counts as empty.
    ``batch_chars`` bounds the text worked on at once; a longer text is a batch of its own.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
        keys, texts, size = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            if keys and size + len(text) > batch_chars:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key.as_py())
            texts.append(text)
            size += len(text)
        yield keys, texts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for batch in batches:
            for keys, texts in groups(batch):
                words = list(map(marked_words, texts))
                table.add(chain.from_iterable(words))
                written = list(map(table.encoded, words))
                ids = [np.fromstring(x, dtype=np.int32, sep=" ") for x in written]
                decoded = [table.processor.decode(x.tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field(0).type), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "ids_text", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, ids_text string, decoded string")
