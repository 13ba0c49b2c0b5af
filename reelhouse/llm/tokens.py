"""Byte-level BPE ids of whole texts, through a table of distinct chunks.

A chunk is a run of white space and the run of other characters after it. The
vocabulary's split pattern never joins a character to white space after it, so
the ids of a text are the ids of its chunks in order. Words repeat, so each
distinct chunk is merged once per table and looked up from then on.
"""

from __future__ import annotations

import json
import re
from array import array

# Unicode's White_Space characters, on which the split pattern depends.
_WHITE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_RUN_BEFORE_SPACE = re.compile(r"\s ")

# The split pattern of the vocabulary.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """The vocabulary file's stand-in character for each byte.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ChunkIds(dict):
    """chunk -> its ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a byte-level BPE ``tokenizers`` JSON file
    whose ids follow the order of its merges. The table starts anew when it
    holds ``most`` chunks, which bounds its memory and changes no result.
    """

    def __init__(self, vocabulary: bytes, most: int = 500_000):
        import tiktoken

        super().__init__()
        spec = json.loads(vocabulary)
        self._most = most
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in self._special}
        self._encoding = tiktoken.Encoding("chunks", pat_str=_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=self._special)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self._most:
            self.clear()
        for special in self._special:
            if special in chunk:
                ids = self._encoding.encode(chunk, allowed_special="all")
                break
        else:
            ids = self._encoding.encode_ordinary(chunk)
        self[chunk] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if _RUN_BEFORE_SPACE.search(text):
            chunks = _CHUNK.findall(text)
        else:  # every space then follows another character, so each one begins a chunk
            first, *others = text.split(" ")
            chunks = [first, *[" " + c for c in others]]
        return b"".join(map(self.__getitem__, chunks))
