"""Best-fit packing of tokenised documents into fixed-length training sequences.

Which lengths share a sequence is decided on the histogram of lengths alone, as a
configuration linear program: a configuration is a multiset of lengths that fits
one sequence, and the program asks for the fewest sequences that use up the
histogram. Prices of the lengths follow multiplicative weights, the best-priced
configurations come from a knapsack dynamic program, and the fractional solution
is rounded to whole sequences. What rounding leaves over is packed best-fit. The
histogram has at most one entry per length, so this step is as small for 100 TB as
for a test. Spark then hands each piece the place its length and rank entitle it to.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import laid_out, with_slots
from reelhouse.llm.tokens import ChunkIds

END_ID = 0  # closes each document

Configuration = tuple[int, ...]


def _price(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: the best total price per capacity, and the length it adds last (or 0)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        best[c], last[c] = best[c - 1], 0
        if k := fits[c]:
            totals = prices[:k] + best[c - lengths[:k]]
            if totals[i := int(totals.argmax())] > best[c]:
                best[c], last[c] = totals[i], lengths[i]
    return best, last


def _filled(first: int, capacity: int, last: np.ndarray) -> Configuration:
    """The configuration that holds ``first`` and the best-priced rest."""
    held, room = [first], capacity - first
    while room > 0:
        if last[room]:
            held.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return tuple(sorted(held, reverse=True))


def fractional_plan(histogram: dict[int, int], capacity: int, rounds: int = 60, seeds: int = 500,
                    rate: float = 4.0, waste: float = 0.0005) -> dict[Configuration, float]:
    """Solve the configuration program approximately: how often to use each configuration.

    Each round prices a length by its volume times ``exp(-rate * covered share)``, so
    lengths that lag behind gain value, and raises the best configurations around
    the ``seeds`` lengths that lag most. Configurations that leave more than the share
    ``waste`` of a sequence empty are passed over: their lengths are better off in the
    best-fit step. No length is covered more than once.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    need = np.array([histogram[n] for n in lengths], dtype=float)
    left, place = need.copy(), {int(n): i for i, n in enumerate(lengths)}
    plan: dict[Configuration, float] = defaultdict(float)
    for turn in range(rounds):
        open_ = left > 1e-9
        if not open_.any():
            break
        prices = lengths / capacity * np.exp(-rate * (1 - left / need))
        best, last = _price(prices[open_], lengths[open_], capacity)
        value = np.where(open_, prices + best[capacity - lengths], -1.0)
        worst = np.argsort(-np.where(open_, value * left * lengths, -1.0), kind="stable")[:seeds]
        share = 1.0 if turn >= rounds - 20 else 0.5
        for i in worst:
            if left[i] <= 1e-9:
                continue
            held = _filled(int(lengths[i]), capacity, last)
            if sum(held) < capacity * (1 - waste):
                continue
            counts = Counter(held)
            times = min(left[place[n]] / k for n, k in counts.items()) * share
            if times > 1e-9:
                plan[held] += times
                for n, k in counts.items():
                    left[place[n]] = max(0.0, left[place[n]] - times * k)
    return plan


def best_fit(left: Counter, capacity: int) -> Counter:
    """Pack what is left, longest first, each into the fullest sequence with room.

    Equal lengths go into equally filled sequences in one step, so the work follows the number of different
    lengths, not of pieces. As the fullest sequence with room takes every further piece that it can hold, the result
    has as many sequences as packing piece by piece.
    """
    held_by: dict[int, Counter] = defaultdict(Counter)  # free tokens -> configurations and their numbers of sequences
    for length in sorted(left, reverse=True):
        pieces = left[length]
        rooms = [(free, held, times) for free in sorted(held_by) if free >= length for held, times in held_by[free].items()]
        for free, held, times in [*rooms, (capacity, (), pieces)]:
            each = free // length
            for more, sequences in ((each, min(times, pieces // each)), (pieces % each, int(pieces // each < times))):
                if more and sequences:
                    held_by[free][held] -= sequences
                    held_by[free - more * length][held + (length,) * more] += sequences
                    pieces -= more * sequences
            if not pieces:
                break
        held_by = defaultdict(Counter, {free: +kept for free, kept in held_by.items() if +kept})
    return sum(held_by.values(), Counter())


def packing_plan(histogram: dict[int, int], capacity: int) -> Counter:
    """Whole numbers of sequences per configuration that use up the histogram exactly."""
    left, plan = Counter({n: k for n, k in histogram.items() if k}), Counter()
    if any(not 0 < n <= capacity for n in left):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    owed = 0.0
    for held, times in sorted(fractional_plan(left, capacity).items(), key=lambda x: (-x[1], x[0])):
        owed += times
        counts = Counter(held)
        whole = min(int(owed), *(left[n] // k for n, k in counts.items()))
        if whole:
            plan[held] += whole
            left.subtract({n: k * whole for n, k in counts.items()})
        owed -= int(owed)
    return plan + best_fit(+left, capacity)


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenise whole texts: (doc_id, piece, start, length, ids), one row per piece.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers; the
    last id of a document is ``END_ID``. A document longer than ``capacity`` is cut
    into pieces of exactly that length, only the first may be shorter. A NULL text
    counts as empty. ``vocabulary_file`` is a byte-level BPE ``tokenizers`` file,
    read on the driver.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkIds(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = table.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                stop = total % capacity or min(total, capacity)
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    piece, start, stop = piece + 1, stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field(0).type, pa.int32(), pa.int64(),
                                                          pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of each piece and its place there.

    Sequences hold at most ``capacity`` tokens and have no gaps. ``pieces`` needs
    a ``length`` column (1 to ``capacity``) and keeps all its other columns. Repeated
    rows are packed as often as they occur; an empty table gives an empty table.
    """
    laid = laid_out(pieces)
    histogram = {r["length"]: r["count"] for r in laid.groupBy("length").count().collect()}
    slots, sequence = [], 0
    for held, times in sorted(packing_plan(histogram, capacity).items()):
        offset = 0
        for length in held:
            slots.append((length, times, sequence, offset))
            offset += length
        sequence += times
    slots.sort()
    length, times, first, offset = np.array(slots, dtype=np.int64).reshape(-1, 4).T
    until = np.cumsum(times)
    start_of = {int(n): int(until[i] - times[i]) for i, n in reversed(list(enumerate(length)))}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        position = lengths.map(start_of).to_numpy() + ranks.to_numpy()
        slot = np.searchsorted(until, position, side="right")
        return pd.DataFrame({"sequence_id": first[slot] + position - (until[slot] - times[slot]),
                             "offset": offset[slot]})

    ranked = with_slots(laid, "length", ["length"], "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
