"""Placing records in shards by rendezvous hashing.

Every shard bids for a record with a hash of (record key, shard number), scaled by
the shard's weight, and the best bid wins. A record's shard depends only on its key
and the weights, so adding a shard moves records into the new shard and nowhere
else: each of the old shards' bids stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import laid_out, with_slots


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``; a shard's share of keys follows its weight.

    A shard of weight 0 wins nothing. A NULL key is a key like any other. Bids that tie go to
    the lowest shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    text = F.coalesce(key.cast("string"), F.lit("\u0000"))
    bids = []
    for shard, weight in enumerate(weights):
        if weight:
            # An even number between 0 and 1 from 52 bits of the hash; -ln of it is an exponential waiting time.
            even = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
            bids.append(F.struct((-F.log(even) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*bids))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard of average weight) and ``slot``.

    ``slot`` numbers the records of each shard without gaps. Repeated rows
    share a shard and have slots of their own. Columns of ``docs`` with these
    names are replaced.
    """
    docs = docs.drop("shard", "grown_shard", "slot")
    average = sum(weights) / len(weights)
    placed = (docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
              .withColumn("grown_shard", rendezvous_shard(F.col("doc_id"), [*weights, average])))
    return with_slots(laid_out(placed), "shard", ["doc_id"], "slot")
