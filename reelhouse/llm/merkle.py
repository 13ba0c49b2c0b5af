"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group. Up to ``FANOUT`` consecutive nodes are hashed
into their parent until one is left; the groups' roots are then the leaves of a last tree, whose
root stands for the dataset. Each level is one aggregation: conditional aggregates
spread a parent's children into ``FANOUT`` columns, and these, joined in order, are
hashed. The same columns without a node's own slot are its siblings, from
which anyone who holds the row can recompute the root. A level has a sixteenth of the rows of the
one below, and nodes are dealt out by (group, position), so no group gathers in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import set_aside, staged

FANOUT = 16
_SLOTS = [f"h{i}" for i in range(FANOUT)]
_LINE = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of values: each as its UTF-8 byte count, ``:`` and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; another digest leads elsewhere."""
    return F.aggregate(proof, leaf, lambda held, step: F.sha2(F.concat(step["before"], held, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof, joined level by level and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Stage ``nodes`` with ``pos`` (0, 1, ... in ``tree``, following ``order``) and ``size``, the nodes of the tree.

    Rows are sorted over all tasks; a tree that spans several is numbered from one summary row per (tree, task).
    """
    sorted_ = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = staged(sorted_.withColumns({"part": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}))
    slices = laid.groupBy("tree", "part").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = slices.select("tree", "part", F.sum("n").over(tree).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return laid.join(shifts, ["tree", "part"]).withColumn("pos", F.col("pos") + F.col("shift")).drop("part", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: (tree, pos, size, h0 ... h15, hash) for every run of children in ``nodes``."""
    slot = F.col("pos") % FANOUT
    spread = [F.max(F.when(slot == i, F.col("hash"))).alias(h) for i, h in enumerate(_SLOTS)]
    runs = nodes.filter("size > 1").groupBy("tree", F.shiftright("pos", 4).alias("pos")).agg(
        F.ceil(F.max("size") / FANOUT).cast("long").alias("size"), *spread)
    return staged(runs.withColumn("hash", F.sha2(F.concat_ws("", *_SLOTS), 256)))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes``, lowest first. Their number follows the logarithm of the largest tree."""
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(_parents(levels[-1] if levels else nodes))
        size = -(-size // FANOUT)
    return levels


def _roots(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, hash) of each tree's only node without a parent."""
    found = nodes.filter("size = 1").select("tree", "hash")
    for level in levels:
        found = found.unionAll(level.filter("size = 1").select("tree", "hash"))
    return found


def _with_lines(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` with ``line``, the siblings from each node up to the last root, and what else ``above`` has.

    ``above`` holds, per tree, the ``line`` from the tree's root upwards.
    """
    carried = [c for c in above.columns if c != "tree"]
    slot = F.col("pos") % FANOUT
    before = F.concat_ws("", *[F.when(slot > i, F.col(f"family.{h}")) for i, h in enumerate(_SLOTS)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(f"family.{h}")) for i, h in enumerate(_SLOTS)])
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    parents = None
    for level in [*reversed(levels), nodes]:
        found = level.filter("size = 1").join(above, "tree")
        if parents is not None:
            families = parents.select("tree", F.col("pos").alias("up"), F.struct(*_SLOTS).alias("family"), *carried)
            children = level.filter("size > 1").withColumn("up", F.shiftright("pos", 4)).join(families, ["tree", "up"])
            found = found.unionByName(children.withColumn("line", F.concat(step, "line")).drop("up", "family"))
        parents = found
    return parents


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest in column ``leaf``.

    Leaves of one ``group`` ascend by ``order``, then by digest; groups ascend by their text as UTF-8
    bytes, NULL first, as NULLs of ``order`` are. ``proof`` lists, from the leaf to the root, what
    stands before and after a node among its parent's children. Repeated rows are leaves of their own, and
    the digests of an empty table are an empty table. Columns of ``rows`` called like an added one are kept as ``root_1`` and so on.
    """
    rows = set_aside(rows, "subroot", "root", "proof")
    # NULL comes before every text, and an empty text isn't NULL.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("hash"),
                                 F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), ["rank", "hash"])
    levels = _levels(leaves)
    subroots = _placed(_roots(leaves, levels).select(F.lit("").alias("tree"), F.col("tree").alias("member"), "hash"), ["member"])
    top = _levels(subroots)
    root = _roots(subroots, top).select("tree", F.col("hash").alias("root"), F.array().cast(_LINE).alias("line"))
    above = staged(_with_lines(subroots, top, root).select(
        F.col("member").alias("tree"), F.col("hash").alias("subroot"), "root", "line"))
    return _with_lines(leaves, levels, above).select("row.*", "subroot", "root", F.col("line").alias("proof"))
