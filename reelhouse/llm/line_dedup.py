"""Removing passages that repeat across documents, by windows of lines.

Every three consecutive lines form a window, overlapping with the next, and so do one
or two lines with more than 50 words, as a line can be a whole paragraph. A window
that occurred before, in an earlier document or earlier in the same one, marks its
lines; marks merge where windows overlap, and the marked lines are removed.
The first occurrence of a passage always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import SPACE, WORD, row_key, staged

WINDOW = 3
LONG = 50  # with more words, fewer lines are a window too


def _place(doc_id: Column, position: Column, row: Column) -> Column:
    """Order of occurrences: doc_id (NULL last, by row key), position, row key, as one number for hash aggregation.

    Of the last row key 30 bits count, so texts that share a doc_id hardly ever tie.
    """
    last = F.coalesce(doc_id.cast("decimal(20,0)"), (F.lit("9223372036854775808").cast("decimal(19,0)") +
                                                     F.shiftrightunsigned(row, 1).cast("decimal(19,0)")).cast("decimal(20,0)"))
    within = position.cast("long") * F.lit(1 << 30) + row.bitwiseAND(F.lit((1 << 30) - 1))
    return (last * F.lit(1 << 62).cast("decimal(19,0)") + within.cast("decimal(19,0)")).cast("decimal(38,0)")


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, row, position, lines, first, second): each window of ``docs`` with its 128-bit hash.

    Lines compare without the white space around them. Windows without any word are left out.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(
        F.xxhash64(F.regexp_replace(x, f"^{SPACE}+|{SPACE}+$", "")).alias("h"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    hashed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row"), lines.alias("l"))
    rest = [F.slice("l", k + 1, F.size("l")) for k in range(1, WINDOW)]
    triples = F.arrays_zip(F.col("l").alias("a"), rest[0].alias("b"), rest[1].alias("c"))  # NULL after the last line
    each = hashed.select("doc_id", "row", F.posexplode(triples).alias("position", "w"))
    windows = []
    for n in range(1, WINDOW + 1):
        held = [F.col("w")[name] for name in ("a", "b", "c")[:n]]
        hashes, words = [x["h"] for x in held], sum((x["words"] for x in held), F.lit(0))
        windows.append(F.when(words > (0 if n == WINDOW else LONG), F.struct(
            F.lit(n).alias("lines"), F.xxhash64(*hashes).alias("first"), F.xxhash64(*hashes[::-1], F.lit(n)).alias("second"))))
    return each.select("doc_id", "row", "position", F.explode(F.array_compact(F.array(*windows))).alias("window")).select(
        "doc_id", "row", "position", "window.*")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return every row of ``docs`` with the later occurrences of repeated passages cut from ``text``.

    Adds removed_lines (int), replacing a column of that name; all other columns stay.
    Occurrences are ordered by doc_id (NULL last) and line. Rows that repeat both doc_id
    and text count as one document and stay alike. A NULL text stays NULL; a text whose lines all go becomes empty.
    """
    docs = docs.drop("removed_lines")
    windows = staged(line_windows(docs).withColumn("place", _place(F.col("doc_id"), F.col("position"), F.col("row"))).drop("doc_id"))
    repeated = (windows.groupBy("first", "second").agg(F.min("place").alias("start"), F.max("place").alias("end"))
                .filter("end > start").drop("end"))
    later = windows.join(repeated, ["first", "second"]).filter("place > start")
    marked = later.groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("position", "lines")).alias("_windows"))
    covered = marked.select("_row", F.array_distinct(F.flatten(F.transform(
        "_windows", lambda w: F.sequence(w["position"], w["position"] + w["lines"] - 1)))).alias("_covered"))

    split = docs.withColumns({"_row": row_key(F.col("doc_id"), F.col("text")), "_lines": F.split("text", "\n")}).drop("text")
    found = split.join(covered.hint("merge"), "_row", "left")  # moves the texts once, at every size
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_covered"))
    text = F.when(F.col("_covered").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n"))
    return found.withColumn("text", text).select(
        *docs.columns, F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")).alias("removed_lines"))
