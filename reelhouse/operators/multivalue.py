"""Bridges from multi-valued cells to their members.

Substring mode pairs each cell with every member whose folded text occurs in the
cell's folded text. A member without a comma can only occur inside one listed value, so
the distinct listed values are searched, each once, and not the cells that repeat them.
The search is an equi-join, never a nested loop: a member of at most ``SHORT`` characters is
matched on itself, a longer one on its rarest piece among the values, and each match is
then confirmed. The pieces are as long as the member allows (4, 8, ... 128 characters): there
are only so many short ones, and with those the candidates would outgrow the real matches.

Token mode splits a cell at commas, trims outer spaces, drops empty pieces and
keeps the first spelling of pieces equal ignoring case and accents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import fold

SHORT = 3
PIECES = (4, 8, 16, 32, 64, 128)


def _substrings(col: F.Column, length: int) -> F.Column:
    """Distinct substrings of ``length`` characters (``['']`` for length 0)."""
    if length == 0:
        return F.array(F.lit(""))
    n = F.char_length(col)
    starts = F.sequence(F.lit(1), n - F.lit(length - 1))
    grams = F.transform(starts, lambda i: F.substring(col, i, length))
    return F.when(n >= length, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def _containing(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(``_t``, ``_mid``) for every text ``_t`` that contains the member's text ``_mf``.

    Spark takes an exploded table to be as small as its source. The ``merge`` hints keep it from
    broadcasting the pieces, which would all have to fit into the memory of the Spark driver.
    """
    m = members.withColumn("_ml", F.char_length("_mf"))

    # Every distinct substring of each text of the lengths that members are matched on; joined by hash, as matches are confirmed.
    all_grams = F.concat(*[_substrings(F.col("_t"), n) for n in (*range(SHORT + 1), *PIECES)])
    text_grams = texts.select("_t", F.explode(all_grams).alias("_g")).select(
        "_t", F.xxhash64("_g").alias("_g"), (F.char_length("_g") > SHORT).alias("_long"))

    short = m.filter(F.col("_ml") <= SHORT).select("_mid", "_mf", F.xxhash64("_mf").alias("_g"))

    freq = text_grams.filter("_long").groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    pieces = _substrings(F.col("_mf"), PIECES[0])
    for length in PIECES[1:]:
        pieces = F.when(F.col("_ml") >= length, _substrings(F.col("_mf"), length)).otherwise(pieces)
    member_grams = m.filter(F.col("_ml") > SHORT).select("_mid", "_mf", F.posexplode(pieces).alias("_pos", "_g")).select(
        "_mid", "_mf", "_pos", F.xxhash64("_g").alias("_g"))
    # A piece that no text has can't lead to a match, nor can its member.
    ranked = member_grams.join(freq.hint("merge"), "_g", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    rarest = ranked.groupBy("_mid", "_mf").agg(F.min_by("_g", F.struct("_n", "_pos")).alias("_g"))

    keys = short.unionByName(rarest)
    candidates = text_grams.select("_t", "_g").join(keys.hint("merge"), "_g")
    return candidates.filter(F.col("_t").contains(F.col("_mf"))).select("_t", "_mid")


def substring_bridge(cells: DataFrame, cell_id: str, cell_name: str,
                     members: DataFrame, member_id: str, member_name: str, with_commas: bool = False) -> DataFrame:
    """(cell_id, member_id) for every cell containing the member as a substring.

    Text compares ignoring case and accents; ``%`` and ``_`` are ordinary
    characters. Members hold no comma, unless ``with_commas`` has the cells searched whole.
    """
    text = fold(F.col(cell_name))
    values = F.array(text) if with_commas else F.array_distinct(F.split(text, ","))
    listed = cells.select(F.col(cell_id).alias("_cid"), F.explode(values).alias("_t"))
    found = _containing(listed.select("_t").distinct(),
                        members.select(F.col(member_id).alias("_mid"), fold(F.col(member_name)).alias("_mf")))
    pairs = listed.join(found.hint("merge"), "_t").select("_cid", "_mid").distinct()
    return pairs.select(F.col("_cid").alias(cell_id), F.col("_mid").alias(member_id))


def token_bridge(cells: DataFrame, cell_id: str, cell_name: str) -> DataFrame:
    """(cell_id, token, token_key, token_pos): the listed values of each cell.

    ``token_key`` is the folded token; pieces equal under it count once, spelled
    as their first occurrence in the cell.
    """
    pieces = cells.select(
        F.col(cell_id).alias(cell_id),
        F.posexplode(F.split(F.col(cell_name), ",")).alias("_pos", "_piece"),
    ).select(cell_id, "_pos", F.trim("_piece").alias("token"))
    pieces = pieces.filter(F.col("token") != "").withColumn("token_key", fold(F.col("token")))
    first = pieces.groupBy(cell_id, "token_key").agg(
        F.min_by("token", "_pos").alias("token"), F.min("_pos").alias("token_pos"))
    return first.select(cell_id, "token", "token_key", "token_pos")
