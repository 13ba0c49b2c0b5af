"""URL filtering by a tree of path templates per host.

Curated rules (host and path prefix, allow or block) decide the URLs they fit, and serve as labels for the others. Each host's
paths form a tree, level by level: a segment that holds a fair share of its branch stays, all others become one wildcard, and the
next level is split under the branches so made. Branches of the same shape on different hosts are merged where their
labels agree statistically, so a host without labels learns from hosts that are laid out alike. A template whose labels are mostly
blocked is rejected as a whole. Everything is DataFrame work on counts; no page content is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from reelhouse.llm.common import set_aside, staged

WILDCARD = "*"
# Stands for everything below the deepest level of a tree.
REST = "**"
# A key with over 1 / LANES of all rows is busy: its rows are dealt over lanes, each as large as such a share.
LANES = 64


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL.

    A rule is (``host/path``, ``allow`` or ``block``). It fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def busy_values(rows: DataFrame, key: str) -> DataFrame:
    """(key, lanes) of the fewer than ``LANES`` values of ``key`` that are busy in ``rows``; counted once and stored."""
    counts = staged(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    lanes = F.ceil(F.col("n") * LANES / counts.agg(F.sum("n").alias("n")).scalar())
    return staged(counts.select(key, lanes.alias("_lanes")).filter(F.col("_lanes") > 1))


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], busy: DataFrame) -> DataFrame:
    """Left join ``table``, with few small rows per value of ``keys[0]``, to ``rows`` without gathering a busy value in one task.

    Only ``busy``, which ``busy_values`` bounds, is broadcast, and only rows of ``table`` with busy values are copied, once for
    each of their lanes. ``rows`` has ``_deal``, a number that deals them evenly.
    """
    lanes = F.coalesce("_lanes", F.lit(1).cast("long"))
    dealt = rows.join(F.broadcast(busy), keys[0], "left").withColumn("_lane", F.pmod("_deal", lanes)).drop("_lanes")
    copies = table.join(F.broadcast(busy), keys[0], "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0).cast("long"), lanes - 1))).drop("_lanes")
    return dealt.join(copies, [*keys, "_lane"], "left").drop("_lane")


def template_of(segments: Column, nodes: Column, depth: int) -> Column:
    """The path through its host's tree: segments found among the ``nodes`` stay, others become wildcards.

    ``segments`` is the path split at slashes; a node is the template down to a segment that stays. Empty segments always stay.
    """
    def step(above: Column, segment: Column) -> Column:
        node = F.concat(above, F.lit("/"), segment)
        return F.when((segment == "") | F.array_contains(nodes, node), node).otherwise(F.concat(above, F.lit("/" + WILDCARD)))

    walked = F.aggregate(F.slice(segments, 2, depth), F.lit(""), step)
    return F.when(F.size(segments) > depth + 1, F.concat(walked, F.lit("/" + REST))).otherwise(walked)


def path_trees(urls: DataFrame, depth: int = 4, least_share: float = 0.05) -> DataFrame:
    """(host, nodes): the segments that stay in each host's tree, each written as the template that leads to it.

    ``urls`` has host and path. A segment stays when more than one URL and at least ``least_share`` of those in its branch have it,
    so a branch splits into at most ``1 / least_share`` segments and a wildcard. Levels below ``depth`` aren't split.
    """
    heads = staged(urls.groupBy("host", F.slice(F.split("path", "/"), 1, depth + 1).alias("segments"))
                   .agg(F.count(F.lit(1)).alias("urls")).withColumn("_deal", F.xxhash64("segments")))
    busy = busy_values(heads, "host")
    none = F.array().cast("array<string>")
    trees = heads.select("host", none.alias("nodes")).limit(0)
    for level in range(1, depth + 1):
        deeper = join_spread(heads.filter(F.size("segments") > level), trees, ["host"], busy)
        above = template_of(F.slice("segments", 1, level), F.coalesce("nodes", none), depth)
        counts = deeper.groupBy("host", above.alias("branch"), F.get("segments", F.lit(level)).alias("segment")).agg(
            F.sum("urls").alias("urls"))
        branches = counts.groupBy("host", "branch").agg(F.sum("urls").alias("all_urls"))
        repeated = counts.filter((F.col("urls") > 1) & (F.col("segment") != "")).withColumn("_deal", F.xxhash64("segment"))
        stay = join_spread(repeated, branches, ["host", "branch"], busy).filter(F.col("urls") >= least_share * F.col("all_urls"))
        found = stay.select("host", F.concat_ws("/", "branch", "segment").alias("node"))
        known = trees.select("host", F.explode("nodes").alias("node"))
        trees = staged(known.unionByName(found).groupBy("host").agg(F.collect_set("node").alias("nodes")))
    return trees


def template_purity(urls: DataFrame, strength: float = 5.0) -> DataFrame:
    """(host, template, purity): the smoothed share of blocked URLs among the labelled ones of a branch.

    ``urls`` has host, template and blocked (true, false or NULL for unlabelled). Branches with the same template on different hosts
    are merged and share their labels, except a branch whose blocked share differs significantly (at 5 %) from theirs: it keeps its
    own. Merged shares are drawn towards the host's share of blocked URLs among all its URLs, a branch's own towards
    the merged one, as if by ``strength`` more labels.
    """
    counted = [F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")]
    branches = staged(urls.groupBy("host", "template").agg(F.count(F.lit(1)).alias("urls"), *counted)
                      .withColumn("_deal", F.xxhash64("host", "template")))
    hosts = branches.groupBy("host").agg((F.sum("bad") / F.sum("urls")).alias("usual"))
    alike = branches.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    joined = join_spread(branches, hosts, ["host"], busy_values(branches, "host"))
    joined = join_spread(joined, alike, ["template"], busy_values(branches, "template"))
    merged = (F.col("all_bad") + strength * F.col("usual")) / (F.col("all_labelled") + strength)
    share, pooled = F.try_divide("bad", "labelled"), F.try_divide("all_bad", "all_labelled")
    differs = F.pow(share - pooled, 2) * F.col("labelled") > 3.84 * pooled * (1 - pooled)
    own = (F.col("bad") + strength * merged) / (F.col("labelled") + strength)
    return joined.select("host", "template", F.when(differs, own).otherwise(merged).alias("purity"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_blocked: float = 0.7, depth: int = 4) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``: adds host, path, rule, template, purity and verdict.

    The verdict (``allow`` or ``block``) is the longest fitting rule's. Other URLs are blocked when their template's
    purity is over ``most_blocked``, so one with mixed labels is allowed; the trees have ``depth`` levels. A URL that is NULL
    or has no ``://`` has an empty host and path, and is judged with all others of that kind. Repeated rows are judged
    alike and all stay; an empty table gives an empty result. Columns of ``pages`` called like an added one get a
    number, such as ``host_1``; all others keep their names.
    """
    pages = set_aside(pages, "host", "path", "rule", "template", "purity", "verdict")
    plain = [F.col(f"`{f.name}`") for f in pages.schema if isinstance(f.dataType, AtomicType)]
    urls = pages.select(F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.xxhash64(*plain).alias("_deal"))
    urls = urls.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    nodes = F.coalesce("nodes", F.array().cast("array<string>"))
    busy = busy_values(urls, "host")
    urls = join_spread(urls, path_trees(urls, depth), ["host"], busy).withColumn(
        "template", template_of(F.split("path", "/"), nodes, depth))
    labelled = urls.select("host", "template", (F.col("ruled.verdict") == "block").alias("blocked"))
    learned = F.when(F.col("purity") > most_blocked, "block").otherwise("allow")
    return join_spread(urls, template_purity(labelled), ["host", "template"], busy).select(
        "page.*", "host", "path", "ruled.rule", "template", "purity", F.coalesce("ruled.verdict", learned).alias("verdict"))
