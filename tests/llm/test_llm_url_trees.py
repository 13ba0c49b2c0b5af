"""Path templates and their purity against a plain Python version, on made-up URLs."""

import random
from collections import Counter, defaultdict

import pytest

from reelhouse.llm import urls

RULES = [("a.net/", "block"), ("b.org/shop/", "block"), ("b.org/news/", "allow"), ("c.com/news/", "allow")]
DEPTH, LEAST_SHARE, STRENGTH = 4, 0.05, 5.0


def made_up_urls():
    rng = random.Random(5)
    hosts = ["a.net", "www.a.net", "b.org", "c.com", "d.com"]
    heads = ["shop", "news", "shop/item", "user/{}/profile", "user/{}/photos", "2020/05", "", "a//b", "x/y/z/v/w/{}", "*"]
    found = []
    for _ in range(900):
        host = rng.choices(hosts, [10, 2, 4, 3, 2])[0]
        tail = rng.choice(["/{}", "/{}/", ".html", ""])
        found.append(f"http://{host}/" + (rng.choice(heads) + tail).replace("{}", str(rng.randrange(10**6))))
    return found


def plain_templates(parts):
    """Template of every (host, path), by walking each host's tree one level at a time."""
    at = {i: "" for i in range(len(parts))}
    for level in range(1, DEPTH + 1):
        branches = defaultdict(Counter)
        split = {i: parts[i][1].split("/") for i in at}
        for i, segments in split.items():
            if len(segments) > level:
                branches[parts[i][0], at[i]][segments[level]] += 1
        step = {}
        for i, segments in split.items():
            if len(segments) > level:
                branch = branches[parts[i][0], at[i]]
                n = branch[segments[level]]
                stays = segments[level] == "" or (n > 1 and n >= LEAST_SHARE * sum(branch.values()))
                step[i] = f"{at[i]}/{segments[level] if stays else '*'}"
        at.update(step)
    return [t + ("/**" if len(parts[i][1].split("/")) > DEPTH + 1 else "") for i, t in at.items()]


def plain_purity(rows):
    """Purity per (host, template) of rows (host, template, blocked)."""
    own, alike, hosts = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for host, template, blocked in rows:
        for group in (own[host, template], alike[template], hosts[host]):
            group.update(urls=1, labelled=blocked is not None, bad=bool(blocked))
    purity = {}
    for (host, template), n in own.items():
        pool, usual = alike[template], hosts[host]["bad"] / hosts[host]["urls"]
        merged = (pool["bad"] + STRENGTH * usual) / (pool["labelled"] + STRENGTH)
        purity[host, template] = merged
        if n["labelled"]:
            pooled = pool["bad"] / pool["labelled"]
            if (n["bad"] / n["labelled"] - pooled) ** 2 * n["labelled"] > 3.84 * pooled * (1 - pooled):
                purity[host, template] = (n["bad"] + STRENGTH * merged) / (n["labelled"] + STRENGTH)
    return purity


def test_templates_and_purity_equal_a_plain_walk(spark):
    found = made_up_urls()
    got = urls.filter_urls(spark.createDataFrame([(u,) for u in found], "url string"), RULES).collect()
    assert sorted(r.url for r in got) == sorted(found)
    templates = plain_templates([(r.host, r.path) for r in got])
    assert [r.template for r in got] == templates
    assert {"/user/*/profile/*", "/x/y/z/v/**"} <= set(templates)
    verdicts = dict(RULES)
    purity = plain_purity([(r.host, r.template, None if r.rule is None else verdicts[r.rule] == "block") for r in got])
    for r in got:
        assert r.purity == pytest.approx(purity[r.host, r.template])
        assert r.verdict == (verdicts[r.rule] if r.rule else "block" if r.purity > 0.7 else "allow")


def test_a_host_without_labels_learns_from_hosts_laid_out_alike(spark):
    # Made-up hosts: the rule covers one of them, the other has the same two branches.
    rows = [f"http://{host}/{branch}/{i}" for host in ("one.net", "two.com") for branch in ("casino", "news") for i in range(40)]
    rules = [("one.net/casino/", "block"), ("one.net/news/", "allow")]
    got = urls.filter_urls(spark.createDataFrame([(u,) for u in rows], "url string"), rules).collect()
    assert {(r.template, r.verdict) for r in got if r.host == "two.com"} == {("/casino/*", "block"), ("/news/*", "allow")}


def test_columns_with_clashing_names_stay(spark):
    rows = spark.createDataFrame([("http://x.org/a", "mine", True, 7, 8)], "url string, host string, blocked boolean, _deal int, page int")
    got = urls.filter_urls(rows, RULES)
    assert got.columns[:5] == ["url", "host_1", "blocked", "_deal", "page"]
    assert tuple(got.first())[:7] == ("http://x.org/a", "mine", True, 7, 8, "x.org", "/a")
