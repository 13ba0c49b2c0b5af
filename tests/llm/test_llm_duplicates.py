"""Duplicate operators against brute-force versions, on made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reelhouse.llm import exact_dedup, jaccard, line_dedup
from reelhouse.llm.components import connected_components

SCHEMA = "doc_id long, text string, bucket int, row string, kept string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "r", "k") for r in rows], SCHEMA)


def test_exact_groups(spark):
    rows = [(5, "a b"), (3, "ab"), (4, " a\tb "), (9, "a b"), (9, "a b"), (None, None), (1, ""), (2, " \n"), (None, "xy"),
            (8, "ab."), (7, "a b")]
    got = exact_dedup.exact_groups(table(spark, rows), capacity=2).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    want = Counter()
    for same in groups.values():
        best = min(same, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        taken = False
        for row in same:
            want[(row[0], row[1], best[0], len(same), row == best and not taken)] += 1
            taken |= row == best
    assert Counter((r.doc_id, r.text, r.keep_id, r.group_size, r.kept) for r in got) == want
    assert exact_dedup.exact_groups(table(spark, [])).count() == 0


def test_a_text_that_most_rows_share_has_many_owners(spark):
    rows = [(i, "the  same" if i % 3 else f"text {i % 40}") for i in range(900)] + [(i, "the same") for i in range(5)]
    got = exact_dedup.exact_groups(table(spark, rows), capacity=5)
    sizes = Counter(re.sub(" ", "", t) for _, t in rows)
    found = got.collect()
    assert len(found) == len(rows) and all(r.group_size == sizes[r.text.replace(" ", "")] for r in found)
    assert sorted(r.doc_id for r in found if r.kept) == sorted({r.keep_id for r in found}) and sum(r.kept for r in found) == len(sizes)
    index = exact_dedup.build_index(table(spark, rows), capacity=5)
    assert index.select("bucket").distinct().count() > 4 and index.count() == len(sizes)
    assert index.filter("busy and group_size = 605").count() == 1


def test_overfull_buckets_split():
    counts = {0: 5, 1: 5, 40_000: 1}
    buckets = exact_dedup.split_buckets(counts, 5)
    deepest = exact_dedup.DEEPEST
    ranges = [(p << (deepest - d), (p + 1) << (deepest - d)) for d, p in buckets]
    assert ranges[0][0] == 0 and ranges[-1][1] == 1 << deepest
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert all(sum(n for k, n in counts.items() if a <= k < b) <= 5 for a, b in ranges)


def test_repeated_passages_go_but_their_first_stays(spark):
    passage = "one line\nanother line\nthe third line\nand a fourth"
    rows = [(2, f"start\n{passage}\nend"), (1, f"{passage}"), (3, f"other\n {passage}"), (4, f"{passage}\nbetween\n{passage}"),
            (5, "short\ntext"), (6, "short\ntext"), (7, None), (8, ""), (9, "\n\n\n\n"), (10, "\n\n\n\n"), (None, passage)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (passage, 0), 2: ("start\nend", 4), 3: ("other", 4), 4: ("between", 8), 5: ("short\ntext", 0),
                   6: ("short\ntext", 0), 7: (None, 0), 8: ("", 0), 9: ("\n\n\n\n", 0), 10: ("\n\n\n\n", 0), None: ("", 4)}
    assert line_dedup.remove_repeated_lines(table(spark, [])).count() == 0


def test_long_passages_of_one_or_two_lines_go(spark):
    def line(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    long, pair, short = line("a", 51), f"{line('b', 26)}\n{line('c', 25)}", line("d", 50)
    rows = [(1, f"one\n{long}\ntwo\n{pair}\nthree\n{short}"), (2, f"four\n{long}\nfive"), (3, f" {long}"), (4, f"six\n{pair}\nseven"),
            (5, f"eight\n{short}\nnine"), (6, pair)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("four\nfive", 1), 3: ("", 1), 4: ("six\nseven", 2), 5: (rows[4][1], 0), 6: ("", 2)}


def test_one_of_different_texts_without_an_own_doc_id_keeps_the_passage(spark):
    rows = [(doc_id, f"{name}1\n{name}2\n{name}3\n{end}") for doc_id, name in ((None, "a"), (7, "b"), (2 ** 63 - 1, "c"), (-2 ** 63, "d"))
            for end in "xyz"]
    got = line_dedup.remove_repeated_lines(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.removed_lines) for r in got) == {(i, n): 1 + (n > 0) for i in {r[0] for r in rows} for n in (0, 3)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 3000)  # so that groups need several blocks
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 10)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(4):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [" ".join(rng.choice(words) for _ in range(50)) for _ in range(30)] + ["a b", "A  b", "", None, " "]
    rows = list(enumerate(rows)) + [(None, "a b"), (3, rows[3])]
    sets = [grams(t) for _, t in rows]
    links, root = Counter(), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                links[i] += 1
                links[j] += 1
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    members = defaultdict(list)
    for i, r in enumerate(root):
        members[r].append(rows[i][0])
    want = Counter((rows[i][0], min((m for m in members[r] if m is not None), default=None), len(members[r]), links[i])
                   for i, r in enumerate(root))
    docs = table(spark, rows)
    assert Counter(tuple(r)[:4] for r in jaccard.similar_documents(docs).collect()) == want
    assert jaccard.one_of_each_class(docs).count() == len(members)
    assert jaccard.similar_documents(table(spark, [])).count() == 0


def test_every_link_between_two_blocks_connects():
    def grams_of(*ranges):
        return np.concatenate([np.arange(a, b, dtype=np.uint64) for a, b in ranges])

    # 1 and 2 are in one block, 3 and 4 in the other; the links 1-4, 2-3 and 2-4 make them one chain.
    sets = {1: grams_of((0, 100)), 4: grams_of((10, 110)), 2: grams_of((20, 120)), 3: grams_of((30, 130))}
    group = [(i, 1, int(i > 2), sets[i]) for i in sorted(sets)]
    found = jaccard._verify(group, 0, 1, 0.8)
    assert {i: links for i, links, _ in found} == {1: 1, 2: 2, 3: 1, 4: 2}
    assert {other for _, _, other in found} == {1}


def test_banding_reaches_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9)):
        bands, rows = jaccard.banding(similarity, recall)
        assert 1 - (1 - similarity ** rows) ** bands >= recall and bands * rows <= 128


def test_intersections_of_common_and_rare_grams():
    rng = np.random.default_rng(1)
    sets = [np.unique(np.concatenate([np.arange(30), rng.integers(100, 4000, 40)])) for _ in range(60)]
    want = [[len(np.intersect1d(a, b)) for b in sets[:20]] for a in sets]
    assert (jaccard.intersections(sets, sets[:20]) == want).all()
