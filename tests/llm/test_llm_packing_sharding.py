"""Packing, sharding and URL filtering on small made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm import packing, sharding, urls
from reelhouse.llm.common import tokenizer_file
from reelhouse.llm.tokens import ChunkIds

VOCABULARY = "byte_bpe_50k.json"
DOCS = "doc_id long, text string, start string, length string, _part string"


def test_chunk_ids_equal_the_tokenizers_library():
    path = tokenizer_file(VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        table = ChunkIds(file.read(), most=50)
    rng = random.Random(3)
    parts = [*" \n\t\r\x1c\x85 　ab.'sé²1Ⅳ!?_漢", "🙂", "<|endoftext|>", "'re", "  ", "\n ", "word"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert np.frombuffer(table.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_the_histogram_up_and_wastes_little(seed):
    rng = random.Random(seed)
    lengths = Counter(min(100, max(1, int(rng.expovariate(1 / 30)))) for _ in range(3000))
    plan = packing.packing_plan(dict(lengths), 100)
    used = Counter()
    for held, times in plan.items():
        assert sum(held) <= 100
        for length in held:
            used[length] += times
    assert used == lengths
    least = -(-sum(n * k for n, k in lengths.items()) // 100)
    assert sum(plan.values()) <= least * 1.01 + 1


def test_plan_of_nothing_of_full_and_of_impossible_lengths():
    assert packing.packing_plan({}, 10) == {}
    assert packing.packing_plan({10: 3}, 10) == {(10,): 3}
    with pytest.raises(ValueError):
        packing.packing_plan({11: 1}, 10)


def test_equal_lengths_packed_at_once_need_no_more_sequences():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.choice([10, 37, 100])
        left = Counter({rng.randint(1, capacity): rng.randint(1, 30) for _ in range(rng.randint(0, 12))})
        rooms = []  # piece by piece: the free tokens of every sequence
        for length in sorted(left.elements(), reverse=True):
            fullest = min((room for room in rooms if room >= length), default=None)
            if fullest is not None:
                rooms.remove(fullest)
            rooms.append((capacity if fullest is None else fullest) - length)
        plan = packing.best_fit(left, capacity)
        assert sorted(capacity - sum(held) for held in plan.elements()) == sorted(rooms)
        assert Counter(length for held in plan.elements() for length in held) == left
    # A billion pieces of one length take one step.
    assert packing.best_fit(Counter({1500: 10**9}), 2048) == {(1500,): 10**9}


def test_packed_pieces_hold_the_documents(spark):
    texts = [None, "", "one", "one", "word " * 40, "an other text " * 3, "x" * 500]
    rows = [(i if i else None, t, "a", "b", "c") for i, t in enumerate(texts)] + [(3, "one", "a", "b", "c")]
    capacity = 16
    packed = packing.pack(packing.token_pieces(spark.createDataFrame(rows, DOCS), tokenizer_file(VOCABULARY), capacity), capacity)
    got = packed.collect()
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    want = Counter((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (0,)) for r in rows if r[0] != 3)
    pieces = defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and r.length <= capacity and (r.piece == 0 or r.length == capacity)
        if r.doc_id != 3:
            pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
    found = Counter()
    for doc_id, each in pieces.items():
        each.sort()
        ids = [i for *_, part in each for i in part]
        assert [p[1] for p in each] == [sum(len(q[2]) for q in each[:k]) for k in range(len(each))]
        found[doc_id, tuple(ids)] += 1
    assert found == want
    assert sum(r.doc_id == 3 for r in got) == 2
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= capacity
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], DOCS), tokenizer_file(VOCABULARY))).count() == 0


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = [(i, "t") for i in range(4000)] + [(7, "t"), (None, None), (None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, slot string")
    got = sharding.shard_documents(docs, [1.0, 2.0, 1.0, 0.0]).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    size = Counter(r.shard for r in got)
    assert set(size) == {0, 1, 2} and 1.8 < size[1] / size[0] < 2.2
    for shard, n in size.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert sharding.shard_documents(docs.limit(0), [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_documents(docs, [0.0])


def test_url_rules_and_learned_templates(spark):
    rules = [("bad.net/", "block"), ("bad.net/ok/", "allow"), ("half.org/x/", "block")]
    cases = {
        "HTTP://www.BAD.net/Path?q=/ok/": ("www.bad.net", "/Path", "bad.net/", "block"),
        "http://bad.net/ok/1#a": ("bad.net", "/ok/1", "bad.net/ok/", "allow"),
        "http://notbad.net/ok/1": ("notbad.net", "/ok/1", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://é.net": ("é.net", "", None, "allow"),
    }
    # On this host most URLs are blocked by a rule, so the template without labels goes too.
    more = [f"http://half.org/x/{i}" for i in range(30)] + [f"http://half.org/y/{i}" for i in range(100, 105)]
    pages = spark.createDataFrame([(u, "h") for u in [*cases, *more]], "url string, host string")
    got = {r.url: r for r in urls.filter_urls(pages, rules).collect()}
    for url, want in cases.items():
        assert (got[url].host, got[url].path, got[url].rule, got[url].verdict) == want
    assert got["http://half.org/y/101"].template == "/y/*"
    assert (got["http://half.org/y/101"].rule, got["http://half.org/y/101"].verdict) == (None, "block")
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_tokenizer_folder_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/some/folder")
    assert tokenizer_file("a") == os.path.join("/some/folder", "a")
