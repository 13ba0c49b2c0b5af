"""Byte-level BPE, the Merkle manifest and lexical search on small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import byte_pairs, lexical_search, merkle
from reelhouse.llm.common import set_aside, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_columns_that_clash_are_set_aside(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ids int, IDS_1 int, x int")
    assert set_aside(df, "ids").columns == ["ids_2", "IDS_1", "x"]
    assert set_aside(df, "X", "y").columns == ["ids", "IDS_1", "x_1"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(tokenizer_file(VOCABULARY), "rb") as file:
        return file.read()


def test_both_merges_agree(vocabulary):
    merges, rng = byte_pairs.BytePairs(vocabulary).merges, random.Random(3)
    words = ["".join(rng.choice("abdehinrst") for _ in range(size)) for size in [*range(1, 12), 90, 400] for _ in range(20)]
    assert merges.short(words) == [merges.long(w) for w in words]


def test_ids_equal_the_library_and_round_trip(spark, vocabulary):
    rng = random.Random(5)
    parts = [*" \n\tabé漢.!'1²\x1c\x85\xa0　", "🙂", "  ", "<|endoftext|>", "the", " and", "'re", "́", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    texts += [None, "", " ", "ab" * 3000, "word " * 5000, texts[0]]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids long, text_1 string")
    encoded = byte_pairs.encode_texts(docs, tokenizer_file(VOCABULARY))
    assert encoded.columns == ["doc_id", "ids_1", "text_1", "ids"]
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    for row in encoded.collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in want) and row.ids_1 == row.doc_id
    back = {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, tokenizer_file(VOCABULARY)).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert byte_pairs.encode_texts(docs.limit(0), tokenizer_file(VOCABULARY)).count() == 0


def test_tables_that_start_anew_change_nothing(vocabulary):
    small, large = byte_pairs.BytePairs(vocabulary, most=3, longest=6), byte_pairs.BytePairs(vocabulary)
    text = "one two, three: four! one two three; " * 3
    for part in [text, text[:20], text]:
        assert small.encode([part, ""]) == large.encode([part, ""])
        assert not any(len(chunk) > 6 for chunk in small)
    ids = small.merges.pieces["Ã"].to_bytes(4, "little")  # one byte of a longer character
    assert small.decode([ids]) == ["�"]


def _hash(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """(root, each leaf's siblings), by following every run."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf] += [nodes[i] for i in run if i != node]
        nodes, below = [_hash(*[nodes[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], siblings


def test_manifest_equals_trees_built_by_hand(spark):
    # One large group, some of every size around a full run, a NULL and an empty one; ids and rows repeat.
    sizes = {"big": 700, None: 17, "": 16, "é": 33, "z": 1, "a": 2} | {f"g{i}": 1 for i in range(20)}
    rows = [(None if i == 3 else i - i % 7 % 2, group, f"text {i % 40}" if i % 9 else None)
            for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"root": F.lit("mine"), "pos": F.lit(1)})
    leaves = docs.repartition(5).withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proven = merkle.with_proofs(leaves, "leaf", "source", "doc_id")
    assert proven.columns == ["doc_id", "source", "text", "root_1", "pos", "leaf", "subroot", "root", "proof"]
    got = proven.select("leaf", "subroot", "root", merkle.siblings(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof")),
                        merkle.folded_root(F.lit("0"), F.col("proof"))).collect()

    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, _hash(*map(_field, (doc_id, source, text)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = _tree([trees[g][0] for g in order])
    want = [(leaf, trees[g][0], root, "".join(trees[g][1][i] + above[at]), root)
            for at, g in enumerate(order) for i, (*_, leaf) in enumerate(sorted(groups[g]))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert all(r[5] != root for r in got)
    assert merkle.with_proofs(leaves.limit(0), "leaf", "source", "doc_id").count() == 0


def test_one_row_is_its_own_root(spark):
    row = merkle.with_proofs(spark.createDataFrame([(1, None, "d")], "i int, g string, leaf string"), "leaf", "g", "i").first()
    assert (row.subroot, row.root, row.proof) == ("d", "d", [])


def _ranked(docs, queries, k):
    """Every query against every document."""
    split = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    counted = [(d, Counter(split.findall((t or "").translate(LOWER)))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    length, held = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, words in counted:
            norm = 25 + 75 * sum(words.values()) * len(counted) // length
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10 ** 9 * words[t] // (
                1000 * words[t] + 8 * norm)) for t in split.findall((text or "").translate(LOWER)) if t in words)
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] if score else []
        found += [(item, rank, doc_id, -score) for rank, (score, *_, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("postings", [50, 4_000_000])
def test_search_equals_scoring_every_document(spark, postings):
    rng = random.Random(7)
    words = [*"abcdefgh", "Éa", "x1", "漢字", "Zz"]
    texts = [rng.choice(" .\n").join(rng.choices(words, range(1, 13), k=rng.choice((1, 2, 3, 5, 8, 40)))) for _ in range(300)]
    texts += ["a b c"] * 60 + [None, "", "...", "a " * 4000]
    docs = [(None if i == 5 else i, t) for i, t in enumerate(texts)]
    queries = [(1, "a b"), (2, "h h H 漢字 éa Éa"), (3, "unknown"), (4, None), (None, "zz x1"), (1, "c"), (6, " ".join(words))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n": F.lit(1), "score": F.lit(2)}).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = lexical_search.search(frame, asked, k=7, block_terms=9, postings=postings)
    assert sorted(map(tuple, got.collect()), key=repr) == _ranked(docs, queries, 7)
    assert lexical_search.search(frame.limit(0), asked).count() == 0
    assert lexical_search.search(frame, asked.limit(0)).count() == 0
