"""SentencePiece, quality rules, toxicity and languages on small made-up texts."""

import random
from math import comb

import sentencepiece
from pyspark.sql import functions as F

from reelhouse.llm import language, pieces, quality, toxicity
from reelhouse.llm.common import tokenizer_file
from reelhouse.llm.samples import labelled_sample

MODEL = "piece_bpe_32k.model"


def test_pieces_equal_the_library_and_round_trip(spark):
    rng = random.Random(2)
    parts = [*" ▁\n\tabé漢.", "🙂", "  ", "▁▁", "</s>", "the ", "word", "́", "ﬁ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(400)] + [None, "", "x" * 5000, " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    got = {r.doc_id: r for r in pieces.encode_documents(docs, tokenizer_file(MODEL), batch_chars=300).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].ids_text, got[i].decoded) == (want, " ".join(map(str, want)), library.decode(want))
    assert pieces.encode_documents(docs.limit(0), tokenizer_file(MODEL)).count() == 0


def test_word_table_starts_anew_when_full():
    with open(tokenizer_file(MODEL), "rb") as file:
        table = pieces.WordTable(file.read(), most=3)
    for batch in ([" a", " b"], [" b", " c", " d"], [" e"]):
        table.add(iter(batch))
        assert all(table[w] == " ".join(map(str, table.processor.encode(w[1:]))) for w in batch)
        assert len(table) <= 3


def test_text_counts():
    assert quality.text_counts("") == (0, 0, 0, 0, 0, 0)
    assert quality.text_counts("a b c d e a b c d e") == (10, 10, 0, 0, 10, 0)
    assert quality.text_counts("AB!! x|y\nx\n\nx\n\n x") == (5, 10, 1, 1, 0, 1)
    assert quality.text_counts("p q r s t p q r s t p") == (11, 11, 0, 0, 11, 0)


def test_upper_bound_is_exact():
    for failures, trials in ((0, 20), (3, 50), (9, 10)):
        p = quality.upper_bound(failures, trials, 0.05)
        assert abs(sum(comb(trials, k) * p ** k * (1 - p) ** (trials - k) for k in range(failures + 1)) - 0.05) < 1e-6
    assert quality.upper_bound(5, 5, 0.05) == 1


def test_cutoffs_reject_junk_only_where_labels_prove_them(spark):
    rng = random.Random(4)

    def text(junk):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30)]
        return " ".join(w + "###" if junk else w for w in words)

    rows = [(i, text(i % 5 == 0), "many" if i < 4000 else None if i < 4020 else "few") for i in range(4100)]
    labels = [(i, int(i % 5 != 0)) for i in range(4100)] + [(None, 1), (1, None)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string").withColumn("kept", F.lit("x"))
    counted = quality.with_counts(docs).cache()
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    got = quality.apply_rules(counted, marks, F.col("lang")).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert r.kept == (r.doc_id is not None and (r.lang != "many" or r.doc_id % 5 != 0))
    assert quality.apply_rules(counted.limit(0), marks, F.col("lang")).count() == 0
    assert quality.apply_rules(counted, marks.limit(0), F.col("lang")).filter("kept").count() == len(rows)


def test_few_labels_prove_one_cutoff_and_many_one_per_rule(spark):
    rng = random.Random(8)

    def text(mark, capitals):  # made-up words; some good texts of the large group are mostly in capitals
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30)]
        return " ".join((w.upper() if i < capitals else w) + mark for i, w in enumerate(words))

    rows = [(i, text("#" * (i % 5 == 0), 20 * (i >= 500 and i % 10 == 1)), "few" if i < 500 else "many") for i in range(3000)]
    counted = quality.with_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).cache()
    marks = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(3000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.apply_rules(counted, marks, F.col("lang")).filter("kept").collect()}
    assert kept == {i for i in range(3000) if i % 5}


def invented(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_toxic_words_are_found_in_documents_not_seen(spark):
    rng = random.Random(6)
    insults = ["wretchling", "wretcher", "blockhead"]  # made-up stand-ins for insults

    def text(toxic):
        words = invented(rng, "aeioulmnrst", 40).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(40), rng.choice(insults))
        return " ".join(words)

    model = toxicity.ToxicityModel().fit([(i % 2, text(i % 2)) for i in range(600)], 0.5)
    held = [(i, text(i % 2)) for i in range(200)] + [(1000, None), (1001, ""), (1002, "1 2"), (1003, "An unseen WRETCHERY!")]
    docs = spark.createDataFrame(held, "doc_id long, text string").withColumn("toxicity", F.lit("x"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert sum((got[i].toxicity >= 0.5) == bool(i % 2) for i in range(200)) >= 195
    found = [got[i].text[s.start:s.end] for i in range(1, 200, 2) for s in got[i].toxic_spans]
    assert sum(w in insults for w in found) >= 0.95 * len(found) > 250
    assert all(0 <= got[i].toxicity < 0.5 and got[i].toxic_spans == [] for i in (1000, 1001, 1002))
    assert [got[1003].text[s.start:s.end] for s in got[1003].toxic_spans] == ["WRETCHERY"]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
    unfitted = toxicity.ToxicityModel().fit([(0, "all of one kind")], 0.0)
    assert toxicity.score_documents(docs, unfitted).filter("toxicity >= 0.5").count() == 0


def test_chain_marginals_match_enumeration():
    import itertools

    import numpy as np

    evidence, links = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.1, -0.7], [0.4, 1.2]])
    chance, pairs, whole = np.zeros(3), np.zeros((2, 2)), 0.0
    for tags in itertools.product((0, 1), repeat=3):
        weight = np.exp(sum(e * t for e, t in zip(evidence, tags)) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
        whole += weight
        chance += weight * np.array(tags)
        for a, b in zip(tags, tags[1:]):
            pairs[a, b] += weight
    got, expected = toxicity.Chains([3, 0, 1]).marginals(evidence, links)
    assert np.allclose(got, [*(chance / whole), 1 / (1 + np.exp(-0.5))]) and np.allclose(expected, pairs / whole)


def test_forward_pass_sums_all_segmentations():
    import numpy as np

    vocabulary = ["^", "^a", "a", "ab", "b", "^ab"]
    table = language.Pieces(vocabulary)
    chances = np.array([[0.01], *([0.1 * k] for k in range(1, 7))])
    p = dict(zip(vocabulary, chances[1:, 0]))

    def total(rest):
        if not rest:
            return 1.0
        return sum((p.get(rest[:k], 0.01 if k == 1 else 0)) * total(rest[k:]) for k in range(1, len(rest) + 1))

    words = ["ab", "aabb", "xab", "b"]
    lattice = language.Lattice(words, table)
    sums = lattice.forward(chances)[np.arange(4), lattice.ends, 0]
    assert np.allclose(sums, [total("^" + w) for w in words])


def test_words_of_any_length_are_summed_as_a_whole():
    import numpy as np

    rng = random.Random(9)
    vocabulary = ["^", *"abc", "ab", "^ab", "bca", "abcabcabcabcabcabcabcabc"]
    model = language.LanguageModel(vocabulary)
    model.languages, model.pieces = ["x", "y"], language.Pieces(vocabulary)
    model.chances = np.array([[0.001 + 0.01 * k, 0.09 - 0.01 * k] for k in range(len(vocabulary) + 1)])
    words = ["".join(rng.choice("abcz") for _ in range(n)) for n in (1, 7, 24, 25, 26, 31, 32, 70, 40)] + ["abc" * 20]

    def total(word, k):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * (model.chances[vocabulary.index(word[start:end]) + 1, k] if word[start:end] in vocabulary
                                           else model.chances[0, k] * (end - start == 1)) for start in range(max(0, end - 25), end)))
        return np.log(sums[-1])

    assert np.allclose(model.score_words(words), [[total("^" + w, k) for k in (0, 1)] for w in words])


def test_languages_of_documents_not_seen(spark):
    rng = random.Random(8)
    letters = {"aa": "aeiklmno", "bb": "aeiprstu"}  # two made-up languages
    vocabulary = language.vocabulary_pieces(tokenizer_file(MODEL))
    model = language.LanguageModel(vocabulary).fit([(k, invented(rng, v, 60)) for k, v in letters.items() for _ in range(30)],
                                                   {"aa": 0.5, "bb": 0.5})
    rows = [(i, invented(rng, letters[("aa", "bb")[i % 2]], 20)) for i in range(100)]
    rows += [(100, None), (101, ""), (102, "12 ... ½ ² Ⅷ"), (103, "ka" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit(1))
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_languages(docs, model).collect()}
    assert sum(got[i][0] == ("aa", "bb")[i % 2] for i in range(100)) >= 99
    assert [got[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3 and got[103][0] == "aa"
    assert language.identify_languages(docs.limit(0), model).count() == 0
    nothing = language.LanguageModel(vocabulary).fit([], {})
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_samples_are_bounded_per_label(spark):
    docs = spark.createDataFrame([(i, "t" * (i % 7)) for i in range(200)] + [(None, "t"), (3, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3) for i in range(200)], "doc_id long, label int")
    got = labelled_sample(docs, labels, 5, 4)
    assert {k: sum(label == k for label, _ in got) for k in range(3)}.keys() == {0, 1, 2}
    assert all(1 <= len(t) <= 5 for _, t in got) and 15 <= len(got) <= 16
    assert got == labelled_sample(docs.repartition(5), labels, 5, 4)
