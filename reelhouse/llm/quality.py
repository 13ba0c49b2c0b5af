"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents whose signal lies above a cutoff. Cutoffs are chosen on
documents labelled as good: per stratum, a cutoff is allowed only when an exact
binomial bound shows that it rejects at most a given share of good documents. All
cutoffs that are tried share one error budget, so the guarantee holds for the chosen
ones together. A stratum has either a cutoff per rule, each proven for its part of the
share, or one cutoff for all rules together, proven for the whole share, which takes
about a fifth of the labels. A stratum with too few labels to prove anything rejects nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.common import WORD, staged

_WORD = re.compile(WORD)
_SYMBOLS = re.compile(r"[#*$%&|<>]")
SHINGLE = 5
STEPS = 100  # cutoffs tried per rule: 0.01, 0.02, ... 1
GOOD_COSTS = 10  # bad documents that must go for each good one that goes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words")


def text_counts(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text.

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words in
    five-word windows that the text has twice or more, the first ones included.
    n_upper_words: words with two or more letters, all of them capitals.
    """
    words = _WORD.findall(text)
    windows = list(zip(*(words[k:] for k in range(SHINGLE))))
    times = Counter(windows)
    repeated = until = 0
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + SHINGLE - max(until, i)
                until = i + SHINGLE
    lines = [x for x in text.split("\n") if _WORD.search(x)]
    return (len(words), sum(map(len, words)), len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
            sum(1 for w in words if w.isupper() and len(w) > 1 and w[1].isalpha()))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` of ``text``, replacing columns of these names. A NULL text has no words."""
    docs = docs.drop(*COUNTS)
    at = docs.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = list(zip(*(text_counts(t.as_py() or "") for t in batch.column(at)))) or [()] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in counts)],
                                             [*batch.schema.names, *COUNTS])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return docs.mapInArrow(count, schema)


# The share of a document that each rule looks at, from 0 to 1.
RULES = {
    "symbols": lambda: F.col("n_symbols") / F.greatest(F.col("n_words") + F.col("n_symbols"), F.lit(1)),
    "repeated words": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "repeated lines": lambda: F.col("n_dup_lines") / (F.col("n_dup_lines") + 5),
    "capitals": lambda: F.col("n_upper_words") / F.greatest("n_words", F.lit(1)),
}
TOGETHER = "all rules"  # its signal is the highest of the rules' signals


def signal_steps() -> dict[str, Column]:
    """Per rule, and for ``TOGETHER``, the lowest cutoff step that keeps a document."""
    steps = {name: F.ceil(rule() * STEPS).cast("int") for name, rule in RULES.items()}
    return {**steps, TOGETHER: F.greatest(*steps.values())}


def base_failed() -> Column:
    """Documents that no cutoff is needed for: under 10 words, or over a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def upper_bound(failures: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rate that holds with probability ``1 - error``."""
    if failures >= trials:
        return 1.0

    def at_most(p: float) -> float:  # chance of so few failures at rate p
        term = trials * log1p(-p)
        total = exp(term)
        for k in range(1, failures + 1):
            total += exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) + k * log(p)
                         + (trials - k) * log1p(-p))
        return total

    low, high = failures / trials, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def select_cutoffs(good: dict[tuple[str, str], list[int]], bad: dict[tuple[str, str], list[int]],
                   most_rejected: float, error: float) -> dict[tuple[str, str], int]:
    """The cutoff step per (stratum, rule), ``TOGETHER`` included; ``STEPS`` rejects nothing.

    ``good[stratum, rule][s]`` counts the documents labelled good whose signal is above
    ``s / STEPS``, and its last entry all of them; ``bad`` likewise. ``TOGETHER`` may reject the
    whole share; the single rules split it evenly, as they are used side by side. The error is
    split evenly among strata, then in halves between ``TOGETHER`` and the single rules. Within one of
    these, cutoffs are tested from the highest down until one fails, which spends its
    error only once. Of the proven cutoffs the one that pays most is taken: bad documents
    rejected less ``GOOD_COSTS`` times the good ones. Ties go to the higher cutoff.
    """
    found, strata = {}, len({stratum for stratum, _ in good})
    for key, counts in good.items():
        parts = 1 if key[1] == TOGETHER else len(RULES)
        share, risk = most_rejected / parts, error / (2 * strata * parts)
        *rejected, trials = counts
        caught = bad.get(key, [0] * len(counts))
        best, found[key] = 0, STEPS
        for step in range(STEPS - 1, -1, -1):
            if rejected[step] > share * trials or upper_bound(rejected[step], trials, risk) > share:
                break
            if (gain := caught[step] - GOOD_COSTS * rejected[step]) > best:
                best, found[key] = gain, step
    return found


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: Column, most_rejected: float = 0.02,
                error: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to counted documents (see ``with_counts``).

    ``labels`` (doc_id, quality) marks good documents with 1, bad ones with 0; NULL labels, ids that are repeated
    with different labels and documents that fail the base rules don't count. At most the share
    ``most_rejected`` of each stratum's good documents is rejected, with probability ``1 - error`` for all strata
    together. ``stratum`` must have few values; NULL is one of them. ``docs`` is read twice: stage it.
    """
    docs = docs.drop("base_failed", "kept").withColumns({
        "_stratum": F.coalesce(stratum.cast("string"), F.lit("")), "base_failed": base_failed()})
    known = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("_label"), F.max("quality").alias("_other")).filter("_label = _other"))
    labelled = staged(docs.filter(~F.col("base_failed")).join(known, "doc_id").select(
        "_stratum", "_label", F.array(*signal_steps().values()).alias("_steps")))
    rules = [*RULES, TOGETHER]
    seen = labelled.select("_stratum", "_label", F.posexplode("_steps").alias("rule", "step")).groupBy(
        "_stratum", "_label", "rule", "step").count()
    above: tuple[dict, dict] = ({}, {})  # of bad and of good documents
    for name, label, rule, step, n in seen.collect():
        counts = above[label == 1].setdefault((name, rules[rule]), [0] * (STEPS + 2))
        counts[STEPS + 1] += n
        for s in range(step):
            counts[s] += n
    cutoffs = {key: step for key, step in select_cutoffs(above[1], above[0], most_rejected, error).items() if step < STEPS}

    def rejected(steps: dict[str, Column], used: dict[tuple[str, str], int]) -> Column:
        found = F.lit(False)
        for (name, rule), step in used.items():
            found = found | ((F.col("_stratum") == name) & (steps[rule] > step))
        return found

    if cutoffs:
        steps = {rule: F.col("_steps")[i] for i, rule in enumerate(rules)}
        pays = [F.sum(F.when(rejected(steps, {k: v for k, v in cutoffs.items() if (k[1] == TOGETHER) == together}),
                             F.when(F.col("_label") == 1, -GOOD_COSTS).otherwise(1)).otherwise(0)) for together in (False, True)]
        joint = {name: together > single for name, single, together in labelled.groupBy("_stratum").agg(*pays).collect()}
        cutoffs = {k: v for k, v in cutoffs.items() if (k[1] == TOGETHER) == joint[k[0]]}
    return docs.withColumn("kept", ~F.col("base_failed") & ~rejected(signal_steps(), cutoffs)).drop("_stratum")
