"""Reject poor texts by rules whose cutoffs keep a promise about good ones.

Each rule rejects a text whose score lies above a cutoff. Labelled good documents decide how far the
rules may go in a stratum (a language): an exact binomial test must show that all of them together
falsely reject fewer than a limit of the good documents that pass the fixed rules. For every choice of
rules, their cutoffs are tightened step by step in an order fixed beforehand, until a test fails; this
needs no correction for the number of steps. Among the settings that pass, the one that rejects most
of the labelled poor documents is taken.

The limit is ``max_false`` where a stratum has enough labelled good documents to prove it. With fewer
it is the lowest that they can prove, which takes rules that reject none of them, up to
``most_false``. It depends on their number alone, not on what the rules do, so the test stays exact.
Strata too small for any limit take no part: their rules stay off. The error level is divided by the
number of choices of rules and of the other strata, so that all promises hold together with
probability ``1 - error``.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exchange import Groups, saved
from ledgerflow.llm.textbytes import Spans, Texts, Words, add_columns, byte_spans, covered, mix
from ledgerflow.sources.lake import table_scan

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")

# Cutoffs of each rule, from lax to strict.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.25, 0.2),
    "chars_per_word": (40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0),
    "repeated_lines": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35),
    "repeated_words": (0.3, 0.25, 0.2),
}
# A broadcast of one row for each stratum stays below about a megabyte.
_BROADCAST_STRATA = 10_000

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_CHARACTER = np.array([not (0x80 <= b < 0xC0 or b in b" \t\n\v\f\r") for b in range(256)], np.int64)


def _measures(texts: list[bytes]) -> list:
    laid = Texts.of(texts)
    words = Words.of(laid)
    windows = words.windows(REPEAT_WINDOW)
    runs = Spans(byte_spans(laid.data)(words.start, words.stop))(windows, windows + REPEAT_WINDOW)
    equal = Groups(mix(runs + words.text[windows].astype(np.uint64)))
    twice = covered(windows[equal.spread(equal.sizes > 1)], REPEAT_WINDOW, len(words.text))

    def total(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[stop] - sums[start]

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return [words.counts(), total(_CHARACTER[laid.data], laid.starts, laid.stops),
            total(_SYMBOL[laid.data], laid.starts, laid.stops), np.array([len(x) for x in lines]),
            np.array([len(x) - len(set(x)) for x in lines]), total(twice, words.first[:-1], words.first[1:])]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, character, symbol and line counts, and the words in repeated eight-word runs."""
    return add_columns(docs, text_col, MEASURES, _measures)


def scores() -> dict[str, Column]:
    """Score of each rule, from the columns of ``measure``; higher is worse."""
    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbols_per_word": ratio("n_symbols", "n_words"), "chars_per_word": ratio("word_chars", "n_words"),
            "repeated_lines": ratio("n_dup_lines", "n_lines"), "repeated_words": ratio("n_repeat_words", "n_words")}


def base_failed() -> Column:
    """Whether the fixed rules reject a text, from the columns of ``measure``."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def steps_allowed(n: int, rejected: list[int], max_false: float, error: float) -> int:
    """How many cutoffs, from the first, reject provably under ``max_false`` of ``n`` good documents."""
    for step, k in enumerate(rejected):
        if binomial_tail(k, n, max_false) > error:
            return step
    return len(rejected)


def provable_limit(n: int, error: float) -> float:
    """The lowest share of false rejections that ``n`` good documents rule out if none is rejected."""
    return -math.expm1(math.log(error) / n) * (1 + 1e-9) if n else 1.0


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials; 1 where ``k`` isn't under the mean."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def tightening_orders() -> list[list[tuple[int, ...]]]:
    """For every choice of rules, their settings from lax to strict: how many cutoffs of each rule are in use."""
    sizes, orders = [len(cuts) for cuts in CUTOFFS.values()], []
    for chosen in (c for n in range(1, len(sizes) + 1) for c in combinations(range(len(sizes)), n)):
        setting, order = [0] * len(sizes), []
        for _, rule, step in sorted((step / sizes[rule], rule, step) for rule in chosen for step in range(1, sizes[rule] + 1)):
            setting[rule] = step
            order.append(tuple(setting))
        orders.append(order)
    return orders


def choose_setting(passed: np.ndarray, good: np.ndarray, poor: np.ndarray, max_false: float, most_false: float,
                   level: float) -> list[int]:
    """Number of cutoffs to use of each rule, 0 where it stays off.

    ``passed`` has a row for each kind of document: how many cutoffs of each rule it passes. ``good`` and
    ``poor`` count the labelled documents of that kind.
    """
    n = int(good.sum())
    limit = max(max_false, provable_limit(n, level))
    best = (0, 0, (0,) * passed.shape[1])
    for order in tightening_orders() if limit <= most_false else []:
        rejected = [(passed < setting).any(axis=1) for setting in order]
        steps = steps_allowed(n, [int(good[r].sum()) for r in rejected], limit, level)
        if steps:
            best = max(best, (int(poor[rejected[steps - 1]].sum()), sum(order[steps - 1]), order[steps - 1]))
    return list(best[2])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str, stratum: Column,
                   max_false: float, most_false: float, error: float) -> DataFrame:
    """One row for each stratum with labelled documents: ``stratum`` and a cutoff for each rule.

    A cutoff is null where the rule stays off. Documents are first counted by the cutoffs that they pass, which
    gives a few thousand kinds at most.
    """
    labelled = labels.where("quality in (0, 1)").groupBy(F.col(id_col).alias("label_id")).agg(F.max("quality").alias("quality"))
    passed = F.array(*[sum((F.when(scores()[rule] > cut, 0).otherwise(1) for cut in cuts), F.lit(0))
                       for rule, cuts in CUTOFFS.items()])
    kinds = measured.where(~base_failed()).join(labelled, F.col(id_col) == F.col("label_id")).groupBy(
        stratum.alias("stratum"), passed.alias("passed")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("poor"))
    strata = saved(kinds.groupBy("stratum").agg(F.sum("good").alias("n"), F.collect_list(
        F.struct("passed", "good", "poor")).alias("kinds")), "labelled-documents")
    level, most_false = error / len(tightening_orders()), max(max_false, most_false)
    enough = math.log(level) / math.log1p(-most_false)  # good documents, if no other stratum took a share of the error
    level /= max(1, strata.where(F.col("n") >= enough).count())

    @F.udf("array<int>")
    def setting(found):
        return choose_setting(*(np.array([kind[i] for kind in found]) for i in range(3)), max_false, most_false, level)

    return strata.withColumn("setting", setting("kinds")).select("stratum", *[
        F.try_element_at(F.array(*map(F.lit, cuts)), F.nullif(F.get("setting", F.lit(i)), F.lit(0))).alias(rule)
        for i, (rule, cuts) in enumerate(CUTOFFS.items())])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", max_false: float = 0.01, most_false: float = 0.05,
                        error: float = 0.05) -> DataFrame:
    """Documents with their measures, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or more than 30 % of the words in repeated runs. ``kept`` is
    false for these and for documents above a cutoff. ``labels`` has ``id_col`` and ``quality``
    (1 is good, 0 poor); other labels and null ids count for nothing. A null text is empty, a null stratum is one
    of its own with the empty string, and a stratum without labels has the fixed rules only. All learned
    rules together reject fewer than ``max_false`` of a stratum's good documents, or up to ``most_false``
    where few are labelled. Input columns named like a result are replaced.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    needed = docs.select(*{id_col, text_col, stratum_col})
    cutoffs = choose_cutoffs(measure(needed, text_col), labels, id_col, stratum, max_false, most_false, error)
    cutoffs = saved(cutoffs.select(F.struct(*cutoffs.columns).alias("_cutoffs")), "cutoffs")
    if cutoffs.count() <= _BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    above = [F.coalesce(score > F.col(f"_cutoffs.{rule}"), F.lit(False)) for rule, score in scores().items()]
    joined = measure(docs.drop("base_failed", "kept"), text_col).join(
        cutoffs, stratum == F.col("_cutoffs.stratum"), "left")
    return joined.withColumns({
        "base_failed": base_failed(), "kept": ~reduce(or_, above, base_failed())}).drop("_cutoffs")


def quality_rules_table(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of each document."""
    docs = table_scan(spark, root, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs, table_scan(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
