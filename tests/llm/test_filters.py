"""Quality rules and URL filter on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm.quality_rules import CUTOFFS, apply_quality_rules, binomial_tail, choose_setting, provable_limit, steps_allowed
from ledgerflow.llm.url_filter import filter_urls


def test_measures_and_verdicts(spark):
    rng = random.Random(10)
    word = lambda: rng.choice("ab é cde fgh日".split()) + str(rng.randrange(500))
    good = [(i, " ".join(word() for _ in range(60)), rng.choice(["en", None])) for i in range(3000)]
    poor = [(5000 + i, " ".join(word() + "###" for _ in range(60)), "en") for i in range(20)]
    odd = [(9000, None, "en"), (9001, "", "en"), (9002, "a|b\n\n a|b\na|b\r\n \n" * 9, "xx"), (None, "one two", "en"),
           (9003, "same " * 50, None), (9003, "same " * 50, None)]
    docs = spark.createDataFrame([(*d, 1) for d in good + poor + odd], "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(5000, 0), (None, 1), (1, None)], "doc_id long, quality int")
    rows = apply_quality_rules(docs, labels).collect()
    assert len(rows) == len(good + poor + odd)
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        twice = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        assert r.kept == (not r.base_failed and not 5000 <= r.doc_id < 6000)


def test_exact_bound():
    assert abs(binomial_tail(2, 10, .4) - (.6 ** 10 + 10 * .4 * .6 ** 9 + 45 * .16 * .6 ** 8)) < 1e-12
    assert steps_allowed(1000, [0, 1, 300, 0], .01, .05) == 2
    assert steps_allowed(100, [0, 0], .01, .05) == 0  # too few documents to show anything


def test_rules_learn_from_few_documents(spark):
    sizes = {"en": 800, "de": 300, "es": 150, "eo": 20, "la": 5}
    good = [(f"{lang}{i}", " ".join(f"w{i}x{k}" for k in range(25)), lang) for lang, n in sizes.items() for i in range(n)]
    poor = [(f"poor {lang}", " ".join(f"###{k}" for k in range(25)), lang) for lang in sizes]
    docs = spark.createDataFrame(good + poor, "doc_id string, text string, lang string")
    labels = spark.createDataFrame([(d[0], 1) for d in good], "doc_id string, quality int")
    rejected = {r.doc_id for r in apply_quality_rules(docs, labels).where("not kept").collect()}
    assert rejected == {"poor en", "poor de", "poor es"}  # 20 good documents can't prove a limit of 5 %


def test_all_rules_together_keep_the_limit():
    """True rates are known here: in 400 draws, settings that reject too many good documents may pass in 5 % at most."""
    rng, sizes = np.random.default_rng(3), [len(cuts) for cuts in CUTOFFS.values()]
    broken = learned = 0
    for _ in range(400):
        # Each rule falsely rejects 0.6 % at its strictest cutoff, so no rule breaks a limit of 1 % alone.
        rows = np.tile(sizes, (3000, 1))
        for rule, size in enumerate(sizes):
            rows[rng.random(3000) < 0.006, rule] = size - 1
        setting = choose_setting(rows, np.ones(3000, int), np.zeros(3000, int), 0.01, 0.05, 0.05 / 15)
        strict = sum(step == size for step, size in zip(setting, sizes))
        broken += 1 - (1 - 0.006) ** strict >= 0.01
        learned += sum(setting) > 0
    assert learned == 400 and broken <= 20


def test_setting_that_rejects_most_poor_documents():
    sizes = [len(cuts) for cuts in CUTOFFS.values()]
    kinds = np.array([sizes, [sizes[0], sizes[1], sizes[2], 0], [0, *sizes[1:]]])
    # The last rule would reject many good documents, so only the first may reject poor ones.
    got = choose_setting(kinds, np.array([900, 100, 0]), np.array([0, 5, 9]), 0.01, 0.05, 0.003)
    assert got == [*sizes[:3], 0]
    assert choose_setting(kinds, np.array([20, 0, 0]), np.array([0, 5, 9]), 0.01, 0.05, 0.003) == [0] * 4


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert apply_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_lowest_provable_limit():
    for n in (59, 113, 285, 2000):
        limit = provable_limit(n, .003)
        assert steps_allowed(n, [0, 1], limit, .003) == 1 and steps_allowed(n, [0], limit * .999, .003) == 0


def test_urls(spark):
    cases = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
        "http://casino-win.net/en": ("casino-win.net", "/en", None, "block"),
        "http://occasinos.net/en": ("occasinos.net", "/en", None, "allow"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "http://free-bets.net?q": ("free-bets.net", "", None, "block"),
        "http://x.org": ("x.org", "", None, "allow"), "no scheme/casino": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "a://b://c\nd/e": ("b:", "//c\nd/e", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()} == cases
    assert filter_urls(pages.limit(0)).count() == 0
