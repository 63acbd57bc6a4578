"""Filter interactions from contracted counts against filtering the documents in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from ledgerflow.llm.filter_audit import FIGURES, audit_filters


def plain_audit(docs, labels):
    """Apply the filters document by document, for each part, order and step."""
    fails, seen = {}, {}
    for row, (doc_id, text, _) in sorted(enumerate(docs), key=lambda x: (x[1][0] is None, x[1][0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[row] = {name for name, failed in (
            ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text)), ("E", text in seen)) if failed}
        seen.setdefault(text, row)
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    out = {}
    for part in {lang or "" for *_, lang in docs}:
        rows = [i for i, (*_, lang) in enumerate(docs) if (lang or "") == part]
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                total[name] += len(removed)
                steps["".join(order), step] = (
                    len(left), len(removed), sum(name in fails[i] for i in rows) - len(removed), sum(fails[i] == {name} for i in rows),
                    sum(docs[i][0] in good for i in removed), sum(docs[i][0] in toxic for i in removed))
        out.update({(part, *key): (*figures, total[key[0][key[1] - 1]]) for key, figures in steps.items()})
    return out


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Éa", "ABC", "x y"]
    texts = [None, "", "  \n", "# one", "one"]
    for _ in range(60):
        pool = rng.sample(words, rng.choice((40, 150, 403)))
        text = rng.choice((" ", "\n", " \t")).join(rng.choice(pool) for _ in range(rng.choice((99, 100, 160))))
        texts.append(rng.choice((text, text, text.upper(), text + " $", " " + text)))
    docs = [(i, rng.choice(texts), rng.choice(("en", "de", "", None))) for i in range(300)]
    docs += [(None, texts[7], "en"), (None, "of its own", "fr")]
    rng.shuffle(docs)
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 400, 2)] + [(None, 1, 1)]
    got = audit_filters(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, lang string, part int"),
                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.columns == ["part", "filter_order", "step", *FIGURES]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == plain_audit(docs, labels)
    assert got.count() == 5 * 120 * 4  # en, de, fr and the empty part


def test_frequent_text_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.range(5_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('text ', id)) as text", "'x' as lang")
    rows = {(r.filter_order, r.step): r for r in audit_filters(docs, labels).collect()}
    assert rows["EABCD", 1].removed == 1666 and rows["EABCD", 2].kept == 0
    assert audit_filters(docs.limit(0), labels).count() == 0
