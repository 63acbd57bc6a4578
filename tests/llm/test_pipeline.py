"""The corpus pipeline keeps clean documents and acts on the others."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ledgerflow.llm.exchange import saved


def test_stages(spark, tmp_path):
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    clean = [(i, text(80)) for i in range(40)]
    shared, item = text(30), text(25)
    docs = clean + [(100, clean[0][1]), (101, text(40) + " " + shared), (102, shared + "\n" + text(40)), (103, text(50) + " " + item),
                    (104, "too short"), (105, None), (None, text(60)), (None, text(60)), (1, clean[1][1])]
    spark.createDataFrame([(i, t, "en", rng.choice(["a", "b", None]), len(t or "")) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    unmixed = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        unmixed = saved(stage(spark, unmixed, str(tmp_path)), "stage")
    rows = unmixed.collect()
    kept = {r.doc_id: r.text for r in rows}
    assert len(rows) == 40 + 2 + 2 and set(kept) == {*range(40), 101, 102, None}
    assert all(kept[i] == t for i, t in clean)
    assert shared in kept[101] and shared.split()[3] not in kept[102]
    mixed = Counter(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert set(mixed) <= set(rows) and all(n <= 3 for n in mixed.values())
    words = Counter()
    for r, n in mixed.items():
        words[r.source] += n * len(r.text.split())
    total = sum(len(r.text.split()) for r in rows)
    assert abs(sum(words.values()) - total) <= 3 * 80  # each source misses its target by less than a document


def test_mix_returns_each_document_as_often_as_it_is_taken(spark, tmp_path):
    docs = spark.createDataFrame([(i % 10 or None, f"text {i % 90}", "a" if i % 90 < 10 else "b") for i in range(100)],
                                 "doc_id long, text string, source string")
    mixed = Counter(r.source for r in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect())
    # 20 documents of a, 80 of b, and weights of 5 to 2: a stops at three times its size.
    assert mixed == {"a": 60, "b": 40}


def test_a_leak_removes_no_other_text_of_its_id(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(None, f"a b {item}"), (None, "clean without id"), (1, f"{item} c"), (1, "clean under a repeated id"), (2, None)]
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {docs[1], docs[3], docs[4]}


def test_columns_may_have_any_name(spark, tmp_path):
    """Columns named like those that the stages add come back as they were; so do line breaks around a cut."""
    rng = random.Random(4)
    passage = "\n".join(" ".join(f"s{rng.randrange(10**6)}" for _ in range(10)) for _ in range(3))
    own = ["\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(10)) for _ in range(6)) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]}\n{passage}\n{own[2]}", own[3], None, ""]
    names = ["row", "key", "doc", "kept", "n_words", "copies", "copy", "whole", "size", "first", "n_removed", "chunk"]
    docs = spark.createDataFrame([(i, text, "en", "a", *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{x} string" for x in names))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, own[2])], "item_id long, text string").where("false").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES:
        out = saved(stage(spark, out, str(tmp_path)), "stage")
        assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) <= {0, 1, 2} and rows
    for i, r in rows.items():
        assert tuple(r)[4:] == tuple(f"{name} {i}" for name in names)
        assert r.text == (f"{own[1]}\n\n{own[2]}" if i == 1 else texts[i])


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, columns in (("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).collect() == []
