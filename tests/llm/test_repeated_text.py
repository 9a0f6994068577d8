"""Removal of repeated passages against a plain search for all repeated runs of sentences. All texts are made up for the tests."""

from __future__ import annotations

import random

from ridelens.llm import repeated_text

DOCS = "doc_id long, text string"


def expected(texts: dict[int, list[str]]) -> dict[int, list[str]]:
    """What is left of each text: all but the runs of enough words that occurred before."""
    seen, left = set(), {}
    for i, parts in sorted(texts.items()):
        gone = set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(parts[a:b])
                if sum(len(s.split()) for s in run) >= repeated_text.LEAST_WORDS:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        left[i] = [s for j, s in enumerate(parts) if j not in gone]
    return left


def test_every_run_that_occurred_before_goes_and_nothing_else(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choices("abcdefghij", k=rng.randint(1, 14))) + "." for _ in range(40)]
    passages = [rng.choices(pool, k=rng.randint(2, 8)) for _ in range(12)]
    texts = {i: [s for _ in range(rng.randint(0, 5)) for s in (rng.choice(passages) if rng.random() < 0.6 else [rng.choice(pool)])] for i in range(120)}
    docs = spark.createDataFrame([(i, " ".join(parts)) for i, parts in texts.items()], DOCS).repartition(5)
    got = {r.doc_id: r.text.split() for r in repeated_text.without_repeats(docs).collect()}
    assert got == {i: " ".join(parts).split() for i, parts in expected(texts).items()}
    for r in repeated_text.shortened_documents(docs).collect():
        whole = " ".join(texts[r.doc_id])
        for span in r.removed:
            assert {s.strip() + "." for s in whole[span.start : span.stop].split(".") if s.strip()} <= set(texts[span.kept_id])


def test_common_sentences_of_different_documents_stay(spark):
    common = [" ".join(f"{c}{i}" for c in "abcdef") + "." for i in range(6)]
    docs = spark.createDataFrame([*((i, f"Own {i}. {s}") for i, s in enumerate(common)), (9, " ".join(common))], DOCS)
    assert repeated_text.shortened_documents(docs).count() == 0


def test_each_stretch_names_its_own_keeper(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(30)) + "." for c in "ab")
    docs = spark.createDataFrame([(1, first), (2, second), (3, f"{second}\n{first} New.")], DOCS)
    (row,) = repeated_text.shortened_documents(docs).collect()
    at = len(second)
    assert (row.doc_id, row.text) == (3, "New.")
    assert [tuple(s) for s in row.removed] == [(0, at, 2), (at + 1, at + 1 + len(first), 1)]


def test_repeated_ids_and_odd_columns(spark):
    """Equal rows are one document, texts under one id are two, and no column's name is in the way."""
    long = " ".join(f"w{i}" for i in range(30)) + "."
    rows = [(1, long, 1), (1, long, 2), (1, f"Short. {long}", 3), (2, long, 4), (2, None, 5), (None, long, 6), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `left` int").withColumnRenamed("left", "a.b").selectExpr("*", "1 AS left", "2 AS row", "3 AS id")
    out = repeated_text.without_repeats(docs)
    assert out.columns == docs.columns
    got = {r["a.b"]: r.text for r in out.collect()}
    assert len(got) == out.count() == len(rows)
    assert got[1] == got[2] and sorted([got[1], got[3]]) in (["", f"Short. {long}"], ["Short.", long])
    assert (got[4], got[5], got[6], got[7]) == ("", None, long, "")
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0
