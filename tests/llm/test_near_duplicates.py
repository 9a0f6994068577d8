"""Classes of near copies against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from ridelens.llm import near_duplicates as n


def made_up_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(count)]


def all_pairs_classes(texts: list[str]) -> list[int]:
    """The smallest index that each text reaches over pairs with a similarity of at least 0.8."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    owner = list(range(len(texts)))

    def top(i: int) -> int:
        while owner[i] != i:
            i = owner[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                owner[high] = low
    return [top(i) for i in range(len(texts))]


def test_large_group_of_loose_copies_equals_all_pairs(spark):
    """Copies of one text with up to eight changed words: some link through others, many to none."""
    rng = random.Random(11)
    base, texts = made_up_words(rng, 150), []
    for _ in range(400):
        text = list(base)
        for place in rng.sample(range(150), rng.randint(1, 8)):
            text[place] = made_up_words(rng, 1)[0]
        texts.append(" ".join(text))
    texts += [" ".join(base[:k]) for k in range(120, 150, 6)]  # shorter texts that the longer ones hold
    wanted = all_pairs_classes(texts)
    assert len(set(wanted)) > 20 and max(wanted.count(c) for c in set(wanted)) > 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in n.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == wanted


def test_texts_differ_in_as_many_shingles_as_parity_bits(spark):
    rng = random.Random(4)
    base, texts = made_up_words(rng, 80), ["", "one two"]
    for changes in range(30):
        text = list(base)
        for place in rng.sample(range(80), changes):
            text[place] = "x"
        texts.append(" ".join(text))
    rows = n.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id").collect()
    for a in rows:
        for b in rows:
            bits = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(a.parity, b.parity))
            apart = len(set(a.shingles) ^ set(b.shingles))
            assert bits <= apart and (apart - bits) % 2 == 0
    assert rows[0].parity == [0] * n.PARITY_WORDS
