"""The text operators against the tokenizers library, exact round trips and small hand-made cases. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridelens.llm import byte_pairs, language_id, near_duplicates, packing, personal_data, repeated_text, toxicity

DOCS = "doc_id long, text string, lang string"
PIECES = ["a", " ", "\n", "b'", "s", "1", "é", " ", ".", "  ", "<|endoftext|>", "\t", "the", "Σ", "́", "'ll", "　"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(3)
    texts = ["", " ", "aaaaaaa aaaa"] + ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(3000)]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert byte_pairs.encode_texts(byte_pairs.PairVocabulary.from_file(path), pa.array(texts)).to_pylist() == want


def test_round_trip_and_empty_table(spark):
    vocab = byte_pairs.PairVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, "A é\n\n b", "x"), (2, None, None), (3, "", "y"), (3, "z " * 9000, "y")], DOCS)
    out = byte_pairs.decode(byte_pairs.encode(docs, vocab), vocab)
    assert sorted((r.doc_id, r.text, r.lang or "") for r in out.collect()) == [(1, "A é\n\n b", "x"), (2, "", ""), (3, "", "y"), (3, "z " * 9000, "y")]
    assert byte_pairs.encode(docs.limit(0), vocab).count() == 0


def test_encoding_holds_few_bytes_a_token():
    """Executors run several encoders at once, so what each one holds beside its texts counts."""
    vocab = byte_pairs.PairVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["a few plain words " * 50_000] * 10)
    tracemalloc.start()
    try:
        tokens = byte_pairs.encode_texts(vocab, texts)
        assert tracemalloc.get_traced_memory()[1] < 30 * len(tokens.flatten())
    finally:
        tracemalloc.stop()


def test_packing_covers_every_token_once(spark):
    vocab = byte_pairs.PairVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", *(" ".join(words(i, 40 * i)) + "." for i in range(1, 30))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).coalesce(2)
    rows = packing.pack(docs, vocab, closing_id=2, length=512).collect()
    ids = byte_pairs.encode_texts(vocab, pa.array([t or "" for t in texts])).to_pylist()
    for i, want in enumerate(ids):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.tokens) for r in own) == np.array([*want, 2], "<i4").tobytes()
        assert {r.doc_tokens for r in own} == {len(want) + 1}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 512


def test_cuts_are_the_cheapest():
    at, cost = np.array([0, 3, 5, 8, 9, 12]), np.array([0, 2, 0, 2, 2, 0])

    def cheapest(i: int) -> int:
        return 0 if at[i] == 0 else min(cheapest(j) + 6 - (at[i] - at[j]) + cost[i] for j in range(i) if at[i] - at[j] <= 6)

    cuts = packing.best_cuts(at, cost, 6, last=True)
    assert sum(6 - (b - a) + cost[at.tolist().index(b)] for a, b in zip(cuts, cuts[1:])) == cheapest(len(at) - 1)


def test_near_copies_share_a_class(spark):
    text = words(1, 300)
    near, half = text[:150] + ["changed"] + text[151:], text[:150] + words(2, 150)
    rows = [(1, " ".join(text)), (2, " ".join(near)), (3, " ".join(half)), (4, " ".join(text).upper()), (5, None), (6, " \n"), (7, "one two")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 5, 7: 7}
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_documents_without_words_are_no_copies_in_the_pipeline(spark):
    texts = [None, None, "", "", " \n", "***", "[...]", "a b", "A b."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == list(range(8))


def test_revisions_of_revisions_share_a_class(spark):
    """The last revision is similar to the one before, but not to the first text."""
    rows = []
    for i in range(40):
        text, new = words(100 + i, 504), words(200 + i, 12)
        for version, changed in enumerate((0, 2, 12)):
            for j in range(changed):
                text[20 + 40 * j] = new[j]
            rows.append((3 * i + version, " ".join(text), None))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 3 for i, _, _ in rows}


def test_dart_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 4001, dtype=np.uint64)
    weights = np.concatenate([np.full(4000, 1.5), np.full(4000, 2.25)])
    both = near_duplicates.throw_darts(np.tile(elements, 2), np.repeat([0, 1], 4000), 2, weights)
    assert abs((both[0] == both[1]).mean() - 1.5 / 2.25) < 0.15


def test_repeated_passage_is_cut_from_later_documents(spark):
    passage = " ".join(words(5, 20)) + ". " + " ".join(words(6, 20)) + "."
    docs = spark.createDataFrame([(1, f"First text.\n{passage}", "x"), (2, f"Other {passage[:5]}.\n{passage}\nThe end.", "x"), (3, "The end.", "x"), (4, None, "x")], DOCS)
    (row,) = repeated_text.shortened_documents(docs).collect()
    assert row.doc_id == 2 and passage not in row.text and row.text.endswith("The end.")
    (span,) = row.removed
    assert (docs.where("doc_id = 2").first().text[span.start : span.stop], span.kept_id) == (passage, 1)
    kept = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert kept[3] == "The end." and kept[4] is None and len(kept) == 4


def test_marks_after_a_sentence_do_not_hide_a_repeat(spark):
    parts = [" ".join(words(300 + i, 10)) for i in range(4)]
    docs = spark.createDataFrame([(1, ". ".join(parts) + ".", "x"), (2, ".*** ".join(parts) + ".%%%", "x")], DOCS)
    assert [(r.doc_id, r.text) for r in repeated_text.shortened_documents(docs).collect()] == [(2, "")]


def test_personal_data_spans_equal_plain_patterns(spark):
    text = "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 +1 (555) 123-4567 or 4111 1111 1111 1111 or 41111111111111112 " + "9" * 3000 + "@x"
    rows = personal_data.personal_spans(spark.createDataFrame([(1, text, ""), (2, None, "")], DOCS))
    got = {r.doc_id: r.s for r in rows.select("doc_id", personal_data.span_text(rows.base).alias("s")).collect()}
    simple = [("phone", r"\+1 \(555\) 123-4567"), ("card", r"4111 1111 1111 1111")]
    assert got[2] == ""
    for kind, pattern in simple:
        found = re.search(pattern, text)
        assert f"{kind}:{found.start()}:{found.end()}" in got[1].split(",")
    assert [s.split(":")[0] for s in got[1].split(",")] == ["email", "email", "ip", "ip", "phone", "card"]


def test_local_phone_numbers_are_learned_from_international_ones(spark):
    """The numbers are made up for the test."""
    texts = ["Call 555 123 4567 now", *["Call +44 555 123 4567 now"] * 40, *["order 123456 shipped"] * 20]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    spans = personal_data.personal_spans(docs).where("doc_id = 0").select(personal_data.span_text(F.col("added"))).first()
    assert spans[0] == "phone:5:17"
    assert personal_data.redact(docs).where("doc_id = 0").first().text == "Call [PHONE] now"


def test_misspelled_and_quoted_abuse(spark):
    lexicon = toxicity.LexiconAutomaton({"stupid": 1e-7}, {}, {"stupide"}, 1e-7)
    assert [lexicon.match(w)[1] for w in ("stupid", "stupld", "sstupid", "stupi", "stpd", "stupide", "other")] == [1.0, 0.6, 0.6, 0.6, 0.0, 0.0, 0.0]
    texts = ["you are stupid now", 'he said "stupid" to them', "fine words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    scores = [r.score for r in toxicity.score(docs, lexicon).orderBy("id").collect()]
    assert scores[0] > 0.9 > 0.3 > scores[1] and scores[2] == scores[3] == toxicity.BASE_SCORE


def test_misspelled_stems_of_abuse():
    lexicon = toxicity.LexiconAutomaton({}, {"grumbel": 1e-7}, {"grunbelig"}, 1e-7)
    given = ("grumbelheit", "grumdelheit", "grmbelei", "grunbelig", "gromdelheit", "other")
    assert [lexicon.match(w)[1] for w in given] == [1.0, 0.6, 0.6, 0.0, 0.0, 0.0]


def test_rare_abuse_is_learned_and_one_odd_text_is_not(spark):
    """More labels must not push out a clear word that few abusive texts use."""
    rows = [(i, f"blorp {i}text again" + " zwick" * (i < 16), 1) for i in range(400)]
    rows += [(i, f"plain {i}text again", 0) for i in range(400, 800)]
    rows.append((800, " ".join(f"gronk{c}" for c in "abcdefghijklmnop"), 1))
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("id", "text"), table.select("id", "toxic"))
    assert set(lexicon.words) == {"blorp", "zwick"} and not lexicon.stems


def test_languages_of_held_out_and_switched_texts(spark):
    first, second = ["le chat", "une maison", "les enfants", "bonne nuit"], ["the cat", "a house", "these children", "good night"]
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(first if i % 2 else second, k=30)), "fr" if i % 2 else "en") for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, "123 ...", "en"), (101, None, None)], DOCS)
    known = docs.where("doc_id < 40")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, known).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[100] == got[101] == "und"




def test_a_language_with_long_texts_only_is_learned(spark):
    rng = random.Random(6)
    french, english = ("le chat une maison les enfants bonne nuit".split(), "the cat a house these children good night".split())
    rows = [(i, " ".join(rng.choices(english, k=30)), "en") for i in range(20)] + [(50 + i, " ".join(rng.choices(french, k=9000)), "fr") for i in range(3)]
    docs = spark.createDataFrame([*rows, *rows[:5], (99, "bonne nuit les enfants", None)], DOCS)
    assert max(len(r[0]) for r in language_id.labelled_sample(docs).collect()) < 33_000
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, docs).collect()}
    assert got == {**{i: lang for i, _, lang in rows}, 99: "fr"}


def test_short_stems_must_match_exactly():
    lexicon = toxicity.LexiconAutomaton({}, {"abr": 1e-7, "grumbel": 1e-7}, set(), 1e-7)
    assert [lexicon.match(w)[1] for w in ("abrupt", "about", "branch", "arrive", "grumpelig")] == [1.0, 0.0, 0.0, 0.0, 0.6]


def test_pipeline_stages_keep_all_columns_and_clean_documents(spark):
    """Copies, repeats and personal data go; extra columns stay whatever their names. The address is made up for the test."""
    passage, text = " ".join(words(41, 40)) + ".", " ".join(words(42, 200)) + "."
    other = " ".join(words(43, 60)) + "."
    texts = [f"Start. {passage}", f"{other}\n{passage}", text, text.upper(), None, "", "Write to ann@example.org now"]
    docs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, `a.b` long")
    docs = docs.selectExpr("*", "1 AS _digit", "2 AS _left", "3 AS _text", "4 AS row")
    out = docs
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.redact_personal_data):
        out = stage(spark, out, "")
        assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert {i: r.text for i, r in rows.items()} == {0: texts[0], 1: other, 2: text, 4: None, 5: "", 6: "Write to [EMAIL] now"}
    assert all((r["a.b"], r._digit, r._left, r._text, r.row) == (i, 1, 2, 3, 4) for i, r in rows.items())
