"""Label the words of a text with languages by a linear-chain conditional random field.

A word's features are its byte n-grams, its prefixes and suffixes, and the word
itself, hashed into one weight table. Learned transition weights tie neighbours
together, and forward-backward gives each word's language probabilities, so a
text may switch languages. Chains run over stretches of at most ``CHAIN`` words;
every word of a text is labelled. The text's language has the highest mean
probability over the words that have letters.

The model learns from a bounded sample of documents with a known language,
whose words all count as that language. Texts without letters, empty and null
ones included, get ``und`` with a score of 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.text_batches import hash_strings, mix, string_bytes, text_slices, word_pool

#: Different texts of each language that the model learns from, at most. Of a text with more
#: characters than ``SAMPLE_PIECES`` pieces, so many pieces from all over it are used.
SAMPLE_PER_LANGUAGE, SAMPLE_PIECES, PIECE_CHARACTERS = 250, 16, 2_000
CHAIN, TABLE_BITS, PASSES, RATE, DECAY = 48, 18, 4, 0.3, 1e-4
UNKNOWN = "und"
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "0123456789«»“”„‘’…–—。"


def word_features(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word's features, and where each word's start."""
    data, offsets = string_bytes(pc.utf8_trim(pc.utf8_lower(words), MARKS))
    n = np.diff(offsets)
    marked = np.zeros(len(data) + 2 * len(n), np.uint64)  # a zero on both sides of each word
    starts = offsets[:-1] + 2 * np.arange(len(n))
    marked[np.arange(len(data)) + np.repeat(2 * np.arange(len(n)) + 1, n)] = data
    place = np.arange(len(marked)) - np.repeat(starts, n + 2)
    left = np.repeat(n + 2, n + 2) - place
    found, owner = [], []
    word = np.repeat(np.arange(len(n)), n + 2)
    gram = np.zeros(len(marked), np.uint64)
    for size in (1, 2, 3, 4):  # grams that touch a mark are the affixes
        gram = gram * np.uint64(257) + np.append(marked, np.zeros(size, np.uint64))[size - 1 : size - 1 + len(marked)] + np.uint64(1)
        fits = left >= size
        if size > 1:
            found.append(mix(gram[fits] + np.uint64(size << 56)))
            owner.append(word[fits])
    found.append(mix(hash_strings(pc.utf8_trim(pc.utf8_lower(words), MARKS)) ^ np.uint64(77)))
    owner.append(np.arange(len(n)))
    rows, own = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(own, kind="stable")
    return (rows[order] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.searchsorted(own[order], np.arange(len(n)))


def chains(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word index for each place of each chain, and which places are filled."""
    sizes = np.diff(offsets)
    counts = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = offsets[:-1][text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = first[:, None] + np.arange(CHAIN)
    return np.minimum(at, offsets[1:][text][:, None] - 1), at < offsets[1:][text][:, None]


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each place's languages, and the summed ones of each pair of neighbours; scores are (chain, place, language)."""
    weight = np.exp(scores - scores.max(axis=2, keepdims=True)).astype(np.float32)
    step = np.exp(moves).astype(np.float32)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    now = np.full_like(weight[:, 0], 1.0)
    for t in range(weight.shape[1]):
        now = (now @ step if t else now) * weight[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    pairs = np.zeros_like(step)
    for t in range(weight.shape[1] - 1, 0, -1):
        reach = back[:, t] * weight[:, t]
        reach /= reach.sum(axis=1, keepdims=True)
        back[:, t - 1] = reach @ step.T
        total = (ahead[:, t - 1] * back[:, t - 1]).sum(axis=1, keepdims=True)
        pairs += (ahead[:, t - 1] / total).T @ reach * step
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), pairs


@dataclass
class LanguageModel:
    """Feature and transition weights."""

    languages: list[str]
    table: np.ndarray
    moves: np.ndarray

    def word_scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The summed weights of each distinct word, scaled by its number of features."""
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32)
        size = np.diff(np.append(starts, len(rows)))[:, None]
        return np.add.reduceat(self.table[rows], starts, axis=0) / np.sqrt(size, dtype=np.float32)

    def label_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's words start, every word's language probabilities, and whether it has letters."""
        offsets, codes, words = word_pool(texts)
        if not len(codes):
            return offsets, np.zeros((0, len(self.languages))), np.zeros(0, bool)
        at, filled = chains(offsets)
        letters = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
        scores = self.word_scores(*word_features(words)) * letters[:, None]
        chances, _ = forward_backward(scores[codes[at]] * filled[:, :, None], self.moves)
        return offsets, chances[filled], letters[codes]


def learn(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit by gradient ascent on the likelihood of the labelled chains."""
    names = sorted(set(languages))
    offsets, codes, words = word_pool(pa.array(texts, pa.string()))
    model = LanguageModel(names, np.zeros((1 << TABLE_BITS, len(names)), np.float32), np.zeros((len(names), len(names)), np.float32))
    if len(names) < 2 or not len(codes):
        return model
    rows, starts = word_features(words)
    sizes = np.diff(np.append(starts, len(rows)))
    at, filled = chains(offsets)
    truth = np.repeat([names.index(x) for x in languages], -(-np.diff(offsets) // CHAIN))
    squares, moved = np.full_like(model.table, 1e-6), np.full_like(model.moves, 1e-6)
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        for part in np.array_split(random.permutation(len(at)), max(1, len(at) // 400)):
            own, place = np.unique(codes[at[part]], return_inverse=True)
            place = place.reshape(len(part), CHAIN)
            used = np.concatenate([rows[s : s + n] for s, n in zip(starts[own].tolist(), sizes[own].tolist())])
            begin = np.cumsum(sizes[own]) - sizes[own]
            scores = model.word_scores(used, begin)
            full = filled[part][:, :, None]
            chances, pairs = forward_backward(scores[place] * full, model.moves)
            right = np.eye(len(names), dtype=np.float32)[truth[part]]
            wrong = (right[:, None] - chances) * full / len(part)
            by_word = np.stack([np.bincount(place.ravel(), wrong[:, :, k].ravel(), len(own)) for k in range(len(names))], axis=1)
            spread = np.repeat(by_word / np.sqrt(sizes[own])[:, None], sizes[own], axis=0)
            touched, where = np.unique(used, return_inverse=True)
            slope = np.stack([np.bincount(where, spread[:, k], len(touched)) for k in range(len(names))], axis=1) - DECAY * model.table[touched]
            squares[touched] += slope**2
            model.table[touched] += RATE * slope / np.sqrt(squares[touched])
            slope = (np.diag(right.sum(axis=0)) * (CHAIN - 1) - pairs) / len(part) / CHAIN - 0.02 * model.moves
            moved += slope**2
            model.moves += 0.1 * slope / np.sqrt(moved)
    return model


def label_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(id, lang_pred, score) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            offsets, chances, letters = model.label_words(part.column("text"))
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))[letters]
            known = np.bincount(owner, minlength=part.num_rows)
            mean = np.stack([np.bincount(owner, chances[letters][:, k], part.num_rows) for k in range(len(model.languages))], axis=1)
            mean /= np.maximum(known, 1)[:, None]
            names = np.where(known > 0, np.array(model.languages, object)[mean.argmax(axis=1)], UNKNOWN)
            best = np.where(known > 0, np.clip(mean.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(best)], names=["id", "lang_pred", "score"])

    return docs.mapInArrow(run, "id long, lang_pred string, score double")


def labelled_sample(known: DataFrame) -> DataFrame:
    """(text, lang) of a bounded number of texts per language; ``known`` has (text, lang)."""
    known = known.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("digest", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("digest")
    ranked = known.select("lang", "digest").distinct().withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= SAMPLE_PER_LANGUAGE).drop("rank")
    # Two short columns of SAMPLE_PER_LANGUAGE rows per language, so the texts need no shuffle to meet them.
    texts = known.join(F.broadcast(chosen), ["lang", "digest"]).dropDuplicates(["lang", "digest"])
    apart = (F.length("text") - PIECE_CHARACTERS) / (SAMPLE_PIECES - 1)
    pieces = [F.substring("text", (apart * i).cast("int") + 1, F.lit(PIECE_CHARACTERS)) for i in range(SAMPLE_PIECES)]
    long = F.length("text") > SAMPLE_PIECES * PIECE_CHARACTERS
    return texts.select(F.when(long, F.concat_ws(" ", *pieces)).otherwise(F.col("text")).alias("text"), "lang")


def predict_language(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(doc_id, lang_pred, score) of every document, learned from ``known`` documents (text, lang)."""
    sample = labelled_sample(known.select(F.col(text).alias("text"), F.col(lang).alias("lang")))
    rows = sorted((r.lang, r.text) for r in sample.collect())
    model = learn([r[1] for r in rows], [r[0] for r in rows]) if rows else LanguageModel([UNKNOWN], np.zeros((1 << TABLE_BITS, 1), np.float32), np.zeros((1, 1), np.float32))
    return label_documents(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), model).withColumnRenamed("id", doc_id)
