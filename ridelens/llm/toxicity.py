"""Score documents for abusive language with a learned lexicon.

The lexicon holds words and word stems that labelled abusive documents use and
others don't, each with its share of abusive uses. Its entries form a trie, and
words are matched against the trie and the Levenshtein automata of its terms at
once: a state is the set of trie nodes that a word's letters can reach with up
to one edit. A stem matches as soon as the first letters of a word reach it.
States and steps are worked out when first met and then reused. Misspelled forms
that harmless labelled texts hold don't count.

A match is evidence by how rarely as long a harmless text would hold it by
chance. It is weighed by its context: within quotation marks or shortly after a
word of reporting it counts little. A document's score adds the evidence to the
odds of abuse. Texts without matches, empty and null ones included, get a low
base score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text_batches import text_slices, word_pool
from ridelens.storage import materialize

#: Labelled documents that the lexicon is learned from, at most. Their words bound the size of the lexicon.
LABELLED = 20_000
#: An entry occurs in so many abusive documents at least, and mostly there.
LEAST_USES, LEAST_PRECISION, STEM_PRECISION = 4, 0.9, 0.6
#: Letters of a stem, and how many words an abusive stem has at least.
STEM_LETTERS, STEM_WORDS = (3, 4, 5, 6, 7, 8), 5
FUZZY_LETTERS = 5  # shorter words and stems must match exactly
WINDOW, QUOTED, MISSPELLED = 6, 0.2, 0.6
#: Matches that an abusive document has, about; the odds of abuse before any evidence; the score without a match.
MATCHES, PRIOR_ODDS, BASE_SCORE, REJECT = 2.0, 0.1, 0.02, 0.3
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¿¡。"
QUOTES = r'["\x{201c}\x{201d}\x{201e}\x{ab}\x{bb}]'
REPORTING = ["said", "says", "wrote", "writes", "quoted", "quote", "called", "word", "term", "slur"]


class LexiconAutomaton:
    """The trie of the lexicon read with up to one edit."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], harmless: set[str], rare: float, near: dict[str, float] | None = None) -> None:
        """``words`` and ``stems`` have each entry's share among the words of harmless texts, ``rare`` is that of a word never seen there.

        ``near`` has the share of words that only look like an entry, ``rare`` by default.
        """
        self.near = near or {}
        self.words, self.stems, self.harmless, self.rare = words, stems, harmless, rare
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.stem_ends: dict[int, str] = {}
        for word in (*words, *stems):
            node = 0
            for c in word:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                node = self.next[node][c]
            if word in words:
                self.ends[node] = word
            if word in stems:
                self.stem_ends[node] = word
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.reached: list[set[str]] = []  # the stems in each state that may be misspelled
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits so far), with missing letters followed."""
        full = nodes | {(m, 1) for n, e in nodes if not e for m in self.next[n].values()}
        key = frozenset(full)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            stems = {self.stem_ends[n] for n, _ in key if n in self.stem_ends}
            self.reached.append({s for s in stems if len(s) >= FUZZY_LETTERS})
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        out = set()
        for node, edits in self.sets[state]:
            if c in self.next[node]:
                out.add((self.next[node][c], edits))
            if not edits:
                out.add((node, 1))  # an added letter
                out |= {(m, 1) for m in self.next[node].values()}  # a changed letter
        self.steps[state][c] = new = self._state(out)
        return new

    def lookalikes(self, word: str) -> list[str]:
        """Lexicon words within one edit of ``word``, and stems within one edit of its first letters."""
        state, stems = self.start, set()
        for c in word:
            state = self.steps[state][c] if c in self.steps[state] else self._step(state, c)
            stems |= self.reached[state]
            if not self.sets[state]:
                break
        return sorted({self.ends[n] for n, _ in self.sets[state] if self.ends[n]} | stems)

    def match(self, word: str) -> tuple[float, float]:
        """The share of a match among harmless words and how much it counts; (0, 0) without a match."""
        if word in self.words:
            return self.words[word], 1.0
        stems = [self.stems[word[:n]] for n in STEM_LETTERS if n < len(word) and word[:n] in self.stems]
        if stems:
            return min(stems), 1.0
        if len(word) >= FUZZY_LETTERS and word not in self.harmless and (found := self.lookalikes(word)):
            return max(self.near.get(entry, self.rare) for entry in found), MISSPELLED
        return 0.0, 0.0


def plain_words(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_trim(pc.utf8_lower(words), MARKS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many abusive and other documents each word (``letters`` is 0) and each start of words occurs."""
    for part in text_slices(batches):
        offsets, codes, words = word_pool(part.column("text"))
        coded = plain_words(words).dictionary_encode()
        codes, size = coded.indices.to_numpy(zero_copy_only=False)[codes].astype(np.int64), len(coded.dictionary)
        if not size:
            continue
        pairs = np.unique(np.repeat(np.arange(part.num_rows), np.diff(offsets)) * size + codes)
        text, word = pairs // size, pairs % size
        abusive = part.column("toxic").to_numpy(zero_copy_only=False) == 1
        lengths = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)
        for n in (0, *STEM_LETTERS):
            starts = pc.utf8_slice_codeunits(coded.dictionary, 0, n or None).dictionary_encode()
            size, longer = len(starts.dictionary), (lengths[word] > n) | (n == 0)
            pairs = np.unique(text[longer] * size + starts.indices.to_numpy(zero_copy_only=False)[word[longer]])
            toxic = abusive[pairs // size]
            counts = [np.bincount((pairs % size)[m], minlength=size) for m in (toxic, ~toxic)]
            letters = pa.array(np.full(size, n, np.int32))
            yield pa.RecordBatch.from_arrays([starts.dictionary, letters, *map(pa.array, counts)], names=["word", "letters", "toxic", "other"])


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> LexiconAutomaton:
    """The lexicon of a sample of labelled documents; ``labels`` has (id, toxic) of those that may be learned from."""
    chosen = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(LABELLED)
    texts = docs.join(F.broadcast(chosen), "id").select("text", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["text"])
    texts = materialize(texts, "labelled-texts")
    other_words = F.sum(F.when(F.col("toxic") == 1, 0).otherwise(F.size(F.split("text", r"\s+"))))
    abusive, size, documents = texts.agg(F.count_if(F.col("toxic") == 1), other_words, F.count("*")).first()
    size, usual = max(size or 0, 1), (abusive + 0.5) / (documents + 1)
    every = texts.mapInArrow(_count_words, "word string, letters int, toxic long, other long").where("word <> '' AND toxic + other > 0")
    every = materialize(every.groupBy("word", "letters").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "word-counts")
    counts = every.where("letters = 0").drop("letters")

    spread: dict[str, float] = {}  # the part of the texts in each entry's language

    def entries(table: DataFrame, precision: float) -> dict[str, float]:
        """The telling words or stems with their share among harmless words.

        ``toxic`` and ``other`` count uses, ``abusive`` and ``texts`` documents.

        An entry's uses are so clearly abusive that chance would lead to less than
        one such entry in the whole table (by Chernoff's bound), so rare entries
        are found as well, and more of them with more labels. An entry belongs to
        one language, whose part of the texts shows in how many of the abusive
        documents use the entry. A stem gives way to a longer one that has most of
        its abusive uses.
        """
        table = table.where(F.col("texts") >= LEAST_USES)
        share = F.col("abusive") / F.col("texts")
        surprise = share * F.ln(share / usual) + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - usual))).otherwise(0.0)
        clear = (share > usual) & (F.col("texts") * surprise >= np.log(max(table.count(), 1)).item())
        telling = table.where((F.col("abusive") >= LEAST_USES) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("other"))) & clear)
        found = {r[0]: r[1:] for r in telling.select("word", "toxic", "other").collect()}
        longer = {w[:n] for w, (toxic, _) in found.items() for n in STEM_LETTERS if n < len(w) and w[:n] in found and toxic >= 0.8 * found[w[:n]][0]}
        spread.update({w: min(1.0, toxic / abusive / MATCHES) for w, (toxic, _) in found.items()})
        return {w: (other + 0.5) / size / spread[w] for w, (_, other) in found.items() if w not in longer}

    start = F.when(F.length("word") > F.col("n"), F.expr("substr(word, 1, n)"))
    stems = counts.select("*", F.explode(F.array(*map(F.lit, STEM_LETTERS))).alias("n")).select(start.alias("word"), "toxic", "other")
    stems = stems.where("word IS NOT NULL").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count_if(F.col("toxic") > F.col("other")).alias("words")
    )
    texts_with = every.where("letters > 0").select("word", F.col("toxic").alias("abusive"), (F.col("toxic") + F.col("other")).alias("texts"))
    stems = entries(stems.where(F.col("words") >= STEM_WORDS).join(texts_with, "word"), STEM_PRECISION)
    words = entries(counts.withColumns({"abusive": F.col("toxic"), "texts": F.col("toxic") + F.col("other")}), LEAST_PRECISION)
    words = {w: p for w, p in words.items() if not any(w[:n] in stems for n in STEM_LETTERS if n < len(w))}
    bare = LexiconAutomaton(words, stems, set(), 0.5 / size)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [bare.lookalikes(w) if bare.match(w)[1] == MISSPELLED else [] for w in b.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("word"), b.column("other"), pa.array(found, pa.list_(pa.string()))], names=["word", "other", "entries"])

    alike = counts.where("other > 0").mapInArrow(near, "word string, other long, entries array<string>").where(F.size("entries") > 0)
    alike = materialize(alike, "lookalikes")
    harmless = {r[0] for r in alike.select("word").collect()}
    # Words seen once are about as frequent as all those never seen, which nothing but their letters can tell from abuse.
    unknown = F.when(F.col("other") == 1, 1).otherwise(0)
    shares = alike.select(F.explode("entries").alias("entry"), unknown.alias("n")).groupBy("entry").agg(F.sum("n")).collect()
    return LexiconAutomaton(words, stems, harmless, 0.5 / size, {entry: (n + 0.5) / size / spread[entry] for entry, n in shares})


def score(docs: DataFrame, lexicon: LexiconAutomaton) -> DataFrame:
    """(id, score) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            offsets, codes, words = word_pool(part.column("text"))
            plain = plain_words(words)
            coded = plain.dictionary_encode()
            share, weight = np.array([lexicon.match(w) for w in coded.dictionary.to_pylist()] or [(0.0, 0.0)]).T
            if not len(codes):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.full(part.num_rows, BASE_SCORE))], names=["id", "score"])
                continue
            kinds = coded.indices.to_numpy(zero_copy_only=False)[codes]
            hits = np.flatnonzero(weight[kinds] > 0)
            owner = np.searchsorted(offsets, hits, side="right") - 1
            quotes = pc.count_substring_regex(words, QUOTES).to_numpy(zero_copy_only=False)
            reports = pc.is_in(plain, pa.array(REPORTING)).to_numpy(zero_copy_only=False)
            left, right, told = (np.zeros(len(hits), bool) for _ in range(3))
            for step in range(-WINDOW, WINDOW + 1):
                at = np.clip(hits + step, offsets[owner], offsets[owner + 1] - 1)
                inside = at == hits + step
                mark = inside & (quotes[codes[at]] > 0)
                left |= mark & (step <= 0)
                right |= mark & (step >= 0)
                told |= inside & (step < 0) & reports[codes[at]]
            chance = share[kinds[hits]] * np.diff(offsets)[owner]  # matches that a harmless text of this length has
            gain = np.log1p(MATCHES / np.maximum(chance, 1e-300)) * weight[kinds[hits]] * np.where((left & right) | told, QUOTED, 1.0)
            odds = np.bincount(owner, gain, part.num_rows) - MATCHES + np.log(PRIOR_ODDS)
            found = np.where(np.bincount(owner, minlength=part.num_rows) > 0, 1 / (1 + np.exp(-odds)), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.maximum(found, BASE_SCORE))], names=["id", "score"])

    return docs.mapInArrow(run, "id long, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """(doc_id, score) of every document, learned from ``labels`` (doc_id, toxic 0 or 1)."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    lexicon = learn_lexicon(docs, labels.select(F.col(doc_id).cast("long").alias("id"), F.col(label).alias("toxic")))
    return score(docs, lexicon).withColumnRenamed("id", doc_id)
