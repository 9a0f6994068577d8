"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Encoding works on all distinct pre-tokens of a batch at once through a pair
occurrence index: every adjacent symbol pair that the vocabulary can merge
maps to all its positions. Active merge ranks are applied in ascending order,
each to all its positions together, and the lists of the neighbouring pairs
are updated. A text's ids are then gathered from its pre-tokens, so the cost
of merging follows the distinct words, not the words.

Null texts are read as empty; an empty text has no ids. Strings of the
vocabulary's special tokens inside a text become their ids, as in the
tokenizers library. Columns other than the named ones pass through.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.llm.text_batches import gather_lists, list_offsets, string_bytes, text_slices

#: Unicode white space, as a character class without its brackets.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: How vocabularies of lower-case words with marked ends cut a text; white space is dropped.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: A single space between two other characters: pre-tokens never cross it.
CUT = regex.compile(rf"(?<=[^{SPACE}])(?= [^{SPACE}])")
#: Texts with white space next to a space, or at an end, are cut with CUT; all others at every space.
UNEVEN = r"^[\s\pZ\x0b\x{85}]|[\s\pZ\x0b\x{85}] | [\s\pZ\x0b\x{85}]|[\s\pZ\x0b\x{85}]$"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@dataclass(frozen=True)
class PairVocabulary:
    """Merges and token bytes of a vocabulary, as arrays small enough to send to every task."""

    first: np.ndarray  # id of each byte
    last: np.ndarray  # id of each byte that ends a pre-token
    keys: np.ndarray  # sorted pair keys, left id * size + right id
    key_ranks: np.ndarray
    left: np.ndarray  # by rank
    right: np.ndarray
    merged: np.ndarray
    token_bytes: tuple[bytes, ...]
    special: tuple[tuple[str, int], ...]
    marks_ends: bool  # a vocabulary of lower-case words, whose last symbol carries a mark

    @classmethod
    def from_file(cls, path: str) -> PairVocabulary:
        """Read a vocabulary in the tokenizers library's JSON format."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"].get("end_of_word_suffix") or ""
        chars = byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int32) for i in (0, 1))
        merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        special = tuple((t["content"], t["id"]) for t in spec["added_tokens"])
        size = max([*vocab.values(), *(i for _, i in special)]) + 1
        keys = left.astype(np.int64) * size + right
        order = np.argsort(keys)
        value = {c: bytes([b]) for b, c in enumerate(chars)}
        names = {i: t for t, i in vocab.items()}
        texts = dict((i, t.encode()) for t, i in special)
        plain = lambda i: names.get(i, "").removesuffix(suffix) if suffix else names.get(i, "")
        tokens = tuple(texts.get(i) or b"".join(value.get(c, c.encode()) for c in plain(i)) for i in range(size))
        return cls(
            np.array([vocab[c] for c in chars], np.int32), np.array([vocab[c + suffix] for c in chars], np.int32),
            keys[order], order.astype(np.int32), left, right, merged, tokens, special, bool(suffix),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, or -1."""
        key = left.astype(np.int64) * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.key_ranks[at], -1)


class PairIndex:
    """Positions of every mergeable pair, by merge rank."""

    def __init__(self) -> None:
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, starts: np.ndarray) -> None:
        """Add pairs that start at ``starts``; ``ranks`` is sorted."""
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in self.positions:
                self.positions[rank].append(starts[a:b])
            else:
                self.positions[rank] = [starts[a:b]]
                heapq.heappush(self.active, rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest active rank with all its positions in order."""
        rank = heapq.heappop(self.active)
        parts = self.positions.pop(rank)
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def merge_words(vocabulary: PairVocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many non-empty words at once, with the offsets of each word's ids."""
    n, ends = len(data), offsets[1:] - 1
    symbol = np.full(n + 1, -1, np.int32)  # the spare last entry is beyond every word
    symbol[:n] = vocabulary.first[data]
    symbol[ends] = vocabulary.last[data[ends]]
    after = np.arange(1, n + 2, dtype=np.int32)
    after[ends], after[n] = n, n
    before = np.arange(-1, n, dtype=np.int32)
    before[offsets[:-1]] = n

    small = np.concatenate((vocabulary.first, vocabulary.last))
    table = vocabulary.ranks(np.repeat(vocabulary.first, 512), np.tile(small, 256)).astype(np.int32).reshape(256, 512)
    is_last = np.zeros(n, np.int16)
    is_last[ends] = 256
    rank = np.full(n, -1, np.int32)
    rank[:-1] = table[data[:-1], data[1:] + is_last[1:]]
    rank[ends] = -1
    starts = np.flatnonzero(rank >= 0).astype(np.int32)
    order = np.argsort(rank[starts].astype(np.uint16 if len(vocabulary.merged) < 65536 else np.int32), kind="stable")
    index = PairIndex()
    if len(starts):
        index.add(rank[starts][order], starts[order])

    while index.active:
        r, at = index.pop()
        a, b = vocabulary.left[r], vocabulary.right[r]
        at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
        if a == b and len(at) > 1:  # in a run of equal symbols every second pair merges
            place = np.arange(len(at))
            follows = np.concatenate(([False], at[1:] == after[at[:-1]]))
            at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        nxt = after[gone]
        symbol[at], symbol[gone] = vocabulary.merged[r], -2
        after[at], before[nxt] = nxt, at
        changed = np.concatenate((before[at], at))
        new = vocabulary.ranks(symbol[changed], symbol[after[changed]])
        keep = new >= 0
        if keep.any():
            key = np.unique(new[keep].astype(np.int64) * (n + 1) + changed[keep])
            index.add(key // (n + 1), (key % (n + 1)).astype(np.int32))
    alive = symbol[:n] >= 0
    return symbol[:n][alive], np.concatenate(([0], np.cumsum(alive)))[offsets]


def encode_pool(vocabulary: PairVocabulary, words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of pool entries given as lists of pre-tokens, with the offsets of each entry's ids."""
    flat = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
    if not len(flat):
        return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
    ids, starts = merge_words(vocabulary, *string_bytes(flat.dictionary))
    codes = flat.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(np.diff(starts)[codes])))
    bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))))
    return gather_lists(ids, starts, codes), ends[bounds]


def word_tokens(chunk: str) -> list[str]:
    """Lower-case pre-tokens of a chunk of text. Letters are lowered one by one, so a final sigma stays as inside a word."""
    return WORD.findall((chunk if chunk.isascii() else normalize("NFC", chunk).replace("\u03a3", "\u03c3")).lower())


def _cut_uneven(text: str, special: regex.Pattern | None) -> list[str]:
    """Cut a text so that no pre-token crosses a cut; special tokens stand alone."""
    parts = special.split(text) if special else [text]
    return [c for i, part in enumerate(parts) if part for c in ([part] if i % 2 else CUT.split(part))]


def encode_texts(vocabulary: PairVocabulary, texts: pa.StringArray) -> pa.ListArray:
    """Token ids of each text, as the tokenizers library encodes it without adding special tokens."""
    special = regex.compile("(" + "|".join(regex.escape(t) for t, _ in vocabulary.special) + ")") if vocabulary.special else None
    odd = pc.match_substring_regex(texts, "^$" if vocabulary.marks_ends else UNEVEN)
    for token, _ in vocabulary.special:
        odd = pc.or_(odd, pc.match_substring(texts, token))
    chunks = pc.split_pattern(pc.if_else(odd, "", texts), " ")
    coded = chunks.flatten().dictionary_encode()
    offsets, codes, size = list_offsets(chunks), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)
    plain = coded.dictionary.to_pylist()
    if not vocabulary.marks_ends:
        codes += size  # the same chunk after a space
        codes[offsets[:-1]] -= size
    del chunks, coded
    rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    if len(rows):
        seen: dict[str, int] = {}
        lists = [[seen.setdefault(c, len(seen)) for c in _cut_uneven(t, special)] for t in texts.take(pa.array(rows)).to_pylist()]
        own = dict(zip(rows.tolist(), lists))
        parts = [np.array(own[i], np.int64) + 2 * size if i in own else codes[offsets[i] : offsets[i + 1]] for i in range(len(texts))]
        codes, offsets = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        uneven = list(seen)
    held = np.zeros(codes.max(initial=-1) + 1, bool)
    held[codes] = True
    used, codes = np.flatnonzero(held), (np.cumsum(held, dtype=np.int32) - 1)[codes]
    names, cut = dict(vocabulary.special), word_tokens if vocabulary.marks_ends else PRE_TOKEN.findall
    entries = [plain[i] if i < size else " " + plain[i - size] if i < 2 * size else uneven[i - 2 * size] for i in used.tolist()]
    ids, starts = encode_pool(vocabulary, [[] if e in names else cut(e) for e in entries])
    for i in [i for i, e in enumerate(entries) if e in names]:
        ids = np.insert(ids, starts[i], names[entries[i]])
        starts[i + 1 :] += 1
    ends = np.concatenate(([0], np.cumsum(np.diff(starts)[codes])))
    return pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(gather_lists(ids.astype(np.int32), starts, codes)))


def encode(docs: DataFrame, vocabulary: PairVocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it, as an array column named ``ids``."""
    kept = [f for f in docs.schema.fields if f.name not in (text, ids)]
    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            tokens = encode_texts(vocabulary, part.column(text))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), tokens.cast(arrow.field(ids).type)], schema=arrow)

    return docs.select(*(f"`{n}`" for n in names), text).mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: PairVocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that each array of token ids stands for; bytes that aren't UTF-8 become U+FFFD."""
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = T.StructType([*kept, T.StructField(text, T.StringType(), False)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary.token_bytes, pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists = pc.fill_null(part.column(ids), pa.scalar([], part.column(ids).type)) if part.column(ids).null_count else part.column(ids)
                whole = pa.ListArray.from_arrays(pa.array(list_offsets(lists).astype(np.int32)), tokens.take(lists.flatten()))
                joined = pc.binary_join(whole, b"")
                try:
                    texts = joined.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), texts], schema=arrow)

    return docs.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)
