"""Pack tokenized documents into fixed-length training sequences, keeping their order.

Each task lays its documents end to end and cuts the stream into windows of at
most ``length`` tokens. Dynamic programming picks the cuts: a window costs its
padding plus a penalty for where it ends, none at the end of a document, a
little at the end of a sentence, more inside one. A monotone queue holds the
best earlier cut for every position, so the time is linear in the sentences.

The stream is planned in segments of bounded size; the tail after a segment's
last cut moves on to the next. A task's last window is cut into power-of-two
lengths, which need no padding. No data is shuffled. Null texts are read as
empty and hold only the closing token. Other columns are not read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.byte_pairs import PairVocabulary, encode_texts
from ridelens.llm.text_batches import text_slices

#: Tokens planned at once in a task.
SEGMENT = 4_000_000
#: Cost of a cut, in tokens of padding: after a sentence, and within a text that has no sentence end for STRETCH tokens.
SENTENCE_CUT, INNER_CUT, STRETCH = 8, 64, 256
SENTENCE_ENDS = ".!?…。！？।"

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def cut_candidates(ids: np.ndarray, doc_ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, from 0 on, and the penalty of each."""
    sentences = np.flatnonzero(closes[ids]) + 1
    known = np.union1d(np.concatenate(([0], sentences)), doc_ends)
    gaps = np.diff(known)
    long = np.flatnonzero(gaps > STRETCH)
    inner = np.concatenate([np.arange(known[i] + STRETCH, known[i + 1], STRETCH) for i in long]) if len(long) else np.zeros(0, np.int64)
    at = np.union1d(known, inner).astype(np.int64)
    cost = np.full(len(at), SENTENCE_CUT)
    cost[np.searchsorted(at, inner)] = INNER_CUT
    cost[np.searchsorted(at, doc_ends)] = 0
    cost[0] = 0
    return at, cost


def best_cuts(at: np.ndarray, cost: np.ndarray, length: int, last: bool) -> list[int]:
    """Cut positions of least padding and penalties, from 0 to the end (``last``) or to the best cut near it.

    With total(j) the least cost of a stream that ends at position j, total(j) + j
    is cost(j) + length plus its minimum over the earlier cuts within reach.
    """
    places, costs = at.tolist(), cost.tolist()
    reach: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # total + position, position, index; rising in both
    came, value = [0] * len(places), [0] * len(places)
    for j in range(1, len(places)):
        place = places[j]
        while reach[0][1] < place - length:
            reach.popleft()
        best = reach[0]
        came[j] = best[2]
        value[j] = here = best[0] + costs[j] + length
        while reach and reach[-1][0] >= here:
            reach.pop()
        reach.append((here, place, j))
    j = len(places) - 1
    if not last:
        near = [i for i in range(int(np.searchsorted(at, places[-1] - length, side="right")), len(places))]
        j = min(near, key=lambda i: (value[i] - places[i], -i))
    cuts = [places[j]]
    while j:
        j = came[j]
        cuts.append(places[j])
    return cuts[::-1]


def power_cuts(start: int, stop: int, length: int) -> list[int]:
    """Cuts that leave the last tokens in sequences of power-of-two lengths, longest first."""
    cuts = []
    while 0 < stop - start < length:
        start += 1 << ((stop - start).bit_length() - 1)
        cuts.append(start)
    return cuts[:-1]


class Packer:
    """Packs the documents of one task."""

    def __init__(self, length: int, closes: np.ndarray, first_sequence: int) -> None:
        self.length, self.closes, self.sequence = length, closes, first_sequence
        self.ids = np.zeros(0, np.int32)
        self.docs = self.begins = self.sizes = np.zeros(0, np.int64)  # begins: before 0 for a document already cut

    def add(self, docs: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append whole documents."""
        self.docs = np.concatenate((self.docs, docs))
        self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))

    def pieces(self, last: bool) -> pa.RecordBatch:
        """The pieces of all finished sequences; with ``last``, of everything."""
        cuts = best_cuts(*cut_candidates(self.ids, self.begins + self.sizes, self.closes), self.length, last)
        if last:
            cuts = cuts[:-1] + power_cuts(cuts[-2], cuts[-1], self.length) + cuts[-1:]
        windows, end = np.array(cuts), cuts[-1]
        begins = self.begins
        bounds = np.unique(np.concatenate((windows, begins[(begins > 0) & (begins < end)])))
        at, size = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(begins, at, side="right") - 1
        window = np.searchsorted(windows, at, side="right") - 1
        data = self.ids[:end].astype("<i4").tobytes()
        tokens = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), pa.py_buffer(data)])
        out = pa.RecordBatch.from_arrays(
            [pa.array(x) if isinstance(x, np.ndarray) else x for x in (
                self.docs[doc], at - begins[doc], size, tokens, self.sizes[doc], self.sequence + window, at - windows[window])],
            names=[c.split()[0] for c in PIECES.split(", ")],
        )
        self.sequence += len(windows) - 1
        open_docs = begins + self.sizes > end
        self.docs, self.begins, self.sizes = self.docs[open_docs], begins[open_docs] - end, self.sizes[open_docs]
        self.ids = self.ids[end:]
        return out


def pack(
    docs: DataFrame, vocabulary: PairVocabulary, closing_id: int, length: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: its tokens (little-endian 32-bit ids) and its place in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. Every document ends with ``closing_id``.
    """
    ends = tuple(c.encode() for c in SENTENCE_ENDS)
    closes = np.array([t.endswith(ends) for t in vocabulary.token_bytes])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, closes, TaskContext.get().partitionId() << 32)
        for part in text_slices(batches):
            tokens = encode_texts(vocabulary, part.column("text"))
            ends = tokens.offsets.to_numpy()[1:].astype(np.int64)
            sizes = np.diff(ends, prepend=0) + 1
            packer.add(part.column("doc_id").to_numpy(zero_copy_only=False), np.insert(tokens.values.to_numpy(), ends, closing_id), sizes)
            if len(packer.ids) >= SEGMENT:
                yield packer.pieces(last=False)
        if len(packer.ids):
            yield packer.pieces(last=True)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES)
