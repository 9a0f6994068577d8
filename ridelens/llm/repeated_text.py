"""Remove passages that occurred before, in the same or another document.

Lines are cut into sentences, and each sentence is normalised (lower case,
white space and surrounding punctuation dropped) and hashed. From every sentence
on, and up to every sentence, the fewest that have ``LEAST_WORDS`` words together
form a stretch. Over all documents the occurrence of a stretch with the smallest
(id, text, place) stays; the sentences of the others are removed. So only what
stood together before is cut, and the first occurrence of every sentence stays.

The removed spans keep their offsets in the original text, in code points, and
name the earliest document that held them. A span ends where that document or
the order of its sentences changes.

Null and empty texts have no sentences and stay as they are, and so do documents
without an id. Rows with the same id and text count as one document and are cut
alike; different texts under one id are different documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text_batches import hash_strings, mix, text_slices, word_pool
from ridelens.storage import materialize

LEAST_WORDS = 25
BASE = 0x9E3779B97F4A7C15  # of the polynomial that hashes a stretch
LINE = "\x01"  # stands for a line break among the words
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¿¡。"
SENTENCE_END = rf"[.!?\x{{2026}}\x{{3002}}][{re.escape(MARKS)}]*$"  # whatever marks follow, as hashes leave them out too


def sentences(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's sentences start, the hash of every sentence, and its number of words."""
    marked = pc.replace_substring(pc.replace_substring(texts, LINE, "?"), "\n", f" {LINE} ")
    offsets, codes, words = word_pool(marked)
    is_line = pc.equal(words, LINE).to_numpy(zero_copy_only=False)[codes]
    ends = pc.match_substring_regex(words, SENTENCE_END).to_numpy(zero_copy_only=False)[codes]
    ends[:-1] |= is_line[1:]
    offsets = np.concatenate(([0], np.cumsum(~is_line)))[offsets]
    hashes, ends = hash_strings(pc.utf8_trim(pc.utf8_lower(words), MARKS))[codes][~is_line], ends[~is_line]
    if not len(hashes):
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    starts = np.concatenate(([0], np.flatnonzero(ends[:-1]) + 1))
    sizes = np.diff(np.append(starts, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(starts, sizes)
    whole = np.add.reduceat(mix(hashes + mix(place.astype(np.uint64))), starts)
    return np.searchsorted(starts, offsets), whole.view(np.int64), sizes


def stretches(offsets: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last + 1 sentence of every stretch, ordered by the first, and its hash."""
    n, words = len(sizes), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    if not n:
        return (np.zeros(0, np.int64),) * 3
    text, each = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), np.arange(n)
    stop = np.searchsorted(words, words[:-1] + LEAST_WORDS)
    start = np.searchsorted(words, words[1:] - LEAST_WORDS, side="right") - 1
    ahead, back = stop <= offsets[1:][text], start >= offsets[:-1][text]
    found = np.unique(np.concatenate((each[ahead] * (n + 1) + stop[ahead], start[back] * (n + 1) + each[back] + 1)))
    start, stop = found // (n + 1), found % (n + 1)
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * np.cumprod(up))))
    return start, stop, mix((total[stop] - total[start]) * np.cumprod(down)[start]).view(np.int64)


def stretch_table(docs: DataFrame) -> DataFrame:
    """(id, version, the hashes, first sentences and numbers of sentences of its stretches)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            offsets, hashes, sizes = sentences(part.column("text"))
            start, stop, whole = stretches(offsets, hashes, sizes)
            at = np.searchsorted(start, offsets)
            place = start - np.repeat(offsets[:-1], np.diff(at))
            columns = (whole, place.astype(np.int32), (stop - start).astype(np.int32))
            lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x)) for x in columns]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("version"), *lists], names=["id", "version", "hash", "place", "count"])

    return docs.mapInArrow(run, "id long, version long, hash array<long>, place array<int>, count array<int>")


def removed_runs(repeats: list[dict]) -> list[tuple[int, int, int]]:
    """Runs (first sentence, last + 1, earliest document with it) that the repeated stretches of a text cover."""
    place, count, kept_id, kept_place = (np.array([r[k] for r in repeats], np.int64) for k in ("place", "count", "kept_id", "kept_place"))
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place, kept_id, kept_place = (np.repeat(x, count) for x in (place, kept_id, kept_place))
    place, kept_place = place + step, kept_place + step
    order = np.lexsort((kept_place, kept_id, place))
    place, kept_id, kept_place = place[order], kept_id[order], kept_place[order]
    first = np.append(True, place[1:] != place[:-1])
    place, kept_id, kept_place = place[first], kept_id[first], kept_place[first]
    moved = np.diff(kept_place)
    breaks = np.flatnonzero((np.diff(place) > 1) | (kept_id[1:] != kept_id[:-1]) | (moved < 0) | (moved > 1)) + 1
    starts, lasts = np.append(0, breaks), np.append(breaks, len(place)) - 1
    return list(zip(place[starts].tolist(), (place[lasts] + 1).tolist(), kept_id[starts].tolist()))


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop, in code points."""
    points, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
    space = pc.utf8_is_space(pa.array(map(chr, points.tolist()), pa.string())).to_numpy(zero_copy_only=False)[codes]
    edges = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        offsets, _, sizes = sentences(part.column("text"))
        rows = []
        for i, row in enumerate(part.to_pylist()):
            (starts, stops), text = word_places(row["text"]), row["text"]
            ends = np.concatenate(([0], np.cumsum(sizes[offsets[i] : offsets[i + 1]])))
            spans = [(int(starts[ends[a]]), int(stops[ends[b] - 1]), kept) for a, b, kept in removed_runs(row["repeats"])]
            froms = [0, *(s[1] for s in spans)]
            left = [text[p : s[0]] for p, s in zip(froms, spans)] + [text[froms[-1] :]]
            removed = [dict(zip(("start", "stop", "kept_id"), s)) for s in spans]
            rows.append({"id": row["id"], "version": row["version"], "text": "".join(left).strip(), "removed": removed})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kept_id", pa.int64())])
        schema = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("text", pa.string()), ("removed", pa.list_(span))])
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _shortened(docs: DataFrame) -> DataFrame:
    """(id, version, text, removed) of the rows of ``docs`` (id, version, text) that lose a passage."""
    table = materialize(stretch_table(docs), "stretches")
    each = table.select("id", "version", F.inline(F.arrays_zip("hash", "place", "count")))
    rank = F.struct("id", "version", "place")
    first = each.groupBy("hash").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first <> last")
    # Stored first, so that the join reads plain shuffled rows on both sides and Spark can split those of a very common stretch.
    first = materialize(first.select("hash", "first"), "repeated-stretches")
    found = each.join(first, "hash").where(rank != F.col("first"))
    repeat = F.struct("place", "count", F.col("first.id").alias("kept_id"), F.col("first.place").alias("kept_place"))
    found = materialize(found.groupBy("id", "version").agg(F.collect_set(repeat).alias("repeats")), "repeats")
    spans = "removed array<struct<start:int,stop:int,kept_id:long>>"
    return docs.join(found, ["id", "version"]).mapInArrow(_cut, f"id long, version long, text string, {spans}")


def shortened_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that lose a passage: id, the text left, and each removed span with the earliest document that held it."""
    row = docs.select(F.struct("*").alias("row")).select(*_keys(doc_id, text))
    return _shortened(row.where("id IS NOT NULL")).select(F.col("id").alias(doc_id), F.col("text").alias(text), "removed")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with their columns, less the passages that occurred before."""
    rows = docs.select(F.struct("*").alias("row"))  # so no column's name can clash
    left = materialize(_shortened(rows.select(*_keys(doc_id, text)).where("id IS NOT NULL")).select("id", "version", "text"), "shortened")
    left = left.dropDuplicates(["id", "version"]).withColumnRenamed("text", "left")
    joined = rows.select("row", *_keys(doc_id, text)).join(left, ["id", "version"], "left")
    return joined.select(*((F.coalesce("left", "text") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))


def _keys(doc_id: str, text: str) -> list[Column]:
    """The id, a hash that tells the texts of one id apart, and the text of each ``row``."""
    own = F.col("row").getField(text)
    return [F.col("row").getField(doc_id).cast("long").alias("id"), F.xxhash64(own).alias("version"), own.alias("text")]
