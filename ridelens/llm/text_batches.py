"""Arrow helpers shared by the text operators: bounded batches, word pools and ragged gathers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task. A single longer text is handled alone, whole.
SLICE_BYTES = 8_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``size`` bytes of text; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Offsets of each list in ``lists.flatten()``, starting at 0."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.concatenate(([0], np.cumsum(lengths)))


def word_pool(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Split texts at white space: (offsets of each text's words, a code per word, the distinct words by code)."""
    lists = pc.utf8_split_whitespace(texts)
    words = lists.flatten()
    offsets = list_offsets(lists)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not filled.all():  # white space at either end of a text leaves an empty word
        offsets = np.concatenate(([0], np.cumsum(filled)))[offsets]
        words = words.filter(pa.array(filled))
    coded = words.dictionary_encode()
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def string_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all strings in one array, and where each starts."""
    strings = pa.concat_arrays([strings])
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = strings.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def gather_lists(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The concatenated lists of ``rows``, where list i is ``values[offsets[i]:offsets[i + 1]]``."""
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
    return lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data, offsets = string_bytes(strings)
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.uint64)
    if len(data):
        place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        filled = lengths > 0
        out[filled] = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[place], offsets[:-1][filled])
    return mix(out + lengths.astype(np.uint64))
