"""Store token ids in compressed files from which single documents can be read.

Documents are dealt into ranges of ascending id. Each task writes one file:
independent zstandard frames, each with the ids of whole documents, and then a
seek table with every frame's sizes and checksum, in the published seekable
form of that format, so that plain zstandard tools can unpack a file too. Ids
take two bytes if the vocabulary allows it, else four, little end first.

The index tells where each document lies. It is committed as a table; a task
that runs again writes a new file, so the index never names a half-written one.

Readers fetch and unpack only the frames that hold the documents asked for and
compare each with its checksum. A null text is read as an empty one, which has
the closing id alone. Repeated document ids are stored one after another.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.byte_pairs import PairVocabulary, encode_texts
from ridelens.llm.shared_folders import open_folder
from ridelens.llm.text_batches import SLICE_BYTES, text_slices
from ridelens.storage import materialize

#: A frame is closed by the document that fills it up to this many bytes of ids.
FRAME_BYTES = 1 << 20
#: Bytes of ids that a reading task gets, about. The index is too small to be dealt out by its size.
TASK_BYTES = 32_000_000
#: Numbers that the seekable form prescribes: the table's frame, its end, and the flag for checksums.
TABLE_MAGIC, END_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

PLACES = "doc_id long, part long, file string, frame long, at long, n_tokens long, before long, width int"
TOKENS = "doc_id long, start long, n_tokens long, tokens binary"


def checksum(data: bytes) -> int:
    """The low half of the frame's XXH64 hash."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file of frames and its seek table."""

    def __init__(self, store: FileSystem, path: str) -> None:
        self.out, self.packer = store.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=1)
        self.entries: list[tuple[int, int, int]] = []

    def write(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), checksum(data)))

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(self.entries), CHECKSUMS, END_MAGIC))
        self.out.close()


class FrameReader:
    """Reads single frames of a file."""

    def __init__(self, store: FileSystem, path: str) -> None:
        self.source = store.open_input_file(path)
        size = self.source.size()
        frames, flags, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != END_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        length = frames * ENTRY.itemsize
        self.entries = np.frombuffer(self.source.read_at(length, size - 9 - length), ENTRY)
        self.starts = np.concatenate(([0], np.cumsum(self.entries["packed"].astype(np.int64))))
        self.path = path

    def read(self, frame: int) -> bytes:
        packed, size, expected = self.entries[frame].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.source.read_at(packed, int(self.starts[frame])), max_output_size=size)
        if checksum(data) != expected:
            raise ValueError(f"frame {frame} of {self.path} is damaged")
        return data

    def close(self) -> None:
        self.source.close()


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: PairVocabulary, closing_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all documents in ascending order of ``doc_id`` into ``folder`` and return the stored index.

    ``start`` counts the ids of all documents before one; ``frame`` and ``at``
    are its place in ``file``.
    """
    width = 2 if len(vocabulary.token_bytes) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, writer, before = f"{uuid.uuid4().hex}.tokens.zst", None, 0
        for part in text_slices(batches, "text", 2 * SLICE_BYTES):
            if writer is None:
                store.create_dir(root, recursive=True)
                writer = FrameWriter(store, f"{root}/{name}")
            encoded = encode_texts(vocabulary, part.column("text"))
            ends = encoded.offsets.to_numpy()[1:].astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), ends, closing_id).astype(f"<u{width}")
            sizes = np.diff(ends, prepend=0) + 1
            starts = np.cumsum(sizes) - sizes
            share = starts * width // FRAME_BYTES
            firsts = np.flatnonzero(np.diff(share, prepend=-1))  # the first document of each frame
            cuts = np.append(starts[firsts], len(ids))
            own = np.searchsorted(firsts, np.arange(len(sizes)), side="right") - 1
            frame = len(writer.entries) + own
            for a, b in zip(cuts[:-1], cuts[1:]):
                writer.write(ids[a:b].tobytes())
            n = len(sizes)
            columns = [
                part.column("doc_id"), np.full(n, TaskContext.get().partitionId()), pa.array([name] * n), frame, starts - cuts[own],
                sizes, before + starts, np.full(n, width, np.int32),
            ]
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in PLACES.split(", ")])
        if writer is not None:
            writer.close()

    ordered = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    places = materialize(ordered.mapInArrow(run, PLACES), "token-places")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = places.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    return places.join(materialize(files, "token-files"), "part").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "file", "frame", "at", "width"
    )


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents in ``index``, whole or filtered, as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, reader, frame, data = None, None, None, b""
        for batch in batches:
            tokens = []
            for file, number, at, n, width in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "at", "n_tokens", "width"))):
                if file != name:
                    if reader is not None:
                        reader.close()
                    name, reader, frame = file, FrameReader(store, f"{root}/{file}"), None
                if number != frame:
                    frame, data = number, reader.read(number)
                tokens.append(np.frombuffer(data, f"<u{width}", n, at * width).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(tokens, pa.binary())],
                names=["doc_id", "start", "n_tokens", "tokens"],
            )
        if reader is not None:
            reader.close()

    tasks = max(1, -(-(index.agg(F.sum(F.col("n_tokens") * F.col("width"))).first()[0] or 0) // TASK_BYTES))
    return index.repartitionByRange(tasks, "file", "frame").sortWithinPartitions("file", "frame", "at").mapInArrow(run, TOKENS)
