"""Token files: exact round trips, reading single documents, and damaged frames."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm import jobs, token_files

END = 1


def stored(spark, folder):
    # Texts made up for the test; ids are out of order and one is there twice.
    texts = {7: "One two, three.", 3: None, 12: "", 5: 'Quotes " and ids " of the end token', 900: "long words " * 30_000, 4: "é 漢字 <|endoftext|>"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(7, "One two, three.", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    return texts, token_files.write_tokens(table, folder, jobs.vocabulary(jobs.WORD_VOCABULARY), END)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    texts, index = stored(spark, f"{scratch}/tokens")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))
    got = token_files.read_tokens(index, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [3, 4, 5, 7, 7, 12, 900]
    start = 0
    for r in got:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, END]
        assert (r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    one = token_files.read_tokens(index.where(F.col("doc_id") == 12), f"{scratch}/tokens").collect()
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in one] == [[END]]
    assert token_files.read_tokens(index.limit(0), f"{scratch}/tokens").collect() == []


def test_files_unpack_with_plain_zstandard(spark, scratch):
    _, index = stored(spark, f"{scratch}/tokens")
    held = 0
    for path in glob.glob(f"{scratch}/tokens/*.zst"):
        with open(path, "rb") as f:
            held += len(zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read())
    assert held == 2 * index.agg(F.sum("n_tokens")).first()[0]


def test_damage_is_found(spark, scratch):
    _, index = stored(spark, f"{scratch}/tokens")
    for path in glob.glob(f"{scratch}/tokens/*.zst"):
        with open(path, "r+b") as f:  # deliberately damage the first frame's checksum in the seek table
            f.seek(-9, os.SEEK_END)
            frames = int.from_bytes(f.read(4), "little")
            f.seek(-9 - 12 * frames + 8, os.SEEK_END)
            f.write(b"\0\0\0\0")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_tokens(index, f"{scratch}/tokens").collect()


def test_empty_table(spark, scratch):
    table = spark.createDataFrame([], "doc_id long, text string")
    index = token_files.write_tokens(table, f"{scratch}/tokens", jobs.vocabulary(jobs.WORD_VOCABULARY), END)
    assert token_files.read_tokens(index, f"{scratch}/tokens").collect() == []
