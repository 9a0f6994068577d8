"""Vector codes against exhaustive rounds, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<double>, label string, code int"


def exhaustive(ids, matrix):
    """Codes, errors and codebooks when every entry is tried for every part."""
    whole = np.floor(4096 * matrix[np.argsort(ids, kind="stable")]).astype(np.int64).reshape(len(ids), v.PARTS, -1)
    entries = whole[: v.ENTRIES].swapaxes(0, 1).copy()
    for turn in range(v.ROUNDS + 1):
        apart = ((whole[:, :, None] - entries[None]) ** 2).sum(axis=-1)
        codes = apart.argmin(axis=2)
        if turn < v.ROUNDS:
            for p in range(v.PARTS):
                for k in set(codes[:, p].tolist()):
                    own = whole[codes[:, p] == k, p]
                    entries[p, k] = own.sum(axis=0) // len(own)
    return codes, apart.min(axis=2).sum(axis=1), entries


def test_codes_equal_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    matrix = np.concatenate([rng.normal(size=(400, 16)), rng.integers(-1, 2, size=(300, 16)), np.zeros((50, 16))])  # many ties
    ids = rng.permutation(len(matrix))
    rows = [(int(i), x.tolist(), None if i % 5 == 0 else "a", 1) for i, x in zip(ids, matrix)]
    odd = [(9000, None, "a", 1), (9001, [None] * 16, "a", 1), (9002, [float("inf")] * 16, None, 1), (9003, [float("nan")] * 16, "a", 1)]
    found, books = v.vector_codes(spark.createDataFrame(rows + odd, SCHEMA).repartition(4))
    codes, errors, entries = exhaustive(ids, matrix)
    assert np.array_equal(books.entries, entries)
    got = found.orderBy("id").collect()
    assert [r.code for r in got] == ["".join(f"{k:02x}" for k in c) for c in codes]
    assert [r.error for r in got] == errors.tolist()


def test_few_and_unusable_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, "a", 1), (2, [0.25] * 8, "a", 1)], SCHEMA)
    assert [(r.code, r.error) for r in v.vector_codes(table)[0].orderBy("id").collect()] == [("00" * 8, 0), ("01" * 8, 0)]
    assert v.vector_codes(table.where("vec_id > 2"))[0].collect() == []
    for wrong in ([0.5] * 9, [1e9] * 8):
        with pytest.raises(Exception, match="must be"):
            v.vector_codes(spark.createDataFrame([(1, wrong, "a", 1)], SCHEMA))
