"""Archives and vector searches against plain versions on small tables made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ridelens.llm import largest_products, nearest_vectors, web_archives


def test_archived_pages_come_back(spark, scratch):
    big = "é" * 800
    pages = [(1, "http://a/1", big), (2, None, big), (3, "http://a/\r\nX: y", "small"), (4, "http://a/4", "small"), (5, "http://a/5", None), (6, "http://a/6", big + "\r\n\r\n")]
    index = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives", "2025-01-01T00:00:00Z")
    got = {r.page_id: r for r in web_archives.read_records(index, f"{scratch}/archives").collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if i == 1 else ("response", None))
        assert got[i].payload is None if i == 1 else bytes(got[i].payload) == data
    assert [r.page_id for r in web_archives.read_records(index.where("page_id = 4"), f"{scratch}/archives").collect()] == [4]
    assert web_archives.read_records(index.limit(0), f"{scratch}/archives").count() == 0


def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]  # repeated rows tie
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [0.0] * 8), (2004, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_nearest_vectors(spark):
    rows, table = vectors(spark)
    got = nearest_vectors.nearest_vectors(table, F.col("id") % 50 == 0, 10).orderBy("query_id", "rank").collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    queries = [n for n, i in enumerate(ids) if i % 50 == 0]
    for n in queries:
        distance = np.sqrt(((matrix - matrix[n]) ** 2).sum(axis=1))
        own = [r for r in got if r.query_id == ids[n]]
        order = [j for j in np.lexsort((ids, distance)) if j != n][:10]
        assert [r.rank for r in own] == list(range(1, 11))
        hits += len({r.vec_id for r in own} & set(ids[order].tolist()))
    assert hits >= 0.9 * 10 * len(queries)
    assert [r.vec_id for r in got if r.query_id == 0] == list(range(1000, 1010))


def test_largest_products_are_exact(spark):
    rows, table = vectors(spark)
    got = largest_products.largest_products(table, F.col("id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    ids, matrix = np.array([*(i for i, _ in rows), 2003]), np.floor(256 * np.array([*(v for _, v in rows), [0.0] * 8]))
    for n in [n for n, i in enumerate(ids) if i % 50 == 0]:
        score = matrix @ matrix[n]
        order = [j for j in np.lexsort((ids, -score)) if j != n][:5]
        assert [(r.vec_id, r.score) for r in got if r.query_id == ids[n]] == [(ids[j], score[j]) for j in order]
