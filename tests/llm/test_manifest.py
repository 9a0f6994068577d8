"""The manifest of a small table against the same tree built by loops."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ridelens.llm import manifest as m

SCHEMA = "doc_id long, lang string, text string, `a.b` int, tree string, place int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def looped_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of the tree over ``nodes`` and each node's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 8 * 8
            proofs[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        nodes, at = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], proofs


def looped_manifest(rows):
    """(subroot, root, proof) by leaf digest."""
    groups = {}
    for doc_id, lang, text, *_ in rows:
        parts = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text))
        groups.setdefault(lang, []).append((doc_id, sha(parts)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: looped_tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, joined = looped_tree([trees[g][0] for g in names])
    return {
        leaf: (trees[g][0], root, own + top)
        for g, top in zip(names, joined)
        for (_, leaf), own in zip(sorted(groups[g]), trees[g][1])
    }


def test_manifest_equals_loops(spark, monkeypatch):
    monkeypatch.setattr(m, "STRETCH", 16)
    rows = [(i * 7 % 1000, "en", f"text {i}", 1, "x", i) for i in range(600)]
    rows += [(5000 + i, "Ωé", "é" * i if i else None, None, None, None) for i in range(9)]
    rows += [(6000, None, "", 1, "", 0), (6001, None, None, 1, "", 0), (7000, "", "alone", 1, "", 0), (7001, "de", "long " * 50_000, 1, "", 0)]
    rows += [(8, "en", "another text under an id that is there already", 1, "x", 1), rows[3]]
    got = m.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "lang", "text"], "doc_id", "lang", size=F.length("text"))
    got = got.withColumn("folded", m.folded_root(F.col("leaf"), F.col("proof"))).collect()
    wanted = looped_manifest(rows)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id == rows[3][0]:  # equal rows have equal leaves at two places
            assert r.folded == r.root
        else:
            assert (r.subroot, r.root, [(s.before, s.after) for s in r.proof]) == wanted[r.leaf]
            assert r.folded == r.root


def test_altered_row_misses_the_root(spark):
    rows = [(i, "en", f"text {i}", 1, "x", i) for i in range(20)]
    altered = m.row_digest(F.col("doc_id"), F.col("lang"), F.upper("text"))
    got = m.manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"], "doc_id", "lang", altered=altered)
    assert got.where(m.folded_root(F.col("altered"), F.col("proof")) == F.col("root")).count() == 0


def test_small_manifests(spark):
    table = spark.createDataFrame([(1, "en", "alone", 1, "x", 1)], SCHEMA)
    only = m.manifest(table, ["text"], "doc_id", "lang").first()
    assert only.leaf == only.subroot == only.root == sha("5:alone") and only.proof == []
    assert m.manifest(table.limit(0), ["text"], "doc_id", "lang").collect() == []
