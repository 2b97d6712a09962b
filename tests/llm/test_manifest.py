"""Merkle manifests against a plain build in memory. All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm import manifest as m


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some digests, and each one's siblings on the way to it."""
    ways, at, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, p in enumerate(at):
            run = p // 16 * 16
            ways[i] += "".join(level[run:p] + level[p + 1 : run + 16])
        level = [h(*level[i : i + 16]) for i in range(0, len(level), 16)]
        at = [p // 16 for p in at]
    return level[0], ways


def expected(rows):
    groups = {}
    for key, source, leaf in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, tops = tree([built[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        for (known, key, leaf), way in zip(sorted(groups[s]), built[s][1]):
            out.append((key if known else None, s, leaf, built[s][0], root, h(way + top), root, True))
    return out


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_equal_a_plain_build(spark, monkeypatch, block_levels):
    monkeypatch.setattr(m, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(m, "BLOCK", 16**block_levels)
    monkeypatch.setattr(m, "ASKERS", 2)
    r = random.Random(2)
    sources = ["big"] * 60 + ["", None, "ü", "z", "A", *map(str, range(20))]
    rows = [(r.choice([None, *range(3000)]), r.choice(sources), h(str(r.random()))) for _ in range(1500)] + [(7, "one", h("x"))]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "id long, source string, leaf string").withColumn("level", F.lit("clash")).withColumn("root", F.lit(1))
    built = m.build(docs, "source", ["id"])
    columns = ["id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda row: tuple(str(x) for x in row)
    found = [tuple(x) for x in m.prove(built).select(columns).collect()]
    assert sorted(found, key=key) == sorted(expected(rows), key=key)

    # Some leaves alone, one of them changed.
    some = built.leaves.filter("place % 37 = 3").withColumn("now", F.when(F.col("tree") == 0, F.lit(h("other"))).otherwise(F.col("leaf")))
    proved = m.prove(built, some, "now").collect()
    whole = {(x[1], x[2]): x for x in expected(rows)}
    assert len(proved) == some.count() > 20
    for row in proved:
        assert row["proof_sha256"] == whole[row["source"], row["leaf"]][5]
        assert row["verified"] == (row["source"] is not None) == (row["folded_root"] == row["root"])


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, h("a"))], "id long, source string, leaf string")
    assert m.prove(m.build(one, "source", ["id"])).select("subroot", "root", "proof_sha256", "verified").collect() == [(h("a"), h("a"), h(""), True)]
    none = m.build(one.limit(0), "source", ["id"])
    assert none.root is None and m.prove(none).count() == 0


def test_missing_nodes_are_fewest():
    assert m.missing([0, 1], 17) == [(0, p) for p in range(2, 16)] + [(1, 1)]
    assert m.missing(list(range(16)), 16) == [] and m.missing([0], 1) == []


def test_row_digest(spark):
    row = spark.createDataFrame([(5, None, "é")], "a long, b string, c string").select(m.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == h("1:5-2:é")
