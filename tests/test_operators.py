"""Operators against brute-force versions on small inputs built here, odd rows included."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.functions.values import last_wins_map
from vitrine.operators import versions as VS
from vitrine.operators.sequence import ordered_neighbours
from vitrine.operators.similarity import shingle_sets, similar_pairs


def jaccard_pairs(texts: dict[str, str], width: int, threshold: float):
    """All pairs by brute force over every pair of texts."""
    sets = {}
    for key, text in texts.items():
        words = text.split(" ")
        if len(words) >= width:
            sets[key] = {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= threshold:
            out[(a, b)] = sim
    return out


def test_similar_pairs_equals_brute_force(spark):
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(40)]
    base = [" ".join(rnd.choice(vocab) for _ in range(60)) for _ in range(6)]
    texts = {}
    for i, b in enumerate(base):
        texts[f"c{i}"] = b
        words = b.split(" ")
        for j in range(3):
            w = list(words)
            for _ in range(j * 2):
                w[rnd.randrange(len(w))] = rnd.choice(vocab)
            texts[f"c{i}_{j}"] = " ".join(w)
    texts["short"] = "too short"
    texts["copy_a"] = texts["copy_b"] = "a b c d e f g h"
    texts["empty"] = ""
    df = spark.createDataFrame(list(texts.items()), "code string, text string")
    for threshold in (0.5, 0.7, 0.9):
        got = {
            (r.key_a, r.key_b): r.similarity
            for r in similar_pairs(shingle_sets(df, "code", "text", 5), threshold).collect()
        }
        want = jaccard_pairs(texts, 5, threshold)
        assert set(got) == set(want)
        for k, v in want.items():
            assert abs(got[k] - v) < 1e-12


def test_ordered_neighbours_equals_one_window_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "", None])
        rows.append((key, i // 7, i, rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "k string, t long, id long, v string")
    got = ordered_neighbours(df, ["k"], ["t", "id"], ["v"], F.floor(F.col("t") / 10), "prev_")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.lag("v").over(w).alias("prev_v"), F.row_number().over(w).alias("seq_no"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("seq_total"),
    )
    a = sorted(got.select("id", "prev_v", "seq_no", "seq_total").collect())
    b = sorted(want.collect())
    assert a == b


def test_change_detection_is_consecutive(spark):
    # Made-up listing states: A, A, B, B, A keeps A, B, A; another listing keeps its first.
    fps = ["A", "A", "B", "B", "A"]
    rows = [("u1", i, 0, f, None) for i, f in enumerate(fps)] + [("u2", 10, 1, "Z", None), ("u2", 11, 0, "Z", None)]
    enc = spark.createDataFrame(
        [(u, p, pos, f, p) for u, p, pos, f, _ in rows],
        "uid string, page_id long, pos int, watched_state_fingerprint string, t long",
    ).withColumn("fetched_at", F.timestamp_seconds(F.col("t") * 3600))
    kept = VS.detect_changes(enc.drop("t"))
    got = sorted((r.uid, r.page_id) for r in kept.collect())
    assert got == [("u1", 0), ("u1", 2), ("u1", 4), ("u2", 10)]
    seed = spark.createDataFrame([("u1", "A", 0, None, 3)],
                                 "uid string, stored_fingerprint string, stored_is_scraped int, "
                                 "stored_scraped_date timestamp, stored_versions long")
    kept = VS.detect_changes(enc.drop("t"), seed)
    got = sorted((r.uid, r.page_id, r.version_no) for r in kept.collect())
    assert got == [("u1", 2, 4), ("u1", 4, 5), ("u2", 10, 1)]


def test_change_detection_random_against_python(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(800):
        uid = "hot" if rnd.random() < 0.4 else f"u{rnd.randrange(12)}"
        rows.append((uid, i, rnd.randrange(3), rnd.choice("ABC"), rnd.randrange(0, 200)))
    enc = spark.createDataFrame(rows, "uid string, page_id long, pos int, watched_state_fingerprint string, h long")
    enc = enc.withColumn("fetched_at", F.timestamp_seconds(F.col("h") * 1800)).drop("h")
    seed_rows = [("hot", "B", 1, None, 5), ("u3", "C", 0, None, 2)]
    seed = spark.createDataFrame(seed_rows, "uid string, stored_fingerprint string, stored_is_scraped int, "
                                            "stored_scraped_date timestamp, stored_versions long")
    got = sorted(
        (r.uid, r.page_id, r.pos, r.version_no, r.prev_fingerprint or "", r.url_is_scraped)
        for r in VS.detect_changes(enc, seed).collect()
    )
    # Brute force: sort each uid's encounters by (fetched_at, page_id, pos) and walk them.
    stored = {u: (fp, n) for u, fp, _, _, n in seed_rows}
    by_uid = {}
    for uid, page_id, pos, fp, h in rows:
        by_uid.setdefault(uid, []).append((h * 1800, page_id, pos, fp))
    want = []
    for uid, items in by_uid.items():
        last, count = stored.get(uid, (None, 0))
        for _, page_id, pos, fp in sorted(items):
            if fp != last:
                count += 1
                want.append((uid, page_id, pos, count, last or "", int(uid == "hot")))
            last = fp
    assert got == sorted(want)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from vitrine.operators.stats import exact_quantiles

    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randrange(30))) for _ in range(500)]
    rows += [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p25, r.p50, r.p75) for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    for g in ["a", "b", None, "c"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = (len(vals), *[float(np.percentile(vals, q, method="linear")) for q in (25, 50, 75)])
        assert got[g][0] == want[0]
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[g][1:], want[1:]))
    assert "d" not in got or got["d"][0] == 0


def test_shingles_of_one_text_are_not_ranked(spark):
    docs = spark.createDataFrame([("a", "x y z"), ("b", "x y w")], "code string, text string")
    plan = similar_pairs(shingle_sets(docs, "code", "text", 2), 0.3)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter .*f#\d+L > 1", plan)


def test_entries_of_a_map_are_made_once(spark):
    entries = F.transform(F.split("text", ","), lambda x: F.struct(F.upper(x).alias("k"), x.alias("v")))
    made = spark.createDataFrame([("a,b,A",)], "text string").select(last_wins_map(entries).alias("m"))
    assert made.first()["m"] == {"A": "A", "B": "b"}
    projected = made._jdf.queryExecution().analyzed().toString().splitlines()[0]
    assert projected.count("upper(") == 1
