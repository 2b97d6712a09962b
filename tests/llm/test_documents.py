"""Operators on documents against brute force, round trips and texts held out. All texts are made up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontaminate, language_id, language_model, near_duplicates, quality, simhash
from vitrine.llm.text import text_column, words

ODD = [(1, None), (2, ""), (3, "   \n"), (4, "é"), (5, "1 2 3 !!"), (6, "word " * 30_000), (7, "same text here"), (7, "same text here")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with columns named like results."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit(1))


def made_language(letters, n, seed):
    r = random.Random(seed)
    lexicon = ["".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(60)]
    return [" ".join(r.choice(lexicon) for _ in range(r.randint(20, 120))) for _ in range(n)]


def test_ids_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    definition = bpe.byte_level_definition()
    library = Tokenizer.from_str(definition)
    r = random.Random(3)
    parts = ["a", "the ", "'s", "'re", "  ", "\n", "漢字", "é", "😀", "<|endoftext|>", "123", "!?", "\u00a0"]
    texts = [None, "", "x" * 1000, " " * 500 + "y", *("".join(r.choice(parts) for _ in range(r.randint(1, 300))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (23, 1 << 16):
        rows = bpe.encode_documents(docs, definition, piece_chars=size).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row["doc_id"]] or ""
            ids = library.encode(text, add_special_tokens=False).ids
            assert row["ids"] == ids and row["n_tokens"] == len(ids)
            assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_grades_of_held_out_texts(spark):
    plain, rude = made_language("abcdefgh", 300, 1), made_language("abcdefgh", 300, 1)
    rows = [(i, t, 2) for i, t in enumerate(plain)]
    rows += [(1000 + i, t + " zounds", 1) for i, t in enumerate(rude)]
    rows += [(2000 + i, t.upper().replace(" ", "!! "), 0) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    test = F.col("doc_id") % 4 == 0
    grader = quality.train(docs.filter(~test), docs.filter(~test))
    assert (grader.thresholds[1:] > grader.thresholds[:-1]).all()
    graded = quality.grade_documents(docs.filter(test), grader).collect()
    right = sum(round(r["expected_grade"]) == r["grade"] for r in graded)
    assert right >= 0.95 * len(graded)
    assert all(r["at_least"][0] >= r["at_least"][1] for r in graded)


def test_languages_of_held_out_and_mixed_texts(spark, odd):
    rows = [(i, t, "aa") for i, t in enumerate(made_language("abcde", 80, 1))]
    rows += [(100 + i, t, "zz") for i, t in enumerate(made_language("vwxyz", 80, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 4 != 0"))
    found = language_id.predict(docs.filter("doc_id % 4 = 0"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and r["score"] > 0.9 for r in found)
    one, two = rows[0][1].split()[:15], rows[80][1].split()[:15]
    column = text_column(pa.array([" ".join(one + two)]))
    w = words(column)
    by_word = language_id.marginals(language_id.word_scores(w, model.weights), w.start == 0, model.change)
    assert by_word.argmax(axis=1).tolist() == [0] * len(one) + [1] * len(two)
    und = {r["doc_id"]: r for r in language_id.predict(odd, model).collect()}
    assert [und[i]["lang_pred"] == "und" for i in (1, 2, 3, 4, 5, 6)] == [True, True, True, False, True, False]
    nothing = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(odd, nothing).collect()} == {"und"}


def test_languages_of_short_and_unspaced_texts(spark):
    r = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst", "ja": "あいうえおかきくけこ日本語", "th": "กขคงจฉชซ", "zh": "的一是不了人我在有中国"}
    rows = []
    for i in range(600):
        lang = sorted(letters)[i % 5]
        word = "".join(r.choice(letters[lang]) for _ in range(12))
        rows.append((i, word if lang in ("ja", "th", "zh") else f"{word[:5]} {word[5:]}", lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 400"))
    found = language_id.predict(docs.filter("doc_id >= 400"), model).collect()
    assert all(x["lang_pred"] == x["lang"] and x["score"] >= 0.5 for x in found)


def test_every_language_is_learned(spark):
    r = random.Random(9)
    rows = [(i, f"{chr(0x4E00 + i % 230) * 3} {r.choice('abc')}", f"l{i % 230:03}") for i in range(1380)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.labels) == 230


def test_base_score_and_gain_of_the_language_model(spark):
    texts = [t.replace(" ", " of ", 3) for t in made_language("abcdefgh", 2000, 5) + made_language("stuvwxyz", 2000, 6)]
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (9001, "")], "doc_id long, text string")
    seen = docs.filter("doc_id % 7 != 2")
    model, counts = language_model.train(seen)
    scored = {r["doc_id"]: r for r in language_model.score(docs, model, counts).collect()}
    split = {i: [*(t or "").split(), ""] for i, t in docs.collect()}
    count = Counter(w for i, t in split.items() if i % 7 != 2 for w in t)
    n, v = sum(count.values()), len(count)
    for i, text in split.items():
        assert (scored[i]["n_tokens"], scored[i]["n_known"]) == (len(text), sum(count[w] > 0 for w in text))
        assert math.isclose(scored[i]["base_score"], sum(math.log10((count[w] + 1) / (n + v + 1)) for w in text), rel_tol=1e-9)
    assert scored[0]["train_tokens"] == n
    held_out = [scored[i] for i in split if i % 7 == 2 and i < 9000]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_chances_of_the_language_model_by_brute_force(spark):
    texts = [f"{a} {b} {c}" for a, b in (("red", "apple"), ("blue", "sky"), ("old", "tree")) for c in made_language("abcdefgh", 60, 5)] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, counts = language_model.train(docs, rate=0.5)
    tokens = language_model.tokens(text_column(pa.array(["blue sky blue apple"])))
    leaves = language_model._leaves(tokens, language_model._find(tokens, model), model)
    context = language_model._context(tokens)
    count, by_hand, size = Counter(w for t in texts for w in [*t.split(), ""]), [], len(model.weights).bit_length() - 1
    for i, word in enumerate(["blue", "sky", "blue", "apple", ""]):
        leaf, node, first, chance = int(leaves[i]), 0, 0, 1.0
        for level in range(model.depth):
            branch = leaf // 8 ** (model.depth - 1 - level) % 8
            place = (first + node) * int(language_model._PLACE) % 2**64
            used = [(int(c) ^ place) * int(language_model._STEP) % 2**64 >> (64 - size) for c in context[:, i]]
            weighed = [math.exp(model.shares[first + node][b] + sum(float(model.weights[u][b]) for u in used)) for b in range(8)]
            chance *= weighed[branch] / sum(weighed)
            first, node = first + 8**level, 8 * node + branch
        by_hand.append(chance * (count[word] + 1) / model.total[leaf])
    everything = language_model.log_chances(np.repeat(context[:, :1], len(model.total), axis=1), np.arange(len(model.total)), model)
    assert math.isclose((10**everything).sum(), 1, rel_tol=1e-4)
    found = language_model.score(spark.createDataFrame([(1, "blue sky blue apple")], "doc_id long, text string"), model, counts).first()
    assert math.isclose(found["score"], sum(map(math.log10, by_hand)), rel_tol=1e-4)
    assert by_hand[1] > 2 * by_hand[3]  # both words are as frequent, but "blue apple" never occurs


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_groups_equal_brute_force(spark):
    r = random.Random(8)
    shared = made_language("qrstuv", 1, 9)[0]
    texts = made_language("abcdefgh", 40, 7)
    for _ in range(160):
        w = r.choice(texts).split()
        for _ in range(r.randint(0, 4)):
            w[r.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [f"{shared} {t}" for t in made_language("abcdefgh", 60, 10)] + ["hi you", "HI  you", "you hi", "", None, "  "]
    rows = list(enumerate(texts, 5))
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((root(i), root(j)))
                    group[b] = a
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for row in found:
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), root(i), root(i) == i)


def test_leaks_exact_edited_and_absent(spark):
    items = made_language("abcdefgh", 30, 11)
    clean = made_language("abcdefgh", 60, 12)
    r = random.Random(13)
    rows = []
    for i, text in enumerate(clean):
        part = items[i % 30].split()
        if i >= 30:
            for _ in range(len(part) // 12):
                part[r.randrange(len(part))] = "zz"
        rows += [(i, text), (100 + i, f"{text}\n{' '.join(part).upper()} {text}")]
    docs = spark.createDataFrame([*rows, *[(1000 + i, t) for i, t in ODD]], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]): x["distance"] for x in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(100 + i, i % 30) for i in range(60)}
    assert all((distance == 0) == (doc < 130) for (doc, _), distance in found.items())
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def scattered_edits(text, rate, r):
    """Insertions, deletions and replacements of single characters, made up for the test."""
    chars = list(text)
    for at in sorted(r.sample(range(len(chars)), int(rate * len(chars))), reverse=True):
        chars[at : at + 1] = r.choice(["", "é", r.choice("abcdefgh"), chars[at] + r.choice("abcdefgh")])
    return "".join(chars)


@pytest.mark.parametrize(("n_words", "rate", "least"), [(17, 0.1, 60), (17, 0.15, 60), (17, 0.2, 59), (17, 0.25, 57), (38, 0.12, 60), (56, 0.25, 59), (8, 0.15, 57)])
def test_leaks_with_scattered_edits(n_words, rate, least):
    r = random.Random(21)
    texts = [" ".join(t.split()[:n_words]) for t in (" ".join(made_language("abcdefgh", 4, i)) for i in range(60))]
    items = decontaminate.prepare(list(range(60)), texts)
    around = made_language("abcdefgh", 60, 99)
    docs = [f"{a} {scattered_edits(t, rate, r)} {a}" for a, t in zip(around, texts, strict=True)]
    found = {(doc, item) for doc, item, _ in decontaminate.leaks_in(text_column(pa.array(docs)), items, 0.25)}
    assert sum((i, i) in found for i in range(60)) >= least


def test_short_items_word_for_word(spark):
    text = "Once a grey heron stood (very still) beside our pond."
    items = [" ".join(text.split()[1 : 1 + n]) for n in range(1, 9)] + ["pond", "STILL", "on", "heron sat", "日本"]
    docs = spark.createDataFrame([(1, text), (2, "nothing of it"), (3, "これは日本語です")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontaminate.find_leaks(docs, benchmark).collect() if x["distance"] == 0}
    assert found == {*((1, i) for i in range(10)), (3, 12)}


def test_fingerprints_by_hand_and_radius_by_brute_force(spark, odd):
    import xxhash

    def by_hand(text):
        votes = [0] * 64
        for w in (text or "").lower().split():
            h = xxhash.xxh64_intdigest(w.encode(), seed=42)
            votes = [v + (1 if h >> i & 1 else -1) * min(max(len(w) - 3, 1), 8) for i, v in enumerate(votes)]
        return f"{sum(1 << i for i, v in enumerate(votes) if v > 0):016x}"

    rows = simhash.fingerprints(odd, ["doc_id"]).collect()
    assert len(rows) == 7
    assert all(r["fingerprint"] == by_hand(dict(ODD)[r["doc_id"]]) for r in rows)
    r = random.Random(4)
    bits = [r.getrandbits(64) for _ in range(30)]
    bits += [b ^ sum(1 << i for i in r.sample(range(64), r.randint(1, 5))) for b in bits for _ in range(4)]
    prints = spark.createDataFrame([(f"{b:016x}",) for b in bits] + [(None,)], "fingerprint string")
    found = {(x["query"], x["fingerprint"], x["distance"]) for x in simhash.within_radius(prints, prints).collect()}
    near = {(a, b, (a ^ b).bit_count()) for a in bits for b in bits if a != b and (a ^ b).bit_count() <= 3}
    assert found == {(f"{a:016x}", f"{b:016x}", d) for a, b, d in near}
    alike = prints.dropna().limit(1).select(simhash.likeness("fingerprint", "fingerprint")).first()[0]
    assert alike == 1.0


def test_odd_rows_and_empty_tables(spark, odd):
    definition = bpe.byte_level_definition()
    none = odd.limit(0)
    grader = quality.train(odd, odd.select("doc_id", F.lit(1).alias("grade")))
    model, counts = language_model.train(none)
    benchmark = spark.createDataFrame([(1, "same text here and more")], "item_id long, text string")
    runs = {
        "tokens": (lambda d: bpe.encode_documents(d, definition), 8),
        "grades": (lambda d: quality.grade_documents(d, grader), 8),
        "groups": (near_duplicates.near_duplicate_groups, 8),
        "scores": (lambda d: language_model.score(d, model, counts), 7),
        "leaks": (lambda d: decontaminate.find_leaks(d, benchmark), 0),
    }
    for run, n in runs.values():
        assert run(odd).count() == n
        assert run(none).count() == 0


def test_pipeline_drops_and_keeps(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out = spark.createDataFrame(out.toArrow())
        before, docs = docs.count(), out
        assert 0 < out.count() <= before
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_pipeline_with_null_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    one, two, three, leak, other = made_language("abcdefgh", 5, 31)
    rows = [(None, one), (None, two), (5, two), (3, two), (7, three), (7, three), (7, other), (None, f"{other[:50]} {leak}"), (8, leak), (None, None)]
    docs = spark.createDataFrame([(i, t, "xx", "made", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(df):
        return Counter((x["doc_id"], x["text"]) for x in df.collect())

    kept = left(corpus_pipeline.keep_one_of_each(spark, docs.filter("text is null or not contains(text, '" + leak + "')"), str(tmp_path)))
    assert kept == Counter([(None, one), (3, two), (7, three), (7, other), (None, None)])
    clean = left(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)))
    assert clean == Counter(rows[:7] + rows[9:])
