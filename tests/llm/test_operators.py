"""Corpus operators against brute force, round trips and held-out labels, odd rows included."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripscore.llm import (jobs, language_id, mixing, ngram_join, outliers, packing, secrets, sharding, token_files,
                           tokens, toxicity, vector_search)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n, letters="abcdefgh"):
    return [rng.choice(letters) + rng.choice("aeiou") + rng.choice(letters) + str(rng.randint(0, 99)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Invented documents: nulls, empty, repeated, near-equal and very long texts, clashing columns."""
    rng = random.Random(5)
    base = _words(rng, 200)
    near = base[:100] + ["other"] + base[101:]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, None, "", "", " \n ", "one two", "one two",
             "word", "12345 !!", " ".join(_words(rng, 60_000)), "déjà  vu\r\n\t \x1c end  "]
    texts += [" ".join(_words(rng, rng.randint(3, 300))) for _ in range(40)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    rows.append(rows[0])  # a repeated row
    return spark.createDataFrame(rows, COLUMNS).withColumns(
        {c: F.lit("clash") for c in ("score", "size", "copies", "node", "row", "key", "shard")}).repartition(4)


def test_encoding_equals_the_library():
    definition = tokens.read_definition()
    plain, fast = Tokenizer.from_str(definition), tokens.TextEncoder(definition, limit=50)
    rng = random.Random(1)
    texts = ["", " ", "a  b", " \n\n x", "it's 'tis 're", "x<|endoftext|> y", "日本 語", "\x1c x", "é a'll ÷×"]
    texts += ["".join(rng.choice(" \n\tab'sé9.,!  日<|>") for _ in range(40)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd_documents):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(odd_documents, path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain, start = Tokenizer.from_str(tokens.read_definition()), 0
    texts = sorted(((r["doc_id"], r["text"] or "") for r in odd_documents.collect()))
    assert [r["doc_id"] for r in rows] == [i for i, _ in texts]
    for row, (_, text) in zip(rows, texts):
        assert row["tokens"] == [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["tokens"]))
        start += row["n_tokens"]


def test_packing_is_complete_and_tight(odd_documents):
    rows = packing.pack_pieces(packing.token_pieces(odd_documents, capacity=256), capacity=256, group_size=40).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    lengths = np.array([r["length"] for r in rows])
    assert packing.least_sequences(lengths, 256) <= len(sequences) <= packing.least_sequences(lengths, 256) + 2
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in odd_documents.select("doc_id").collect()}


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 41, rng.integers(1, 60))
        _, _, left = packing.best_fit_decreasing(lengths, 40)
        assert packing.least_sequences(lengths, 40) <= len(left)
        assert (40 - left).sum() == lengths.sum()


def test_mix_meets_its_targets(spark, odd_documents):
    rows = mixing.mix_sources(odd_documents, bucket_rows=5).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(odd_documents, bucket_rows=5).collect()))
    assert sum({r["target"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    taken, largest = Counter(), Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["target"]] += r["size"] * r["copies"]
        largest[r["target"]] = max(largest[r["target"]], r["size"])
    assert all(abs(taken[t] - t) <= largest[t] / 2 + 1 for t in taken)
    mixed = mixing.mixed(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert mixed.count() == sum(r["copies"] for r in mixing.mix_sources(odd_documents).collect())


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 1)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b and the null source stop at three times their size; a and c share the rest 1 to 3.
    assert got == pytest.approx({"b": 30.0, None: 3.0, "a": (1511 - 33) / 4, "c": (1511 - 33) * 3 / 4})


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (300, 24)) / 256.0
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    got = defaultdict(list)
    for r in vector_search.top_k(table, table.where("vec_id % 5 = 0"), k=5, shard_rows=70, query_rows=20).orderBy("rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    exact = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 5):
        scores = exact @ exact[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got[q] == [(i, scores[i]) for i in best]


def test_language_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert got.where("lang_pred = lang").count() > 0.97 * got.count()


def test_texts_without_letters_have_no_language(spark, odd_documents):
    profiles = language_id.learn_profiles(odd_documents)
    found = {r["doc_id"]: r["l"] for r in odd_documents.select(
        "doc_id", language_id.identifier(profiles)(F.col("text")).alias("l")).collect()}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (3, 5, 7, 11))
    assert found[0]["lang_pred"] in ("en", "de") and 0 < found[0]["score"] <= 1


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = _words(rng, 120)
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    texts += [texts[0], "a b", "a  b", "", None]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [[j for j in range(len(sets)) if j != i and linked(sets[i], sets[j])] for i in range(len(sets))]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(sets))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (800, 4):  # in one block, and over many
        got = sorted(map(tuple, ngram_join.near_duplicates(table, block=block).collect()))
        assert got == [(i, root[i], len(links[i])) for i in range(len(sets))]


def test_near_copies_without_ids_are_linked(spark):
    base = _words(random.Random(14), 100)
    texts = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in (20, 50, 80)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (8, "some other text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["class_id"], r["links"]) for r in ngram_join.near_duplicates(table).collect()]
    assert Counter(got) == {(None, 7, 3): 3, (7, 7, 3): 1, (8, 8, 0): 1}
    assert ngram_join.keep_one(table).count() == 2


def test_secrets_by_pattern_and_format(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    code = lambda n, chars: "".join(rng.choice(chars) for _ in range(n))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts = [f'é Token = "{code(40, "0123456789abcdef")}" then' for _ in range(60)]
    texts += [f"with AKIA{code(16, upper)} here" for _ in range(60)]
    texts += ["an antidisestablishmentarianism of internationalisation"] * 5 + ["password: longer", "api_key=abc12", None, ""]
    texts += [f"id {code(20, '0123456789abcdef')} end"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in rows}
    assert spans[0] == [("assign", 2, 2 + len(texts[0]) - 8), ("hex", 11, 51)]
    assert spans[60] == [("access", 5, 25)]
    assert all(not spans[i] for i in range(120, 125)) and spans[125] and not spans[126] and not spans[127]
    assert spans[129] == [("format", 3, 23)]
    assert secrets.redact("ab token xyz", [(3, 5), (4, 8)]) == "ab [SECRET] xyz"


def test_secrets_joined_to_others_are_found(spark):
    # All credentials here are made up for the test.
    rng = random.Random(15)
    code = lambda n, chars: "".join(rng.choice(chars) for _ in range(n))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda: code(40, upper + upper.lower())
    texts = [f"secret={key()} then" for _ in range(200)] + ["an antidisestablishmentarianism of words"] * 20
    joined = [(f"AKIA{code(16, upper)}", key()) for _ in range(20)]
    texts += [f"é {a}/{b} {b}/{a} end" for a, b in joined] + ["antidisestablishmentarianism/AKIA" + code(16, upper)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: [(secrets.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]]
             for r in secrets.find_secrets(table).collect()}
    whole = [("access", 2, 22), ("format", 23, 63), ("format", 64, 104), ("access", 105, 125)]
    # A format leaves out the least likely hundredth of its examples, so a rare key may be missed.
    assert spans[220] == whole and sum(spans[i] == whole for i in range(220, 240)) >= 18
    assert not spans[200] and spans[240] == [("access", 29, 49)]
    left = {r["doc_id"]: r["t"] for r in table.select("doc_id", secrets.redactor(table)(F.col("text")).alias("t")).collect()}
    assert left[220] == "é [SECRET]/[SECRET] [SECRET]/[SECRET] end"


def test_text_statistics():
    rng = random.Random(9)
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert outliers.repeated_words(words) == len(covered)
    assert outliers.text_statistics("a #b\n\na #b\n a\n \x0b\n \x0b") == (5, 7, 2, 1, 0)
    assert outliers.text_statistics(None) == (0, 0, 0, 0, 0)


def test_outliers_go_and_usual_documents_stay(spark):
    rng = random.Random(8)
    usual = [" ".join(_words(rng, rng.randint(30, 90))) for _ in range(240)]
    junk = [" ".join(w + "###" for w in _words(rng, 50)) for _ in range(60)]
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(usual + junk + ["too short", None])]
    kept = {r["doc_id"]: r["kept"] for r in outliers.judge_quality(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert all(kept[i] for i in range(240)) and not any(kept[i] for i in range(240, 302))


def test_copies_of_junk_do_not_become_usual(spark):
    rng = random.Random(12)
    usual = [" ".join(_words(rng, rng.randint(30, 90))) for _ in range(240)]
    junk = " ".join(w + "###" for w in _words(rng, 50))  # made up for the test; a third of the group
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(usual + [junk] * 120)]
    kept = {r["doc_id"] for r in outliers.judge_quality(spark.createDataFrame(rows, COLUMNS)).where("kept").collect()}
    assert kept == set(range(240))


def test_few_documents_are_judged_by_all(spark):
    rng = random.Random(13)
    usual = [" ".join(_words(rng, rng.randint(30, 90))) for _ in range(260)]
    junk = [" ".join(w + "###" for w in _words(rng, 50)) for _ in range(30)]  # made up for the test
    rows = [(i, t, "en" if i < 240 else "fi", "a", 0) for i, t in enumerate(usual + junk)]
    for first in (0, 225):  # beside a large language, and in a small corpus
        table = spark.createDataFrame(rows[first:], COLUMNS)
        kept = {r["doc_id"] for r in outliers.judge_quality(table).where("kept").collect()}
        assert kept == set(range(first, 260))


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)  # invented words; two of them mark the texts labelled toxic
    rows = []
    for i in range(600):
        words = _words(rng, 60, "bcdfgklmnp")
        if i % 5 == 0:
            words[rng.randrange(30)] = "grumpling"
            words[rng.randrange(30, 60)] = "snarkoid" + rng.choice(["s", "ly", ""])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (601, None, 1), (602, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id % 3 <> 1"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(1, 600, 3))
    assert 0 <= scores[601] < 0.5


def test_short_words_can_mark_toxic_texts(spark):
    rng = random.Random(16)  # invented words; one of two letters marks the texts labelled toxic
    rows = []
    for i in range(600):
        words = _words(rng, 60, "bcdfgklmnp")
        if i % 5 == 0:
            words[rng.randrange(30)] = words[rng.randrange(30, 60)] = "zq"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id % 3 <> 1"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(1, 600, 3))


def test_shards_are_even_and_stable(spark, odd_documents):
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 997)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 997)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 997
    placed = sharding.place(odd_documents, names, 997)
    assert placed.count() == odd_documents.count()
    assert placed.where("doc_id = 0").select("shard").distinct().count() == 1


def test_pipeline_on_odd_and_empty_tables(spark, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        left = []
        for _, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stage(spark, docs, "")
            left.append(docs.count())
            if len(left) < len(corpus_pipeline.STAGES):
                assert docs.columns == columns
        assert (left[-1] > 0) == (left[0] > 0)


def test_documents_stay_where_no_language_is_known(spark, odd_documents):
    for lang in (F.lit(None).cast("string"), F.when(F.col("text") == "12345 !!", "en")):
        docs = odd_documents.withColumn("lang", lang)
        left = corpus_pipeline.identify_languages(spark, docs, "")
        assert left.columns == docs.columns and left.where("lang is not null").count() == 0
        assert left.count() == docs.where("text rlike '[a-z]'").count() > 40


def test_other_operators_on_empty_tables(spark, odd_documents):
    empty = odd_documents.limit(0)
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(empty, path)
    assert outliers.judge_quality(empty).count() == 0
    assert ngram_join.near_duplicates(empty).count() == 0
    assert outliers.judge_quality(odd_documents).count() == odd_documents.count()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(vectors, vectors).count() == 0
    model = toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert toxicity.score_toxicity(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()


@pytest.mark.parametrize("size", [1, 2, 4, 5, 6, 7, 10])
def test_vector_search_among_few_vectors(spark, size):
    vectors = np.random.default_rng(size).integers(-300, 300, (size, 64))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<long>")
    scores = vectors @ vectors.T
    expected = [(q, rank, i, scores[q, i]) for q in range(size) for rank, i in enumerate(
        sorted((i for i in range(size) if i != q), key=lambda i: (-scores[q, i], i))[:5], 1)]
    assert sorted(map(tuple, vector_search.top_k(table, table).collect())) == expected


def test_ngrams_of_long_texts_are_counted_in_parts():
    text = " ".join(_words(random.Random(17), 900)) + " ÉÀ日本 İx"
    whole, parts = language_id.count_ngrams([text]), language_id.count_ngrams([text], part=50)
    assert all((a == b).all() for a, b in zip(whole, parts)) and whole[1].sum() > len(text)
    letters = Counter(c for c in text.lower() if c.isalpha())
    singles = {chr(v): n for v, n in zip(*(x.tolist() for x in whole)) if v < 1 << 21 and v > 1}
    assert singles == letters


def test_rests_between_many_secrets():
    # Made-up strings. Time grows with the text's length only, so half a million runs take seconds.
    run, key = "0123456789abcdef" * 2, "Zz9" * 8
    text = f"{run} {key}/{run}/{key} " * 150_000
    found, rests = secrets.text_spans(text)
    assert len(found) == len(rests) == 300_000
    assert rests[:2] == [(33, 57, False), (91, 115, False)]


def test_encoder_forgets_words():
    encoder = tokens.TextEncoder(tokens.read_definition(), limit=50)
    rng = random.Random(18)
    text = "\n".join(_words(rng, 3000)) + " " + " ".join(_words(rng, 3000)) + " " + "x" * 1000
    plain = Tokenizer.from_str(tokens.read_definition()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain
    assert max(len(encoder), len(encoder._older), len(encoder._pieces)) <= 50


def test_encoding_in_parts_equals_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "_PART", 7)
    encoder, plain = tokens.TextEncoder(tokens.read_definition()), Tokenizer.from_str(tokens.read_definition())
    rng = random.Random(19)
    for _ in range(300):
        text = "".join(rng.choice("ab é.,\n\t ' 9") for _ in range(rng.randint(0, 60)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
