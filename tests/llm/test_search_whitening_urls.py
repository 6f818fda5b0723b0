"""Ranked search, whitening and URL rules against brute force, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscore.llm import jobs, lexical_search, url_filters, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked_by_hand(documents, items, k):
    """Scores of all documents, term by term, as the ranking is defined."""
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    expected = []
    for item, text in items:
        scores = []
        for doc, count in counts:
            m = 100 - 90 + 90 * sum(count.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 8 * m)) for t in set(_terms(text)) if count[t])
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        expected += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return expected


@pytest.mark.parametrize("cells", [1 << 24, 300])
def test_ranked_documents_equal_brute_force(spark, cells):
    rng = random.Random(3)
    word = lambda: rng.choice("AbÉ日x") + rng.choice("aeiou") + str(int(rng.paretovariate(0.7)) % 40)
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(150)]
    texts += [texts[0]] * 20 + [None, "", " ,.\x7f!", " ".join(word() for _ in range(30_000))]
    documents = [*enumerate(texts), (None, texts[5])]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(15)]
    items += [(90, texts[0]), (91, None), (92, "!"), (93, "unheard"), (94, texts[3]), (94, texts[3])]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash"))
    got = lexical_search.ranked_documents(table, asked, k=10, block_terms=60, cells=cells)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == _ranked_by_hand(documents, items[:-1], 10)


def test_ranked_search_of_empty_tables(spark):
    empty, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a b")]))
    for documents, items in ((empty, one), (one, empty), (empty, empty)):
        assert lexical_search.ranked_documents(documents, items).count() == 0


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(4)
    for size in (1, 2, 5, 9):
        rows = rng.integers(-9, 10, (size + 3, size)).astype(object)
        matrix = (rows.T @ rows).tolist()
        polynomial = whitening.characteristic_polynomial(spark, matrix)
        # A matrix is a root of its own characteristic polynomial, and its trace is a coefficient.
        value, power = np.zeros((size, size), object), np.eye(size, dtype=int).astype(object)
        for coefficient in polynomial:
            value, power = value + coefficient * power, power @ np.array(matrix, object)
        assert not value.any() and polynomial[-1] == 1 and polynomial[-2] == -sum(matrix[i][i] for i in range(size))
        roots = [r / 2 ** 40 for r in whitening.largest_roots(polynomial, size)]
        assert roots == pytest.approx(np.linalg.eigvalsh(np.array(matrix, float))[::-1][:len(roots)], rel=1e-9)


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 12)) * np.arange(1, 13)).tolist()
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    bad = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] + [0.0] * 11), (904, [1e300] * 12)]
    table = spark.createDataFrame(rows + bad, "id long, v array<double>").repartition(3)
    got = whitening.whiten(whitening.whole_numbers(table, "id", "v")).collect()
    exact = np.floor(np.array([v for _, v in rows]) * 1024).astype(int) + 100_000
    n, sums = len(rows), exact.sum(0)
    assert len(got) == 8 * n and {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    values, axes = np.linalg.eigh(np.cov(exact.T, bias=True))
    places = (exact - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = ((n * exact - sums) ** 2).sum(1)
    by_id = defaultdict(list)
    for r in got:
        by_id[r["id"]].append(r)
    for at, (i, _) in enumerate(rows[:400]):
        for r in by_id[i]:
            assert r["deviation"] == int(deviation[at])
            assert abs(r["whitened"]) == pytest.approx(abs(places[at, r["component"] - 1]), abs=1e-9)
            assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())


def test_whitening_of_few_and_equal_vectors(spark):
    whiten = lambda rows: whitening.whiten(whitening.whole_numbers(
        spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")).collect()
    assert whiten([]) == [] and whiten([(1, [1.0, 2.0])]) == [] and whiten([(1, [1.0]), (2, [1.0])]) == []
    # Equal variances: any components at right angles will do. A shorter vector ends in zeros.
    square = whiten([(1, [1.0, 1.0]), (2, [1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])])
    assert len(square) == 8 and square[0]["identity_error"] < 1e-9
    assert [r["explained"] for r in square] == pytest.approx([0.5] * 8)


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(6)
    hosts = ["example.org", "a.Example.org", "example.com", "x.de.com", "forg", "org", "b.example.net:80"]
    paths = ["", "/", "/en/1", "/en/12/login", "/es/", "/de/x", "/fr/a b\nc", "/Login", "/login?next=/es/", "#/es/", "/a.exe"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    urls += [None, "", "example.org/es/", "://", "x://example.org/u://org/"]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    folder_rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    rules = [(f"||{rule}", action, 1) for rule, action in folder_rules.items()]
    rules += [("/login^", "block", 0), (".exe^", "block", 0), ("*o*gin", "allow", 0), (None, "block", 9)]
    table = spark.createDataFrame(rows, "page_id long, url string").withColumn("action", F.lit("clash"))
    got = url_filters.judge_urls(table, spark.createDataFrame(rules, "pattern string, action string, priority int"))

    def by_hand(url):
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [r for r in folder_rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        if fits:
            best = max(fits, key=len)
            return host, path, f"||{best}", folder_rules[best], 1
        if re.search("/login([^A-Za-z0-9_.%-]|$)", path):
            return host, path, "/login^", "block", 0
        if re.search("(?s)o.*gin", host + path):
            return host, path, "*o*gin", "allow", 0
        return (host, path, ".exe^", "block", 0) if path.endswith(".exe") else (host, path, None, None, None)

    assert Counter(map(tuple, got.collect())) == Counter((i, *by_hand(url)) for i, url in rows)
    assert url_filters.judge_urls(table.limit(0), spark.createDataFrame(rules, "pattern string, action string, priority int")).count() == 0


def test_registered_jobs_over_odd_tables(spark, data_dir):
    odd = f"{data_dir}/odd"
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    judged = jobs.judged_urls(spark, odd)
    assert judged.count() == pages.count() and judged.where("verdict not in ('allow', 'block')").count() == 0
    rules = {r["rule"] for r in judged.select("rule").distinct().collect()}
    assert rules <= {*jobs.URL_RULES, None}
    documents, items = (spark.read.parquet(f"{odd}/{t}.parquet").select(c, "text").collect()
                        for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = jobs.ranked_benchmark_documents(spark, odd).collect()
    expected = _ranked_by_hand(map(tuple, documents), {tuple(i) for i in items}, 10)
    assert Counter((r["item_id"], r["rank"], r["score"]) for r in got) == Counter((i, r, s) for i, r, _, s in expected)
    whitened = jobs.whitened_embeddings(spark, odd)
    assert whitened.count() > 0 and whitened.where("deviation is null or identity_error > 1e-4").count() == 0
