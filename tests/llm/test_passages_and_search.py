"""Shared search, repeated passages and periodic runs against brute force.

All texts here are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridcast.llm import repeated_passages, shared_search
from gridcast.llm.periodic_runs import collapse_runs, word_runs
from gridcast.llm.queries import periodic_run_report, single_spaced_digest
from gridcast.llm.repeated_passages import without_repeated_passages
from gridcast.llm.shared_search import mine_shared_sums, search_all

SPACES = r"[^\x20\x09-\x0D]+"
TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, n_words int, score string"


def corpus(rng, n=60, vocabulary=30):
    """Documents that copy passages from each other, odd texts, repeated rows and null ids."""
    word = ["w" + "".join(rng.choices("abcÉß", k=3)) for _ in range(vocabulary)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 4)):
            old = rng.choice(texts).split() if texts and rng.random() < 0.6 else []
            at = rng.randrange(len(old)) if old else 0
            parts += old[at : at + rng.randint(5, 40)] or rng.choices(word, k=rng.randint(1, 40))
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += [None, "", " \n ", "one", texts[3], "long " * 3000, " ".join(rng.choices(word, k=5000))]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (None, texts[1], 0, "x"), (None, texts[5], 0, "x")]


def expected_removals(rows, size):
    first = {}
    for i, text, *_ in rows:
        words = re.findall(SPACES, text or "")
        for at in range(len(words) - size + 1):
            key = tuple(words[at : at + size])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    out = []
    for i, text, *_ in rows:
        words, goes = re.findall(SPACES, text or ""), set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < (math.inf if i is None else i):
                goes |= set(range(at, at + size))
        kept = " ".join(w for n, w in enumerate(words) if n not in goes)
        out.append((i, len(words), len(goes), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk_bytes", [repeated_passages.CHUNK_BYTES, 3000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk_bytes)
    rows = corpus(random.Random(3))
    found = without_repeated_passages(spark.createDataFrame(rows, DOCS))
    digests = found.select("doc_id", "n_words", "n_removed", single_spaced_digest(found["text"])).collect()
    assert sorted(map(tuple, digests), key=str) == expected_removals(rows, 13)
    texts = {i: re.findall(SPACES, t or "") for i, t, *_ in rows}
    for row in found.where("doc_id is not null").collect():
        words = texts[row["doc_id"]]
        for r in row["repeats"]:
            theirs = texts[r["first_id"]][r["first_start"] : r["first_start"] + r["n_words"]]
            assert r["first_id"] < row["doc_id"] and words[r["start"] : r["start"] + r["n_words"]] == theirs


def test_a_text_without_its_repeats_keeps_its_spacing(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    rows = [(1, passage, 0, ""), (2, f" a\n b {passage}\nc", 0, "")]
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: passage, 2: " a\n b c"}


def expected_ranking(rows, queries, top):
    held = {n: Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(TERMS, r[1] or "")) for n, r in enumerate(rows)}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in set(queries):
        terms = {re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(TERMS, text or "")}
        scores = []
        for n, c in held.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, math.inf if rows[n][0] is None else rows[n][0]))
        out += [(item, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_queries", [shared_search.BLOCK_QUERIES, 7])
def test_shared_search_equals_scoring_each_query_alone(spark, monkeypatch, block_queries):
    monkeypatch.setattr(shared_search, "BLOCK_QUERIES", block_queries)
    monkeypatch.setattr(shared_search, "_POOL_ROWS", 50)
    rng = random.Random(5)
    rows = corpus(rng)
    words = " ".join(r[1] or "" for r in rows[:20]).split()
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25))).upper()) for i in range(25)]
    queries += [queries[0], (40, None), (41, ""), (42, "nowhere"), (None, words[0])]
    found = search_all(spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame(queries, "item_id long, text string"), top=9)
    assert sorted(map(tuple, found.collect()), key=str) == expected_ranking(rows, queries, 9)


def test_shared_sums_add_up_each_query_with_less_work():
    rng = np.random.default_rng(1)
    common = rng.choice(200, 12, replace=False)
    queries = [np.unique(np.concatenate([common[: rng.integers(1, 12)], rng.choice(200, 10)])) for _ in range(40)]
    plan = mine_shared_sums(queries, 200)
    value = rng.integers(0, 1000, 200)
    sums = np.bincount(plan.node_of_term, weights=value * np.isin(np.arange(200), np.concatenate(queries)), minlength=plan.first_sum).tolist()
    for a, b in plan.sums:
        sums.append(sums[a] + sums[b])
    assert [sum(sums[n] for n in p) for p in plan.parts] == [value[q].sum() for q in queries]
    assert len(plan.sums) + sum(map(len, plan.parts)) < 0.8 * sum(map(len, queries))


def expected_runs(words, min_words, min_repeats):
    """Maximal stretches whose words equal those one period later, for every period in turn."""
    out = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            run = words[start : i + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if len(run) >= max(min_words, min_repeats * q) and not smaller:
                out.append((start, len(run), q))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def periodic_texts(rng, n):
    texts = []
    for _ in range(n):
        text = []
        for _ in range(rng.randint(1, 6)):
            text += [f"v{rng.randrange(rng.choice([1, 2, 6]))}" for _ in range(rng.randint(1, 14))] * rng.randint(1, 7)
        texts.append(text)
    return texts


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (3, 3), (10, 4)])
def test_periodic_runs_equal_brute_force(min_words, min_repeats):
    texts = periodic_texts(random.Random(7), 150)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes = np.array([(int(w[1:]) + 1) * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], dtype=np.uint64)
    expected = [(first[n] + a, length, q) for n, t in enumerate(texts) for a, length, q in expected_runs(t, min_words, min_repeats)]
    assert list(map(tuple, word_runs(hashes, first, min_words, min_repeats).tolist())) == expected


def test_collapsed_texts_and_their_report(spark):
    texts = [" ".join(t) for t in periodic_texts(random.Random(9), 40)] + [None, "", " ", "a " * 30_000]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, texts[0], 0, "x")] * 2, DOCS)
    found = {r["doc_id"]: r for r in periodic_run_report(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = expected_runs(words, 24, 3) if len(words) < 1000 else [(0, 30_000, 1)]
        goes = {n for a, length, q in runs for n in range(a + q, a + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        digests = ["".join(f"{a},{length},{q}\n" for a, length, q in runs), " ".join(w for n, w in enumerate(words) if n not in goes)]
        expected = (i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *(hashlib.sha256(d.encode()).hexdigest() for d in digests))
        assert tuple(found[i]) == expected
    assert collapse_runs(docs).where("doc_id is null").count() == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "one", 0, "")], DOCS)
    for found in (without_repeated_passages(none), collapse_runs(none), search_all(none, items), search_all(docs, items.where("false"))):
        assert found.count() == 0
