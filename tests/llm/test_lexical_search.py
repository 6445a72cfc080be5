"""Ranked search against scores computed word by word, over texts made up for the test."""

import collections
import math
import random
import re

import pytest

from shoplens.llm import lexical_search

DOCUMENTS = "doc_id long, text string, score long, item_id string"


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _brute_force(documents, items, top):
    bags = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in documents]
    filled = [(d, bag) for d, bag in bags if bag]
    count, length = len(filled), sum(bag.total() for _, bag in filled)
    holders = collections.Counter(t for _, bag in filled for t in bag)
    rows = []
    for item_id, text in set(items):
        scores, terms = [], _terms(text)
        for doc_id, bag in filled:
            m = 75 + 25 * bag.total() * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms if bag[t])
            scores += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        rows += [(item_id, k, None if missing else doc_id, -score) for k, (score, missing, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["Äpfel", "äpfel", "the", "THE", "a1", "x_y", "ß", "naïve", "don't", *(f"w{i}" for i in range(40))]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 3, 30]))) for _ in range(300)]
    return [None, "", " .,\n", *texts, *texts[:20] * 3, " ".join(pick.choices(words, k=50_000))]


@pytest.mark.parametrize("top, queries", [(20, 2000), (3, 4)])
def test_equals_brute_force(spark, texts, monkeypatch, top, queries):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", queries)
    documents = [*enumerate(texts), (7, texts[7]), (None, texts[10])]
    items = [(1, "the naïve Äpfel the w1"), (1, "the naïve Äpfel the w1"), (2, "unknownword"), (3, None), (4, "w3 w4-w5"), (5, "DON'T x_y"), (None, "w9"), (6, texts[-1])]
    found = lexical_search.search(spark.createDataFrame([(d, t, 1, "x") for d, t in documents], DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute_force(documents, items, top)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a", 1, "")], DOCUMENTS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
