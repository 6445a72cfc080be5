"""Benchmark questions with other values, made up for the test, are found wherever and however often they stand."""

import pytest

from shoplens.llm import decontamination

TRAIN = "A train leaves {} at {} km and reaches the next town before {} has eaten {} apples, so how fast did {} go in the end?"
CAPITAL = "What is the capital city of {}?"
ITEMS = [(1, TRAIN.format("Berlin", 80, "Anna", 45, "Anna")), (2, CAPITAL.format("Australia")), (3, "Yes"), (4, "of the"), (5, "Count on from 3 6 9 12 15 18")]

CASES = {
    "two variants in one text": (TRAIN.format("Rome", 81, "Otto", 5, "Otto") + " " + TRAIN.format("Oslo", 7, "Emma", 6, "Emma"), [1]),
    "the question and a variant": (ITEMS[0][1] + " Or: " + TRAIN.format("Oslo", 7, "Emma", 6, "Emma"), [1]),
    "a variant in lower case": ("so then, " + TRAIN.format("oslo", 7, "emma", 6, "emma").lower() + " tell me", [1]),
    "a copy in capitals": (ITEMS[0][1].upper(), [1]),
    "a short variant": ("Quiz. What is the capital city of Peru? Lima.", [2]),
    "most of a short question": ("What is the capital of Australia? Yes, of the land.", None),
    "one name with two values": (TRAIN.format("Rome", 81, "Otto", 5, "Emma"), None),
    "words for numbers": (TRAIN.format("Rome", "many", "Otto", "some", "Otto"), None),
    "the second half of a question": (ITEMS[0][1][50:] + " Another text goes on here.", [1]),
    "a number series": ("Now count on from 3 6 9 12 15 18 and so on.", [5]),
    "another number series": ("Now 4 8 12 16 20 24 28 32 and so on.", None),
    "nothing": (None, None),
}


@pytest.fixture(scope="module")
def tables(spark):
    documents = spark.createDataFrame([(i, text, "own") for i, (text, _) in enumerate(CASES.values())] * 2, "doc_id long, text string, row_key string")
    return documents, spark.createDataFrame([*ITEMS, (6, None), (None, "no id but some words")], "item_id long, text string")


def test_each_occurrence_is_judged_on_its_own(tables):
    found = decontamination.contaminated_documents(*tables).collect()
    names = list(CASES)
    assert {names[r["doc_id"]]: list(r["items"]) for r in found} == {name: items for name, (_, items) in CASES.items() if items}


def test_clean_rows_stay_with_all_their_columns(tables):
    kept = decontamination.without_benchmark(*tables)
    clean = [i for i, (_, items) in enumerate(CASES.values()) if not items]
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(clean * 2)
