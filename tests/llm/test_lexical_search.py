"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartwright.llm.lexical_search import ImpactGrid, Settings, search

COLUMNS = "doc_id long, text string, score string, rank int"


def plain_ranking(docs, items, count=10):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(id, Counter(split.findall((text or "").translate(lower)))) for id, text in docs]
    texts = [(id, terms) for id, terms in texts if terms]
    held, length = Counter(term for _, terms in texts for term in terms), sum(terms.total() for _, terms in texts)
    found = []
    for item, words in items:
        scores = []
        for id, terms in texts:
            m = 10 + 90 * terms.total() * len(texts) // length
            scores.append((-sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * held[term] + 1))) * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
                                for term in set(split.findall((words or "").translate(lower)))), id))
        found += [(item, rank, id, -score) for rank, (score, id) in enumerate(sorted(scores)[:count], 1) if score < 0]
    return sorted(found)


@pytest.mark.parametrize("settings", [Settings(), Settings(documents=50, queries=7, ranges=3)])
def test_search_equals_scoring_every_document(spark, settings):
    draw = random.Random(2)
    words = [f"w{at}" for at in range(60)] + ["Été", "ß", "x1", "ONE", "one"]
    often = [1 / (at + 1) for at in range(len(words))]
    docs = [(id, draw.choice((" ", "-", ".\n")).join(draw.choices(words, often, k=draw.randint(0, 40)))) for id in range(400)]
    docs += [(id, "one w50 w51") for id in range(1000, 1030)] + [(2000, None), (2001, "..."), (2002, "w3 " * 20_000)]
    items = [(item, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for item in range(20)] + [(50, None), (51, "?"), (52, "unheard"), (53, "w50, W51!")]
    draw.shuffle(docs)
    table = spark.createDataFrame([(id, text, "x", 1) for id, text in [*docs, (None, "w1")]], COLUMNS).repartition(3)
    repeated = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, words string")
    found = search(table, "doc_id", "text", repeated, "item_id", "words", settings=settings)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


def test_no_items_or_no_documents_find_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a", "x", 1)], COLUMNS), spark.createDataFrame([(1, "a")], "item_id long, words string")
    assert search(docs, "doc_id", "text", items.limit(0), "item_id", "words").count() == 0
    assert search(docs.limit(0), "doc_id", "text", items, "item_id", "words").count() == 0


def test_grid_opens_few_ranges_for_a_rare_term():
    columns = np.arange(10_000)
    grid = ImpactGrid(np.concatenate([np.zeros(10_000, np.int64), [1]]), np.append(columns, 77), np.append(columns % 5 + 1, 9))
    assert [part.tolist() for part in grid.search(np.array([0, 1]), np.array([1, 100]), 1, 1)] == [[77], [903]]
