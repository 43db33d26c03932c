"""Ranked search against a plain search that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from relaycast.llm import search

SCHEMA = "doc_id long, text string, score string, query string"


def plain_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, best):
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    held = [(doc_id, c, c.total()) for doc_id, c in held if c]
    n, length = len(held), sum(size for *_, size in held)
    found = []
    for item, text in queries:
        scores = []
        for doc_id, counts, size in held:
            m, score = 10 + 90 * size * n // length, 0
            for term in set(plain_terms(text)) & set(counts):
                df = sum(term in c for _, c, _ in held)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("segment", [200, 1 << 20])
def test_results_match_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(search, "QUERIES", 9)
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("Stone", "river", "été", "x1", "日") for b in range(12)]
    frequency = [1 / (i + 1) for i in range(len(words))]

    def made(n):
        return pick.choice([" ", "_", "\n"]).join(pick.choices(words, frequency, k=n))

    docs = [(i, made(pick.randrange(1, 60))) for i in range(300)]
    docs += [(1000, docs[7][1]), (1001, docs[7][1]), (None, docs[7][1]), (2000, None), (2001, ""), (2002, " -\n"), (2003, made(5000))]
    queries = [(i, made(8)) for i in range(20)] + [(3, docs[7][1]), (3, docs[7][1]), (50, None), (51, "nowhere"), (None, "river3")]
    table = spark.createDataFrame([(*d, "s", "q") for d in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    found = [tuple(r) for r in search.search(table, asked, best=5).collect()]
    assert sorted(found, key=repr) == sorted(plain_search(docs, queries, 5), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "stone", "", "")], SCHEMA)
    asked = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert search.search(docs.limit(0), asked).count() == search.search(docs, asked.limit(0)).count() == 0
