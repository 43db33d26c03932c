"""Toxicity on made-up texts: held-out documents, sentences at fault, and scores against plain loops."""

from __future__ import annotations

import math
import random
import re

import pytest

from relaycast.llm import toxicity

SCHEMA = "doc_id long, text string, score string, offending string"
NEUTRAL = "river stone market window paper garden letter music winter summer road bridge".split()
#: Made-up words that stand for insults in this test.
RUDE = ["gnarfo", "bleztig", "krumplok"]


def prose(seed: int, rude: bool) -> tuple[str, str | None]:
    """A text of five sentences and the one with a rude word in it."""
    pick = random.Random(seed)
    made = [" ".join(pick.choices(NEUTRAL, k=8)) for _ in range(5)]
    if not rude:
        return "É! " + ". ".join(made), None
    made[2] = made[2].replace(" ", f" {pick.choice(RUDE)}{pick.choice(['', 's', 'ed', 'er'])} ", 1)
    return "É! " + ". ".join(made), made[2]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame([(i, prose(i, i % 3 == 0)[0], "s", "o") for i in range(180)] + [(None, "x", "s", "o")], SCHEMA)
    labels = [(i, int(i % 3 == 0)) for i in range(180)] + [(3, 1), (5, None), (None, 1), (999, 1)]
    return toxicity.fit(docs.repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic")


def test_new_documents_and_their_sentences(spark, model):
    made = {i: prose(i, i % 3 == 0) for i in range(1000, 1060)}
    docs = spark.createDataFrame([(i, text, "s", "o") for i, (text, _) in made.items()], SCHEMA)
    for r in toxicity.scored(docs, model).collect():
        text, sentence = made[r.doc_id]
        assert (r.score >= 0.5) == (sentence is not None)
        assert [text[x.start:x.stop] for x in r.offending] == ([sentence] if sentence else [])


def plain_score(text: str, model: toxicity.ToxicityModel) -> float:
    harmless = 1.0
    for sentence in re.split(r"[.!?\n]", text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), sentence))
        for i in range(0, len(words), toxicity.SENTENCE_WORDS):
            odds = model.base
            for word in words[i:i + toxicity.SENTENCE_WORDS]:
                data = word.encode()
                odds += sum(model.weights.get(x, 0) for x in {data + b" ", data[:4], data[:5], data[:6]})
            harmless *= 1 - 1 / (1 + math.exp(-odds))
    return 1 - harmless


def test_scores_match_plain_loops(spark, model):
    odd = [None, "", " \n", "...", "gnarfo", "É gnarfo\ngnarfo!? BLEZTIG", "stone " * 30000, "日本語 krumplok " * 60, "gnarfo", "gnarfo"]
    docs = spark.createDataFrame([(None, t, "s", "o") for t in odd], SCHEMA).coalesce(1)
    found = toxicity.scored(docs, model).collect()
    assert len(found) == len(odd)
    for text, r in zip(odd, found):
        assert r.text == text and r.score == pytest.approx(plain_score(text or "", model), abs=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "gnarfo", "s", "o")], SCHEMA)
    none = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"), "toxic")
    assert toxicity.scored(docs, none).first().score < 0.01
    assert toxicity.scored(docs.limit(0), none).count() == 0
