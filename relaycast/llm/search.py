"""Exact ranked search: the documents that score highest for each query.

A document scores a whole number for every term that it shares with the query; rare terms
and terms that take a large part of a short text count most. The terms' scores make up the
document's vector.

A search reads the vectors in segments. In a segment, each term has a list of the documents
that hold it, cut into blocks of documents with similar vectors. The summary of a block
holds the largest score of every term in it, so what the summary gives a query is at least
what any document of the block gets. A block is skipped only when that is less than the
query's lowest result so far. The rarest terms come first: their lists are short and soon
yield good results, after which most blocks of the long lists fail.

Segments are independent of each other, so no list of a frequent term is ever gathered in
one place. Only the best results of each task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.llm.words import plain_table
from relaycast.operators.joins import join_small
from relaycast.session import checkpoint_root, ship_library

BEST = 10
BLOCK_DOCUMENTS = 64
SEGMENT_POSTINGS = 1 << 20   # terms of all documents in a segment, but for a single larger document
QUERIES = 1000               # searched for at the same time; more go in several passes
_DIRECTIONS = 8              # numbers that stand for a vector when similar ones are sought
_PLAIN = plain_table()
_LAST = 2 ** 63 - 1          # stands for a missing key, which comes last


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Segment:
    """Vectors of some documents, with a list of documents for each term."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray, scores: np.ndarray, vocabulary: int):
        self.keys, self.sizes, self.ids, self.scores, self.vocabulary = keys, sizes, ids, scores, vocabulary
        self.starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.documents = owner[np.argsort(ids, kind="stable")]
        self.ends = np.cumsum(np.bincount(ids, minlength=vocabulary))
        self.most = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.most, ids, scores)
        directions = np.random.default_rng(0).normal(size=(_DIRECTIONS, vocabulary))
        self.sketch = np.stack([np.bincount(owner, scores * d[ids], minlength=len(sizes)) for d in directions], axis=1)
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents, the block of each, and the blocks' summaries."""
        found = self.documents[(self.ends[term - 1] if term else 0):self.ends[term]]
        # Every document joins the most similar of some documents from all over the list.
        centres = self.sketch[found[::BLOCK_DOCUMENTS]]
        block = (self.sketch[found] @ centres.T).argmax(axis=1) if len(centres) > 1 else np.zeros(len(found), int)
        places = _ranges(self.starts[found], self.sizes[found])
        summary = np.zeros(max(1, len(centres)) * self.vocabulary, np.int64)
        np.maximum.at(summary, np.repeat(block, self.sizes[found]) * self.vocabulary + self.ids[places], self.scores[places])
        return found, block, summary.reshape(-1, self.vocabulary)

    def totals(self, documents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Each document's score for a query, given which terms it has."""
        places = _ranges(self.starts[documents], self.sizes[documents])
        sums = np.append(0, np.cumsum(self.scores[places] * wanted[self.ids[places]]))
        ends = np.cumsum(self.sizes[documents])
        return sums[ends] - sums[ends - self.sizes[documents]]


class Results:
    """The best documents found so far for each query."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, best: int):
        self.best = best
        # Terms by falling weight, each with the queries that hold it.
        self.queries = [q[np.argsort(-weights[q], kind="stable")] for q in queries]
        self.holders: dict[int, list[tuple[int, int]]] = {}
        for number, q in enumerate(self.queries):
            for place, term in enumerate(q):
                self.holders.setdefault(int(term), []).append((number, place))
        self.order = sorted(self.holders, key=lambda t: (-weights[t], t))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self.blocks = self.skipped = 0

    def floor(self, query: int) -> int:
        """The least score that can still change the query's results."""
        scores, _ = self.found[query]
        return max(1, int(scores[-1])) if len(scores) == self.best else 1

    def add(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.found[query][0], scores), np.append(self.found[query][1], keys)
        top = np.lexsort((keys, -scores))[:self.best]
        self.found[query] = scores[top], keys[top]

    def search(self, segment: Segment) -> None:
        """Take the segment's documents into account."""
        wanted = np.zeros((len(self.queries), segment.vocabulary), bool)
        seen = np.zeros((len(self.queries), len(segment.keys)), bool)
        rest = []
        for number, q in enumerate(self.queries):
            wanted[number, q] = True
            rest.append(np.cumsum(segment.most[q][::-1])[::-1])
        for term in self.order:
            # Documents not seen yet hold none of the terms before, so only the others count.
            open_ = [(q, place) for q, place in self.holders[term] if segment.most[term] and rest[q][place] >= self.floor(q)]
            if not open_:
                continue
            documents, block, summary = segment.blocks(term)
            for q, place in open_:
                passed = summary[:, self.queries[q][place:]].sum(axis=1) >= self.floor(q)
                self.blocks, self.skipped = self.blocks + len(passed), self.skipped + int((~passed).sum())
                new = documents[passed[block] & ~seen[q, documents]]
                if len(new):
                    seen[q, new] = True
                    scores = segment.totals(new, wanted[q])
                    good = scores >= self.floor(q)
                    self.add(q, scores[good], segment.keys[new[good]])


def _segments(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The batch in pieces of about ``SEGMENT_POSTINGS`` terms."""
    sizes = batch["ids"].map(len)
    for _, piece in batch.groupby((sizes.cumsum() - sizes) // SEGMENT_POSTINGS):
        yield piece


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]], best: int) -> DataFrame:
    """``query``, ``key`` and ``score`` of the best documents of each task, for numbered queries."""
    number = {term: i for i, term in enumerate(sorted({t for _, q in queries for t in q}))}

    @F.pandas_udf("n long, ids array<int>, counts array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms(text)
            known = {number[w]: n for w, n in Counter(words).items() if w in number}
            rows.append((len(words), np.array(list(known), np.int32), np.array(list(known.values()), np.int32)))
        return pd.DataFrame(rows, columns=["n", "ids", "counts"])

    vectors = docs.select("key", count("text").alias("of")).select("key", "of.*").filter("n > 0").checkpoint()
    size = vectors.agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("terms")).first()
    holding = {r["id"]: r["count"] for r in vectors.select(F.explode("ids").alias("id")).groupBy("id").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * size.texts + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(number))], np.int64)
    wanted = [np.array(sorted({number[t] for t in q}), np.int64) for _, q in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = Results(wanted, weights, best)
        for batch in batches:
            for piece in _segments(batch):
                sizes = piece["ids"].map(len).to_numpy()
                ids, counts = np.concatenate(piece["ids"].tolist()), np.concatenate(piece["counts"].tolist()).astype(np.int64)
                length = 10 + 90 * piece["n"].to_numpy() * size.texts // size.terms
                scores = weights[ids] * (10 ** 9 * counts // (1000 * counts + 8 * np.repeat(length, sizes)))
                results.search(Segment(piece["key"].to_numpy(), sizes, ids, scores, len(number)))
        for (query, _), (scores, keys) in zip(queries, results.found):
            yield pd.DataFrame({"query": query, "key": keys, "score": scores})

    return vectors.filter("size(ids) > 0").mapInPandas(search, "query long, key long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key``, ``rank``, ``key`` and ``score`` of the ``best`` documents for each query.

    With N texts that have a term, L terms in all of them, n in a text, df texts that hold a
    term and tf of it in the text, a term gives floor(1000 ln((2N + 2) / (2df + 1))) times
    10^9 tf div (1000 tf + 8m), where m = 10 + 90 n N div L. Each of a query's terms counts once.

    Only scores above 0 are results; of equal ones the smaller key comes first, a missing
    key last. Null texts have no terms. Rows that repeat are results of their own, and
    repeated queries are answered each. Keys are whole numbers. Other columns play no part.
    """
    ship_library(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    asked = queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text"),
                           F.monotonically_increasing_id().alias("query")).checkpoint()
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("key"), F.col(text).alias("text"))
    passes = max(1, -(-asked.count() // QUERIES))
    found = None
    for i in range(passes):
        some = [(r["query"], terms(r["text"])) for r in asked.filter(F.col("query") % passes == i).collect()]
        part = _search(rows, some, best)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    ranked = found.withColumn("rank", place).filter(F.col("rank") <= best)
    return join_small(ranked, asked.select("query", "item"), "query").select(
        F.col("item").alias(query_key), "rank", F.nullif("key", F.lit(_LAST)).alias(key), "score")
