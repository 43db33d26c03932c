"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A text is split by a pattern, and each piece is encoded by itself. The tokens of a piece
are the ones that merging would give: join the adjacent pair with the lowest rank until no
pair has one.

For every prefix of a piece there is exactly one token that its encoding can end with, and
the encoding without that token is the encoding of the shorter prefix. ``PrefixTable``
stores that last token for each prefix. A token that ends at a position is the right one if
it may follow the last token of the prefix before it, i.e. if merging the bytes of the two
gives these two tokens again. Whether two tokens may be neighbours does not depend on the
rest of the text.

So appending bytes extends the table and leaves the rest as it is, cutting a text back
needs no encoding at all, and after an edit only the pieces around it are encoded again
(:meth:`Encoder.reencode`).
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.session import ship_library

#: How texts are split before merging; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT)
_REMEMBERED = 1 << 18  # entries of an encoder's cache before it starts anew


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Vocabulary:
    """Ranked tokens and what follows from them: how tokens were merged and which may be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.may_follow = lru_cache(1 << 17)(self._may_follow)
        self.halves = lru_cache(None)(self._halves)

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token`` (two bytes at least)."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            i = pairs.index(min(pairs))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens gives the two tokens again.

        Takes the merges inside the tokens back, latest first, and looks at the pair that
        then meets at the border. If that pair could be merged earlier than the merge just
        taken back, merging would have crossed the border.
        """
        rank = self.ranks
        taken_back = len(rank)
        while True:
            across = rank.get(left + right, len(rank))
            if across < taken_back:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and rank[left] > rank[right]):
                taken_back = rank[left]
                left = self.halves(left)[1]
            else:  # of equal merges the left one comes first, so one at the border would precede this
                taken_back = rank[right] + 1
                right = self.halves(right)[0]


class PrefixTable:
    """The last token of each prefix of a piece; grows by appending bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; prefixes known so far keep their token."""
        ranks, follows, last = self.vocabulary.ranks, self.vocabulary.may_follow, self.last
        longest = self.vocabulary.longest
        start = len(self.data)
        self.data = data = self.data + more
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, max(0, end - longest) - 1, -1):
                token = data[begin:end]
                if token in ranks and (not begin or follows(last[begin], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends with byte {data[end - 1]}")

    def cut(self, length: int) -> None:
        """Keep the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1:]

    def ids(self) -> list[int]:
        """Token ids of the whole piece, read back from its end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


class Encoder:
    """Encodes texts piece by piece and remembers the pieces it has encoded."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Ids are kept as packed 32-bit integers, which join quickly and cost the garbage collector nothing.
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces. In sorted order, each keeps the tokens of what it shares with the one before."""
        table = PrefixTable(self.vocabulary)
        for piece in sorted(pieces):
            data = piece.encode()
            same = 0
            for old, new in zip(table.data, data):
                if old != new:
                    break
                same += 1
            table.cut(same)
            table.append(data[same:])
            self.pieces[piece] = array("i", table.ids()).tobytes()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.pieces) > _REMEMBERED:
            self.pieces = {}
        split = [_SPLIT.findall(text) for text in texts]
        self._learn(set(chain.from_iterable(split)) - self.pieces.keys())
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32) for pieces in split]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def reencode(self, text: str, start: int, stop: int, new: str) -> tuple[str, list[tuple[int, list[int]]]]:
        """The text with ``new`` in place of ``text[start:stop]``, and the pieces that changed.

        Returns the new text and, for each piece that had to be encoded again, its offset in
        the new text and its ids. The pieces before and after keep their tokens. Where a
        piece ends may depend on the character behind it, so encoding restarts at the first
        piece that reaches the edit; it stops where an old piece border is met again.
        """
        edited = text[:start] + new + text[stop:]
        shift = len(edited) - len(text)
        borders = [m.span() for m in _SPLIT.finditer(text)]
        restart = next((a for a, b in borders if b >= start), len(text))
        old = {a + shift for a, _ in borders if a >= stop}
        changed = []
        for match in _SPLIT.finditer(edited, restart):
            if match.start() in old and match.start() >= start + len(new):
                break
            changed.append((match.start(), self.encode(match.group())))
        return edited, changed


def _batches(texts: Iterable[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters; a longer text is a list of its own."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def _ship(spark: SparkSession) -> None:
    """Prepare the session: the library's code for the tasks, and small batches, as texts and ids may be long."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of each whole text; null has none.

    ``ranks`` is the content of a rank file, which travels with the tasks. Special tokens are
    treated as ordinary text. A column of the name ``ids`` is replaced.
    """
    _ship(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(Vocabulary(read_ranks(ranks)))
        for series in batches:
            yield pd.Series([x for some in _batches(t or "" for t in series) for x in encoder.encode_all(some)],
                            dtype="object")

    return docs.withColumn(ids, tokens(F.col(text)))


def digests(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: a check of encoding and decoding on every text.

    The first digest is of the decimal ids joined by commas, the second of the bytes that the
    ids decode to. Ids stay within the task, so no more than the digests are sent back. Null
    counts as the empty text.
    """
    _ship(docs.sparkSession)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summed_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(Vocabulary(read_ranks(ranks)))
        token = encoder.vocabulary.tokens.__getitem__
        decimal = {i: str(i) for i in encoder.vocabulary.tokens}.__getitem__

        def row(ids: list[int]) -> tuple[int, str, str]:
            return (len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                    hashlib.sha256(b"".join(map(token, ids))).hexdigest())

        for series in batches:
            yield pd.DataFrame([row(ids.tolist()) for some in _batches(t or "" for t in series)
                                for ids in encoder.encode_all(some)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    rest = [c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_digests", summed_up(F.col(text))).select(*rest, "_digests.*")


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add ``data``, the bytes that the token ids stand for; null ids give no bytes.

    Bytes rather than a string, since a single token may end inside a character.
    """
    _ship(docs.sparkSession)

    @F.pandas_udf("binary")
    def content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: token for token, rank in read_ranks(ranks).items()}.__getitem__
        for series in batches:
            yield pd.Series([b"".join(map(token, x.tolist())) if x is not None else b"" for x in series], dtype="object")

    return docs.withColumn(data, content(F.col(ids)))
