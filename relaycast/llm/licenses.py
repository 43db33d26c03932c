"""Search for short license notices, also with small errors.

Texts are reduced to lower-case words with single spaces. A notice may occur with up to
one error (a character changed, added or missing) for every ``CHARS_PER_ERROR``. Cut into
one piece more than the errors allowed, it must contain one piece unchanged. One automaton
finds all pieces of all notices in a single pass; around each hit, a bounded-error match
checks the notice and gives its span and its number of errors.

Plain phrases are looked up as well, word for word, and count wherever they stand.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.words import plain_table
from relaycast.session import ship_library

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Common short notices as lower-case words, and the label of their license.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
CHARS_PER_ERROR = 10
_WORDS = plain_table()


def plain_words(text: str | None) -> str:
    """The text's words in lower case, each with a space before it and one at the end."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    return f" {b' '.join(words).decode()} " if words else ""


def spaces_before(plain: str, places: list[int]) -> list[int]:
    """Number of spaces in front of each of the ascending places, counted in one pass."""
    total, at, found = 0, 0, []
    for place in places:
        total, at = total + plain.count(" ", at, place), place
        found.append(total)
    return found


class NoticeFinder:
    """Finds notices in texts made by :func:`plain_words`."""

    def __init__(self, notices: dict[str, str]):
        self.notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARS_PER_ERROR
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice)}){{e<={errors}}}(?= )")
            self.notices.append((notice, label, errors, pattern))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in pairwise(cuts):
                pieces.setdefault(notice[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, plain: str) -> list[tuple[str, int, int, int]]:
        """Label, start, end and errors of the notices found; of overlapping ones the closest stays."""
        found = []
        searched = [0] * len(self.notices)
        for end, (length, places) in self.automaton.iter(plain):
            for n, offset in places:
                notice, label, errors, pattern = self.notices[n]
                start = end + 1 - length - offset
                if start + len(notice) <= searched[n]:
                    continue
                # A space is needed on either side, which the window must hold as well.
                match = pattern.search(plain, max(0, start - errors - 1), start + len(notice) + errors + 1)
                if match:
                    found.append((sum(match.fuzzy_counts), match.start(), match.end(), label))
                    searched[n] = match.end()
        kept: list[tuple[int, int, str, int]] = []
        for errors, start, end, label in sorted(found):
            # Kept notices do not overlap, so only the neighbours can be in the way.
            at = bisect(kept, (start,))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, label, errors))
        return [(label, start, end, errors) for start, end, label, errors in kept]


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
         notices: dict[str, str] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``notices`` to every row.

    ``phrases`` lists the exact phrases with label and first word, ``notices`` the notices
    with label, first word, number of words and similarity (1 less the share of characters
    that differ). Words count from 0. Null and empty texts have neither words nor hits.
    Input columns of these names are replaced.
    """
    ship_library(docs.sparkSession)
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices

    @F.pandas_udf("n_words long, phrases array<struct<label string, word long>>, "
                  "notices array<struct<label string, word long, words long, similarity double>>")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)

        def row(text):
            plain = plain_words(text)
            exact = []
            for phrase, label in phrases.items():
                places = [m.start() for m in regex.finditer(f" {regex.escape(phrase)} ", plain, overlapped=True)]
                exact += [{"label": label, "word": n} for n in spaces_before(plain, places)]
            found = finder.find(plain)
            before = spaces_before(plain, [a for _, a, *_ in found])
            near = [{"label": label, "word": n - 1, "words": plain.count(" ", a, b) + 1,
                     "similarity": 1 - errors / max(b - a, 1)} for n, (label, a, b, errors) in zip(before, found)]
            return max(plain.count(" ") - 1, 0), exact, near

        for texts in batches:
            yield pd.DataFrame([row(t) for t in texts], columns=["n_words", "phrases", "notices"])

    rest = [c for c in docs.columns if c not in ("n_words", "phrases", "notices")]
    return docs.withColumn("_hits", hits(F.col(text))).select(*rest, "_hits.*")
