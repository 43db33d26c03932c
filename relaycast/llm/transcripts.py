"""Chat formatting: recovers who said what in a plain-text transcript and renders it in one form.

A hidden Markov model runs over the lines of a transcript. Its states are roles, each as the
first line of a turn or a later one; what it sees of a line is its speaker marker, if any, its
length, whether it asks a question, and how the line before ended. The most likely sequence of states (Viterbi) gives the
turns, so a turn without a marker gets its role from the turns around it, and a line such as
"Note:" inside an answer does not start a new one.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.session import ship_library

SAMPLE = 2000   # transcripts to fit on, at most
_MARKER = regex.compile(r"^[ \t]*[#>*\[(<|]{0,4}[ ]?(\p{L}[\p{L}\d_ ]{0,20}?)[ ]?(?:[*\])>|]{0,3}:[*]{0,2}|[\])>|]{1,2})(?:[ \t]+|$)")
TURNS = "array<struct<role string, text string>>"


def _observed(lines: list[str]) -> list[tuple[str, ...]]:
    """What the model sees of each line, as ``feature=value``; the marker counts in lower case."""
    found, before = [], "start"
    for line in lines:
        marker, said = _MARKER.match(line), line.rstrip()
        found.append((f"marker={marker[1].lower() if marker else ''}", f"before={before}", f"length={len(said).bit_length()}",
                      f"asks={int(said.endswith('?'))}"))
        before = "blank" if not said else said[-1] if said[-1] in ".?!:,;" else "open"
    return found


@dataclass
class TurnModel:
    """Log probabilities of first states, of the next state and of each feature's values in each state."""

    states: list[tuple[str, bool]]
    first: np.ndarray
    following: np.ndarray
    seen: dict[str, np.ndarray]
    unseen: dict[str, np.ndarray]

    def emitted(self, seen: tuple[str, ...]) -> np.ndarray:
        """Log probability of a line's features in each state."""
        return sum(self.seen.get(value, self.unseen[value.split("=")[0]]) for value in seen)

    def path(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely role of each line and whether the line starts a turn."""
        best, back = None, []
        for seen in _observed(lines):
            emitted = self.emitted(seen)
            if best is None:
                best = self.first + emitted
            else:
                paths = best[:, None] + self.following
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + emitted
        state = int(best.argmax())
        found = [state]
        for step in reversed(back):
            state = int(step[state])
            found.append(state)
        return [self.states[s] for s in reversed(found)]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Roles and texts of a transcript's turns, without markers; blank texts have none."""
        if not text or not text.strip() or not self.states:
            return []
        lines = text.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, (role, starts) in zip(lines, self.path(lines)):
            if starts or not turns:
                turns.append((role, [_MARKER.sub("", line, count=1)]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(said).strip()} for role, said in turns]


def fit(labelled: DataFrame, text: str = "text", starts: str = "starts", sample: int = SAMPLE) -> TurnModel:
    """Fit on transcripts whose turns are known: ``starts`` maps the first line's number to the role.

    Takes ``sample`` transcripts at most, chosen by hash. Counts of states and sightings are
    smoothed by adding a small number to each.
    """
    ship_library(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(starts).alias("starts")).filter("text is not null and size(starts) > 0")

    def count(batches):
        for batch in batches:
            found = Counter()
            for content, begins in zip(batch["text"], batch["starts"]):
                role, before = None, "first"
                begins = dict(begins)
                for i, seen in enumerate(_observed(content.split("\n"))):
                    role = begins.get(i, role)
                    state = f"{role}\t{int(i in begins)}"
                    found["next", before, state] += 1
                    found.update(("seen", state, value) for value in seen)
                    before = state
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["kind", "state", "what", "n"])

    chosen = rows.orderBy(F.xxhash64("text")).limit(sample)
    counts = chosen.mapInPandas(count, "kind string, state string, what string, n long").groupBy(
        "kind", "state", "what").agg(F.sum("n").alias("n")).toPandas()
    table = {(k, s, w): n for k, s, w, n in counts.itertuples(index=False)}
    names = sorted({s for k, s, _ in table if k == "seen"})
    values: dict[str, list[str]] = {}
    for value in sorted({w for k, _, w in table if k == "seen"}):
        values.setdefault(value.split("=")[0], []).append(value)

    def logs(kind, state, whats):
        found = np.array([table.get((kind, state, w), 0) for w in whats] + [0], float) + 0.01
        return np.log(found / found.sum())

    seen, unseen = {}, {}
    for feature, those in values.items():
        shares = np.array([logs("seen", s, those) for s in names])
        seen |= {value: shares[:, i] for i, value in enumerate(those)}
        unseen[feature] = shares[:, -1]
    return TurnModel(
        [(s.split("\t")[0], s.endswith("1")) for s in names], logs("next", "first", names)[:-1],
        np.array([logs("next", s, names)[:-1] for s in names]).reshape(len(names), -1), seen, unseen)


def format_chats(docs: DataFrame, model: TurnModel, text: str = "text") -> DataFrame:
    """Add ``turns`` (role and text of each) and ``chat`` (all turns in canonical form) to every row.

    Null and blank texts have no turns and an empty chat. Input columns of these names are
    replaced.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf(TURNS)
    def parse(texts: pd.Series) -> pd.Series:
        return pd.Series([model.turns(t) for t in texts], dtype="object")

    rendered = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
    return docs.withColumn("turns", parse(F.col(text))).withColumn("chat", rendered)
