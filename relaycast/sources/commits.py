"""Tables that change by whole commits.

A commit writes its rows to a folder of its own and then adds one numbered entry to the
table's log. Readers only follow the log, so they see a commit wholly or not at all, and
what a stopped job left behind is never read. Two jobs cannot add the same number: the
second one fails if it relied on what it had read, and tries the next number otherwise.
"""

from __future__ import annotations

import json
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_ENTRY = "number long, key string, folder string, parts array<string>"


class CommitConflict(RuntimeError):
    """Another job has committed since this one read the table."""


class CommitLog:
    """The commits below one folder; ``parts`` of a commit are DataFrames by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, name: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/log/{name}")
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def entries(self) -> list:
        """All commits in order, as rows with ``number``, ``key``, ``folder`` and the names of their ``parts``."""
        store, folder = self._file(".")
        if not store.exists(folder):
            return []
        return sorted(self.spark.read.schema(_ENTRY).json(f"{self.path}/log").filter("number is not null").collect())

    def number(self) -> int:
        """Number of the newest commit, 0 before the first."""
        return max((e.number for e in self.entries()), default=0)

    def read(self, part: str, key: str | None = None) -> DataFrame | None:
        """Rows of ``part`` from the newest commit of each key, or of one; None if there is no commit."""
        newest = {e.key: e.folder for e in self.entries() if key in (None, e.key)}
        if not newest:
            return None
        return self.spark.read.parquet(*[f"{self.path}/data/{folder}/{part}" for folder in newest.values()])

    def read_parts(self, part: str, first: int = 1, last: int | None = None) -> DataFrame | None:
        """Rows of ``part`` from the commits numbered ``first`` to ``last`` that have it; None if there are none."""
        folders = [e.folder for e in self.entries()
                   if first <= e.number and (last is None or e.number <= last) and part in (e.parts or [])]
        return self.spark.read.parquet(*[f"{self.path}/data/{folder}/{part}" for folder in folders]) if folders else None

    def commit(self, key: str, parts: dict[str, DataFrame], expected: int | None = None, once: bool = False) -> int:
        """Add a commit, which replaces earlier ones of its key, and return its number.

        With ``expected``, the number of the newest commit that the rows rely on, a commit by
        another job in between raises :class:`CommitConflict`. With ``once``, a key that is
        there already stays as it is.
        """
        known = self.entries()
        if once and any(e.key == key for e in known):
            return next(e.number for e in known if e.key == key)
        folder = uuid4().hex
        for name, rows in parts.items():
            rows.write.parquet(f"{self.path}/data/{folder}/{name}")
        number = (self.number() if expected is None else expected) + 1
        while not self._add(number, key, folder, list(parts)):
            if expected is not None:
                raise CommitConflict(f"commit {number} of {self.path} is taken")
            number += 1
        return number

    def _add(self, number: int, key: str, folder: str, parts: list[str]) -> bool:
        store, file = self._file(f"{number:012d}.json")
        try:
            out = store.create(file, False)
        except Py4JJavaError:
            if store.exists(file):
                return False
            raise
        entry = {"number": number, "key": key, "folder": folder, "parts": parts}
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        return True
