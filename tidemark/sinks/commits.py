"""Several tables that change together.

A run writes new versions of its tables one after the other.  They count once
a commit file names them all, so a run that stops anywhere leaves every table
as it was, and repeating it does and reports the same work.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tidemark.sinks.keyed import KeyedTable
from tidemark.sinks.storage import VersionedTable, list_names, make_dirs, read_text, write_text


class CommitLog:
    """The commits of some tables, by name, in a folder of numbered files; the tables have one writer."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, VersionedTable]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), dict(tables)
        self._seen: dict[str, list[int]] = {}
        self._running = False
        self.reopen()

    def _names(self) -> list[str]:
        return sorted(name for name in list_names(self.spark, self.root) if name.startswith("c"))

    def include(self, tables: dict[str, VersionedTable]) -> None:
        """Let more tables take part; those that an earlier commit names go back to it."""
        self.tables |= tables
        self.reopen()

    def reopen(self) -> None:
        """Take every table back to the last commit; before the first one, tables are left alone."""
        names = self._names()
        if names:
            versions = json.loads(read_text(self.spark, f"{self.root}/{names[-1]}"))
            for name, table in self.tables.items():
                table.settle(versions.get(name))

    def commit(self, run: str | None = None) -> None:
        """Let the current version of each table count, as the result of the run of that name."""
        versions = {name: table.current_version() for name, table in self.tables.items()}
        number = int(self._names()[-1][1:9]) + 1 if self._names() else 1
        make_dirs(self.spark, self.root)
        write_text(self.spark, f"{self.root}/c{number:08d}{_mark(run)}", json.dumps(versions))
        for name, table in self.tables.items():
            seen = self._seen.setdefault(name, [])
            if versions[name] is not None and versions[name] not in seen:
                seen.append(versions[name])
                if isinstance(table, KeyedTable):
                    table.expire(seen)

    def finished(self, run: str) -> bool:
        """Whether a run of that name has been committed."""
        return any(name.endswith(_mark(run)) for name in self._names())

    @contextmanager
    def run(self, name: str | None = None, commit: bool = True) -> Iterator[None]:
        """Commit what is written inside, or nothing if it fails; a run inside another one is part of it.

        With ``commit`` off the run ends as one that stopped before its commit.
        """
        if self._running:
            yield
            return
        self.reopen()
        self._running = True
        try:
            yield
            if commit:
                self.commit(name)
        finally:
            self._running = False
            self.reopen()


def _mark(run: str | None) -> str:
    """The part of a commit's file name that tells which run made it."""
    return "" if run is None else "-" + hashlib.sha256(run.encode()).hexdigest()[:32]
