"""Stored state as a log of commits.

``<root>/commits`` holds one small file per finished run, numbered in the order in which the
runs took effect; a run starts from the state of the newest commit, its parent.  A commit
names the folder with the three tables, ``<root>/tables/<attempt>/{shows,members,show_members}``,
and the change logs, if any, that are applied on top of them: when many batches land
together, each batch gets its own readable state without a rewrite of all tables for each.

The commit file appears, by a rename, only after everything that it names is written, so a
run that dies half-way leaves no half state behind, and the next one starts from the same
parent.  One writer at a time is assumed; a second one fails to commit.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rostersync import schemas
from rostersync.operators import merge

STATE_TABLES = ("shows", "members", "show_members")


@dataclass
class State:
    shows: DataFrame
    members: DataFrame
    show_members: DataFrame


def merged_state(state: State, changes: DataFrame) -> State:
    """The stored tables after applying a run's change log."""
    return State(
        shows=merge.upsert_shows(state.shows, changes),
        members=merge.upsert_members(state.members, changes),
        show_members=merge.replace_rosters(state.show_members, changes),
    )


@dataclass(frozen=True)
class Commit:
    """One run that took effect: its place in the log, what it applied and the attempt that wrote its files."""

    number: int
    name: str
    attempt: str

    @property
    def batch(self) -> int | None:
        """The landed batch, if the run applied a single one."""
        return int(self.name.removeprefix("batch-")) if self.name.startswith("batch-") else None


def new_attempt(source: str = "run") -> str:
    """A name for the files of one try at a run; ``source`` tells what handed it its input."""
    return f"{source}-{uuid.uuid4().hex[:12]}"


class StateLog:
    """The commits under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if name[0].isdigit())

    def _read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _put(self, name: str, text: str) -> None:
        """Write a small file that appears whole or not at all, and never replaces another."""
        draft, final = self._path(f"{name.rpartition('/')[0]}/_{uuid.uuid4().hex}"), self._path(name)
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text + "\n", "utf-8"))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise FileExistsError(f"{final} exists: another run has committed since this one began")

    def commits(self) -> list[Commit]:
        """All commits, oldest first."""
        # A run's name may hold dots; its number and attempt do not.
        parts = ((number, *rest.rsplit(".", 1)) for number, rest in (name.split(".", 1) for name in self._names("commits")))
        return [Commit(int(number), name, attempt) for number, name, attempt in parts]

    def _content(self, commit: Commit | None) -> dict:
        if commit is None:
            return {"tables": None, "layers": []}
        return json.loads(self._read(f"commits/{commit.number:012d}.{commit.name}.{commit.attempt}"))

    def changes(self, attempt: str) -> DataFrame:
        """The change log that an attempt wrote."""
        return self.spark.read.parquet(f"{self.root}/runs/{attempt}/changes")

    def state(self, commit: Commit | None, initial: State) -> State:
        """The stored tables after a commit; ``initial`` stands for the state before the first one."""
        content = self._content(commit)
        state = initial
        if content["tables"]:
            folder = f"{self.root}/tables/{content['tables']}"
            state = State(**{n: self.spark.read.schema(schemas.TABLES[n]).parquet(f"{folder}/{n}") for n in STATE_TABLES})
        for attempt, through in content["layers"]:
            state = merged_state(state, self.changes(attempt).where(F.col("batch_id") <= through))
        return state

    def newest(self, initial: State) -> State:
        """The stored tables as the last commit left them."""
        commits = self.commits()
        return self.state(commits[-1] if commits else None, initial)

    def find(self, name: str) -> Commit | None:
        """The last commit of a run with this name."""
        return next((c for c in reversed(self.commits()) if c.name == name), None)

    def write_tables(self, state: State, attempt: str) -> None:
        """Write the three tables of an attempt as concurrent Spark jobs."""
        folder = f"{self.root}/tables/{attempt}"
        with ThreadPoolExecutor(max_workers=len(STATE_TABLES)) as pool:
            writes = [pool.submit(getattr(state, n).write.mode("errorifexists").parquet, f"{folder}/{n}") for n in STATE_TABLES]
            for write in writes:
                write.result()

    def _commit(self, parent: Commit | None, name: str, attempt: str, content: dict) -> Commit:
        commit = Commit(parent.number + 1 if parent else 1, name, attempt)
        content["parent"] = parent.number if parent else None
        self._put(f"commits/{commit.number:012d}.{name}.{attempt}", json.dumps(content))
        return commit

    def commit_tables(self, parent: Commit | None, name: str, attempt: str) -> Commit:
        """Make the tables that an attempt has written the newest state."""
        return self._commit(parent, name, attempt, {"tables": attempt, "layers": []})

    def commit_batch(self, base: Commit | None, parent: Commit | None, batch: int, attempt: str) -> Commit:
        """Make ``base`` plus an attempt's change log up to ``batch`` the newest state."""
        content = self._content(base)
        layers = [*content["layers"], [attempt, batch]]
        return self._commit(parent, f"batch-{batch}", attempt, {"tables": content["tables"], "layers": layers})

    def finished(self) -> int:
        """The number of the last commit whose follow-up work (notifications, documents) is done."""
        return max((int(name) for name in self._names("finished")), default=0)

    def mark_finished(self, commit: Commit) -> None:
        if commit.number > self.finished():
            self._put(f"finished/{commit.number:012d}", commit.name)


def write_state(state: State, root: str, name: str = "tables") -> Commit:
    """Commit three given tables as the newest state under a root."""
    log = StateLog(state.shows.sparkSession, root)
    commits, attempt = log.commits(), new_attempt()
    log.write_tables(state, attempt)
    return log.commit_tables(commits[-1] if commits else None, name, attempt)
