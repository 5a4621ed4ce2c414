"""Parquet tables with exactly-once writes for streaming jobs.

Each write is staged in a hidden directory and then renamed to ``<version>-<kind>-<batch>``, so commits
are atomic and retried batches are detected and skipped. Like streaming checkpoints, this requires
atomic directory renames and a single writer at a time.

Committed directories are never modified or deleted, so a DataFrame read from a table keeps a consistent
point-in-time view. A commit is archived to a subdirectory only once it is two snapshots and many commits
old, which keeps listings short. ``superseded`` lists the directories that retention cleanup may delete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatetally import storage
from gatetally.sources.tables import stream_parquet

WRITES_PER_COMPACTION_CHECK = 30

_CHANGE, _SNAPSHOT = "change", "snapshot"
_OLDER = "_older"
_BATCH_NAME = re.compile(r"[\w.-]+")
_COMMIT_NAME = re.compile(rf"(\d+)-({_CHANGE}|{_SNAPSHOT})-({_BATCH_NAME.pattern})")


class Commit(NamedTuple):
    """A completed write. A snapshot supersedes all commits that sort before it."""

    version: int
    kind: str
    batch: str

    @property
    def name(self) -> str:
        """The commit's directory name."""
        return f"{self.version:010d}-{self.kind}-{self.batch}"


class Table:
    """An unkeyed table that supports appends and full overwrites.

    Passing a ``batch`` name makes a write idempotent. Without a ``schema`` the table accepts
    any columns, but cannot be read before its first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known: list[Commit] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the commit listing for the duration of the block. Assumes there are no concurrent writers."""
        is_outermost, self._known = self._known is None, self.commits()
        try:
            yield
        finally:
            if is_outermost:
                self._known = None

    def append(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append ``rows`` and return the committed rows."""
        with self.listed_once():
            return self._write_once(rows, _CHANGE, batch)

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed rows.

        Readers see the previous data until the write commits. A table written with
        ``partition_by`` can be overwritten again but not appended to.
        """
        with self.listed_once():
            return self._write_once(rows, _SNAPSHOT, batch, partition_by)

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self.scan(self.live_commits())

    def stream(self, **options: str) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        storage.make_folder(self.spark, self.path)
        return stream_parquet(
            self.spark, self.path, self.schema, recursiveFileLookup="true", **options
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def written_by(self, batch: str) -> DataFrame | None:
        """Return the rows committed by ``batch``, or None if it has no commit in this table."""
        commits = [commit for commit in self.commits() if commit.batch == batch]
        return self.scan(commits) if commits else None

    def compact(self, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the live commits into one snapshot, applying the ``fold`` transform if given.

        This can run concurrently with the writer, but a streaming reader would receive duplicate rows.
        """
        live_commits = self.live_commits()
        if len(live_commits) > 1:
            compacted_df = (
                fold(self.scan(live_commits)) if fold else self.scan(live_commits)
            )
            self._write(
                compacted_df,
                Commit(live_commits[-1].version, _SNAPSHOT, uuid.uuid4().hex),
            )

    def compaction_due(self) -> bool:
        """Return whether to compact, based on the number of changes and their size relative to the base commit.

        These thresholds limit write amplification to a small multiple of the total rows written.
        """
        live_commits = self.live_commits()
        if not live_commits or len(live_commits) % WRITES_PER_COMPACTION_CHECK:
            return False
        return (
            2 * self.scan(live_commits[1:]).count()
            >= self.scan(live_commits[:1]).count()
        )

    def superseded(self) -> list[str]:
        """List the directories that are no longer needed by new readers or a restarted writer."""
        min_live_version = min(
            (commit.version for commit in self.live_commits()), default=0
        )
        archived = [
            f"{self.path}/{_OLDER}/{name}"
            for name in storage.child_names(self.spark, f"{self.path}/{_OLDER}")
        ]
        return archived + [
            self._folder(commit)
            for commit in self.commits()
            if commit.version < min_live_version
        ]

    def commits(self) -> list[Commit]:
        """List the commits that have not been archived, oldest first."""
        return self._list() if self._known is None else self._known

    def live_commits(self) -> list[Commit]:
        """List the commits that make up the current table contents."""
        commits = self.commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max((commit.version + 1 for commit in self.commits()), default=0)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        if commits:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*[self._folder(commit) for commit in commits])
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        # limit(0) lets the optimizer eliminate joins and unions with the empty table.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write_once(
        self,
        rows: DataFrame,
        kind: str,
        batch: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if batch and not _BATCH_NAME.fullmatch(batch):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-', not {batch!r}"
            )
        committed_df = self.written_by(batch) if batch else None
        if committed_df is not None:
            # Force evaluation: a streaming query only commits a micro-batch's state if its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return committed_df
        commit = Commit(self.next_version(), kind, batch or uuid.uuid4().hex)
        self._write(rows, commit, partition_by)
        return self.spark.read.schema(self.schema or rows.schema).parquet(
            self._folder(commit)
        )

    def _write(
        self, rows: DataFrame, commit: Commit, partition_by: Sequence[str] = ()
    ) -> None:
        if self.schema is not None:
            rows = rows.select(*self.schema.names).to(self.schema)
        storage.write_atomically(rows, self._folder(commit), partition_by)
        commits = sorted({*self.commits(), commit})
        if commit.kind == _SNAPSHOT:
            commits = self._file_away(commits)
        if self._known is not None:
            self._known = commits

    def _file_away(self, commits: list[Commit]) -> list[Commit]:
        """Archive the commits that no recent reader can be using, and return the remaining ones."""
        snapshot_indices = [
            0,
            *(
                index
                for index, commit in enumerate(commits)
                if commit.kind == _SNAPSHOT
            ),
        ]
        num_to_archive = max(
            0, min(snapshot_indices[-2], len(commits) - WRITES_PER_COMPACTION_CHECK)
        )
        for commit in commits[:num_to_archive]:
            # A concurrent compaction may have archived this commit already.
            if storage.exists(self.spark, self._folder(commit)):
                storage.rename(
                    self.spark,
                    self._folder(commit),
                    f"{self.path}/{_OLDER}/{commit.name}",
                )
        return commits[num_to_archive:]

    def _list(self) -> list[Commit]:
        matches = map(
            _COMMIT_NAME.fullmatch, storage.child_names(self.spark, self.path)
        )
        return sorted(
            Commit(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a changelog in a ``Table``.

    An upsert writes only the changed rows, so its cost does not depend on the size of the table.
    Reads deduplicate to the latest row per key, and upserts compact the log when needed. Set ``order``
    to a column that readers filter on to have compaction sort the rows by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        key: Sequence[str],
        order: str | None = None,
    ):
        self.key, self.order = list(key), order
        self.log = Table(
            spark, path, schema and f"{schema}, _version bigint, _deleted boolean"
        )

    def upsert(
        self, rows: DataFrame, batch: str | None = None, deleted: Column | bool = False
    ) -> DataFrame:
        """Upsert ``rows`` by key, deleting the keys for which ``deleted`` is true.

        Keys must be unique within ``rows``. Returns the committed rows, excluding tombstones.
        """
        with self.log.listed_once():
            committed_df = self.log.append(self._stamped(rows, deleted), batch)
            if self.log.compaction_due():
                self.compact()
        return _drop_tombstones(committed_df)

    def load(self, rows: DataFrame) -> DataFrame:
        """Initialize the table with ``rows`` if it has no commits. Returns those rows in either case."""
        return rows if self.exists() else self.replace(rows)

    def replace(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed rows."""
        return _drop_tombstones(self.log.replace(self._stamped(rows, False), batch))

    def read(
        self, scan_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``scan_filter``.

        ``scan_filter`` is applied before deduplication, so if it keeps a row it must also keep all
        newer versions of that key. Any predicate on the key satisfies this.
        """
        commits = self.log.live_commits()
        changes = (
            scan_filter(self.log.scan(commits))
            if scan_filter
            else self.log.scan(commits)
        )
        return _drop_tombstones(self._newest(changes) if len(commits) > 1 else changes)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.log.exists()

    def compact(self) -> None:
        """Compact the changelog into a snapshot of the current rows, which can be read without a shuffle."""

        def merge_changes(changes: DataFrame) -> DataFrame:
            current_df = self._newest(changes).filter(~F.col("_deleted"))
            return (
                current_df.orderBy(self.order, *self.key) if self.order else current_df
            )

        self.log.compact(merge_changes)

    def _stamped(self, rows: DataFrame, deleted: Column | bool) -> DataFrame:
        return rows.withColumns(
            {"_version": F.lit(self.log.next_version()), "_deleted": F.lit(deleted)}
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


@contextmanager
def sole_writer(*stores: object) -> Iterator[None]:
    """Cache the commit listing of each table in ``stores``. The caller must be their only writer during the block."""
    with ExitStack() as stack:
        for store in stores:
            table = store.log if isinstance(store, KeyedTable) else store
            if isinstance(table, Table):
                stack.enter_context(table.listed_once())
        yield


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("_deleted")).drop("_version", "_deleted")
