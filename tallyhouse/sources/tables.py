"""Parquet tables with atomic, idempotent commits.

Every write is staged in a hidden folder and then renamed to `commit=<number>.<mode>.<run id>`. Commits are
immutable, so readers never see a partial write, a retried run can detect that it has already committed,
and each commit also serves as the change feed for the next layer. The requirements are the same as for
streaming checkpoints: atomic folder renames and a single writer per table at a time.

A run that spans several days may replace its own rows. It flags them in the `superseded` column, which
keeps them in the change feed but excludes them from the table's current snapshot.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, substring_index, xxhash64

from tallyhouse.feeds import Columns, to_ddl
from tallyhouse.functions import all_of, alias_columns
from tallyhouse.session import materialise
from tallyhouse.sources.files import Folder, escape_glob
from tallyhouse.sources.key_ranges import build_key_range_filter

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# A compaction replaces all commits from a given number onwards, and stores that number in place of a run id.
_COMPACTED_APPENDS = "compact"
_COMPACTED_UPSERTS = "compact-upserts"

_COMMIT = "commit"
_SUMMARY_FILE = "_summary.json"
_SUPERSEDED = "superseded"

# Minimum number of consecutive small commits that are worth compacting.
COMPACTION_THRESHOLD = 16

# Commits of at least LARGE_COMMIT_ROWS are never compacted. Below _SMALL_ROW_THRESHOLD, fixed overhead dominates.
LARGE_COMMIT_ROWS = 50_000_000
_SMALL_ROW_THRESHOLD = 1000

# Maximum number of lookup keys to broadcast. A row count is used because Spark's estimate, based on
# compressed file sizes, can be very inaccurate.
BROADCAST_ROWS = 1_000_000


def create_empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that lets the optimiser prune the joins and unions that use it."""
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"cast(null as {data_type}) as {name}"
                for name, data_type in columns.items()
            )
        )
        .limit(0)
    )


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select the given columns by name and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"cast({name} as {data_type}) as {name}"
            for name, data_type in columns.items()
        )
    )


def observe_metrics(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` that collects metrics on write, without an extra pass."""
    observation = Observation()
    return df.observe(observation, *alias_columns(**measures)), observation


def write_with_metrics(
    df: DataFrame, path: str, partition_by: Sequence[str], **measures: Column
) -> dict:
    """Write Parquet to a new folder and return the observed metrics, including `row_count`."""
    observed, observation = observe_metrics(df, row_count=count(lit(1)), **measures)
    observed.write.partitionBy(*partition_by).parquet(path)
    return observation.get


def materialise_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame and return it with the observed metrics, including `row_count`."""
    observed, observation = observe_metrics(df, row_count=count(lit(1)), **measures)
    return materialise(observed), observation.get


@dataclass(frozen=True)
class Commit:
    number: int
    mode: str
    run_id: str

    @property
    def folder(self) -> str:
        return f"{_COMMIT}={self.number:08d}.{self.mode}.{self.run_id}"

    @property
    def is_compaction(self) -> bool:
        return self.mode in (_COMPACTED_APPENDS, _COMPACTED_UPSERTS)

    @property
    def replaces_by_key(self) -> bool:
        return self.mode in (UPSERT, _COMPACTED_UPSERTS)

    @property
    def covers_from(self) -> int:
        """The commit number from which this commit supersedes earlier ones."""
        if self.is_compaction and self.run_id.isdigit():
            return int(self.run_id)
        return 0 if self.is_compaction or self.mode == REPLACE else self.number


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active: list[Commit] = []
    for commit in commits:
        while active and active[-1].number >= commit.covers_from:
            active.pop()
        active.append(commit)
    return active


class Table:
    """A table stored as a folder of commits. `key` is the upsert key; null keys never match.

    `cluster_by` is the column used for batch lookups. Files are sorted by it, so lookups can use Parquet
    statistics to skip files and pages outside the batch's key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.columns = columns
        self.key = key
        self.partition_by = partition_by
        self.cluster_by = cluster_by

    def commits(self) -> list[Commit]:
        """Return the commits that changed the data, oldest first. Compactions are excluded."""
        return [commit for commit in self._all_commits() if not commit.is_compaction]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        return _get_active_commits(self._all_commits())

    def commit_of(self, run_id: str) -> Commit | None:
        return next(
            (commit for commit in self.commits() if commit.run_id == run_id), None
        )

    def summary(self, run_id: str | None = None) -> dict:
        """Return the write metrics of a run (the latest by default), or an empty dict if it has no commit.

        Metrics missing from a commit are carried forward, so high-water marks can be read without a scan.
        """
        commit = (
            self.commit_of(run_id)
            if run_id
            else next(reversed(self._all_commits()), None)
        )
        return self._summary_of(commit) if commit else {}

    def read(
        self, matching: DataFrame | None = None, at_most: int | None = None
    ) -> DataFrame:
        """Read the current snapshot. The result is not affected by later commits.

        `matching` filters the table with a semi join on all of its columns, whose values an upsert must
        never change. It is broadcast when small, to avoid shuffling the table. Pass an upper bound on its
        row count as `at_most` to skip counting it.
        """
        return self._current(self.live_commits(), matching, at_most)

    def differences(self, since: int) -> DataFrame:
        """Return the changes after commit number `since`, with `sign` 1 for added rows and -1 for removed rows."""
        commits = self._all_commits()
        new_commits = [
            commit
            for commit in commits
            if commit.number > since and not commit.is_compaction
        ]
        added = self._current(
            _get_active_commits(new_commits if since else commits)
        ).withColumn("sign", lit(1))
        if not since or all(commit.mode == APPEND for commit in new_commits):
            return added
        is_replaced = any(commit.mode == REPLACE for commit in new_commits)
        previous_commits = _get_active_commits(
            [commit for commit in commits if commit.number <= since]
        )
        removed = self._current(
            previous_commits, None if is_replaced else added.select(*self.key)
        )
        return added.unionByName(removed.withColumn("sign", lit(-1)))

    def changes(self, run_id: str | None = None) -> DataFrame:
        """Return the rows written by a run (all runs by default), including superseded rows."""
        commits = [
            commit for commit in self.commits() if run_id in (None, commit.run_id)
        ]
        return self._scan(commits).selectExpr(*self.columns)

    def stream(self) -> DataFrame:
        """Read the table's `changes` as a stream. Commits are never split across micro-batches."""
        reader = self.spark.readStream.schema(to_ddl(self.columns)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            f"{escape_glob(self.folder.path)}/{_COMMIT}=*.{{{APPEND},{UPSERT},{REPLACE}}}.*"
        )

    def append(self, df: DataFrame, run_id: str, **measures: Column) -> dict:
        """Append rows. Like the other write methods, this returns the summary and is idempotent per run."""
        return self._write(df, run_id, APPEND, measures)

    def upsert(self, df: DataFrame, run_id: str, **measures: Column) -> dict:
        """Insert rows, replacing all existing rows with the same key."""
        return self._write(df, run_id, UPSERT, measures)

    def replace(self, df: DataFrame, run_id: str, **measures: Column) -> dict:
        """Overwrite the table's contents with `df`."""
        return self._write(df, run_id, REPLACE, measures)

    def compact(self, min_commits: int = COMPACTION_THRESHOLD) -> None:
        """Compact the latest commits into one, if at least `min_commits` of them are of similar size.

        A commit is included only if the others combined are at least as large. Each rewrite therefore doubles
        the size of a row's commit, so the write volume scales with the batches rather than the table size.
        """
        active, candidates, sizes, to_compact = self.live_commits(), [], [], []
        for commit in reversed(active if len(active) >= min_commits else []):
            if (size := self._summary_of(commit)["row_count"]) >= LARGE_COMMIT_ROWS:
                break
            candidates = [commit, *candidates]
            sizes = [*sizes, max(size, _SMALL_ROW_THRESHOLD)]
            if 2 * max(sizes) <= sum(sizes):
                to_compact = candidates
        if to_compact and len(to_compact) >= min_commits:
            mode = (
                _COMPACTED_UPSERTS
                if any(commit.replaces_by_key for commit in to_compact)
                else _COMPACTED_APPENDS
            )
            df = self._in_even_files(self._unreplaced(to_compact, lambda scan: scan))
            with self.folder.staging() as staging_path:
                self._commit(
                    staging_path,
                    str(to_compact[0].number),
                    mode,
                    self._write_files(df, staging_path, {}),
                )

    def publish(self, staging_path: str, run_id: str, mode: str, summary: dict) -> None:
        """Publish staged Parquet files as the next commit. The staging folder may be missing if there were no rows."""
        if not self.commit_of(run_id):
            self._commit(staging_path, run_id, mode, summary)

    def _commit(self, staging_path: str, run_id: str, mode: str, summary: dict) -> None:
        last_commit = next(reversed(self._all_commits()), None)
        new_metrics = {
            name: value for name, value in summary.items() if value is not None
        }
        merged_summary = (
            self._summary_of(last_commit) if last_commit else {}
        ) | new_metrics
        Folder(self.spark, staging_path).write_text(
            _SUMMARY_FILE, json.dumps(merged_summary, default=str)
        )
        self.folder.move_in(
            staging_path,
            Commit(last_commit.number + 1 if last_commit else 1, mode, run_id).folder,
        )

    def _all_commits(self) -> list[Commit]:
        labels = (
            name.removeprefix(f"{_COMMIT}=")
            for name in self.folder.names()
            if name.startswith(_COMMIT)
        )
        return [
            Commit(int(number), mode, run_id)
            for number, mode, run_id in (label.split(".", 2) for label in labels)
        ]

    def _summary_of(self, commit: Commit) -> dict:
        return json.loads(self.folder.read_text(f"{commit.folder}/{_SUMMARY_FILE}"))

    def _write(
        self, df: DataFrame, run_id: str, mode: str, measures: dict[str, Column]
    ) -> dict:
        if not self.commit_of(run_id):
            with self.folder.staging() as staging_path:
                self.publish(
                    staging_path,
                    run_id,
                    mode,
                    self._write_files(df, staging_path, measures),
                )
        return self.summary(run_id)

    def _in_even_files(self, df: DataFrame) -> DataFrame:
        if self.cluster_by:
            # Salt with a row hash so that a skewed value, such as null, can span several files.
            return df.repartitionByRange(self.cluster_by, xxhash64(*self.columns))
        return df.hint("rebalance", *self.partition_by)

    def _write_files(
        self, df: DataFrame, path: str, measures: dict[str, Column]
    ) -> dict:
        df = conform_to_schema(df, self.columns)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, self.cluster_by)
        return write_with_metrics(df, path, self.partition_by, **measures)

    def _current(
        self,
        commits: Sequence[Commit],
        matching: DataFrame | None = None,
        at_most: int | None = None,
    ) -> DataFrame:
        range_filter = lit(True)
        if commits and matching is not None:
            if self.cluster_by in matching.columns:
                at_most, range_filter = build_key_range_filter(
                    matching, self.cluster_by
                )
            can_broadcast = (
                matching.count() if at_most is None else at_most
            ) <= BROADCAST_ROWS
            matching = matching.hint("broadcast" if can_broadcast else "shuffle_merge")

        def filter_scan(scan: DataFrame) -> DataFrame:
            return (
                scan
                if matching is None
                else scan.filter(range_filter).join(
                    matching, matching.columns, "left_semi"
                )
            )

        df = self._unreplaced(commits, filter_scan) if commits else self._scan([])
        if _SUPERSEDED in self.columns:
            df = df.filter(~col(_SUPERSEDED))
        return df.selectExpr(*self.columns)

    def _unreplaced(
        self, commits: Sequence[Commit], filter_scan: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = filter_scan(self._scan(commits))
        upserts = [commit for commit in commits[1:] if commit.replaces_by_key]
        return (
            self._without_replaced(df, filter_scan(self._scan(upserts)))
            if upserts
            else df
        )

    def _without_replaced(self, df: DataFrame, upserted: DataFrame) -> DataFrame:
        """Drop rows whose key was upserted by a later commit."""
        key_aliases = {name: f"_upserted_{name}" for name in self.key}
        latest_upserts = (
            upserted.groupBy(*key_aliases)
            .agg(F.max(_COMMIT).alias("_upserted_in"))
            .withColumnsRenamed(key_aliases)
        )
        if set(self.key) <= set(self.partition_by):
            # One row per partition: small enough to broadcast, and too few distinct keys for a balanced shuffle.
            latest_upserts = broadcast(latest_upserts)
        keys_match = all_of(
            col(name) == col(alias) for name, alias in key_aliases.items()
        )
        return df.join(
            latest_upserts,
            keys_match & (col(_COMMIT) < col("_upserted_in")),
            "left_anti",
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, tagging each row with its commit number."""
        if not commits:
            return create_empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(
            to_ddl({**self.columns, _COMMIT: "string"})
        ).option("basePath", self.folder.path)
        df = reader.parquet(
            *(escape_glob(f"{self.folder.path}/{commit.folder}") for commit in commits)
        )
        return df.withColumn(_COMMIT, substring_index(_COMMIT, ".", 1).cast("int"))
