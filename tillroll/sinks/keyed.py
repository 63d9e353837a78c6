"""A versioned Parquet table that supports upserts and deletes by key."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import sum_by
from tillroll.operators.ranking import latest_per_key
from tillroll.storage import Folder, TempFolder

TOMBSTONE_COLUMN = "removed"


class _Commit(NamedTuple):
    version: int
    folder: str
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each commit writes its changed rows to a new directory.

    A marker file written afterwards makes the commit atomic and lets a restarted job see which
    commits completed. Every ``snapshot_every`` commits a full snapshot is written, so readers
    need no older versions. In-flight readers get ``grace_steps`` more commits to finish; then a
    job that is still running deletes the expired directories it wrote. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 20
    grace_steps: int = 20
    _written: dict[int, TempFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def steps(self) -> list[str]:
        """Return the names of the completed commits, oldest first."""
        return [commit.name for commit in self._finished()]

    def latest_digests(self) -> dict[str, str]:
        """Return the last loaded digest of each part, for commits named ``PART@DIGEST``."""
        return dict(commit_name.partition("@")[::2] for commit_name in self.steps())

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current state of the table.

        ``predicate`` is pushed down to the scan, before versions are merged. If it matches one
        version of a row, it must match all later versions; any predicate on the key is safe.
        The snapshot is not shuffled as long as the deltas written since are small.
        """
        commits = self._since_snapshot()
        row_filter = F.lit(True) if predicate is None else predicate
        df = self._changes(commits[:1]).filter(row_filter)
        if commits[1:]:
            deltas = self._changes(commits[1:]).filter(row_filter)
            join_condition = [df[name].eqNullSafe(deltas[name]) for name in self.key]
            unchanged = df.join(deltas, join_condition, "left_anti")
            df = unchanged.union(latest_per_key(deltas, self.key, ["version"]))
        return df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN, "version")

    def upsert(self, commit_name: object, updates: DataFrame) -> None:
        """Upsert ``updates`` (one row per key), deleting rows where ``removed`` is true.

        Repeating the latest commit is a no-op, so replaying a micro-batch is idempotent.
        """
        commits = self._since_snapshot()
        if commits and commits[-1].name == str(commit_name):
            return
        version = commits[-1].version + 1 if commits else 0
        history = self._changes(commits)
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in updates.columns
            else F.lit(False)
        )
        changes = updates.withColumns(
            {TOMBSTONE_COLUMN: is_deleted, "version": F.lit(version)}
        ).select(
            *(F.col(column.name).cast(column.dataType) for column in history.schema)
        )
        if commits and version % self.snapshot_every == 0:
            changes = latest_per_key(history.union(changes), self.key, ["version"])
            changes = changes.filter(~F.col(TOMBSTONE_COLUMN))
        version_dir = TempFolder(self.spark, self.path, f"version-{version}")
        changes.write.parquet(version_dir.path)
        self._markers().create(
            f"{version:012d}_{posixpath.basename(version_dir.path)}_{commit_name}.done"
        )
        self._written[version] = version_dir
        if expired_dir := self._written.pop(
            version - self.snapshot_every - self.grace_steps, None
        ):
            expired_dir.remove()

    def replace(
        self, commit_name: object, existing: DataFrame, replacements: DataFrame
    ) -> None:
        """Replace the given ``existing`` rows with ``replacements``, writing only the diff."""
        is_new = F.col("is_new")
        combined = existing.withColumn("is_new", F.lit(False)).union(
            replacements.select(*existing.columns, F.lit(True))
        )
        diff = (
            combined.groupBy(*existing.columns)
            .agg(
                F.bool_or(is_new).alias("is_new"),
                F.bool_or(~is_new).alias(TOMBSTONE_COLUMN),
            )
            .filter(is_new != F.col(TOMBSTONE_COLUMN))
        )
        self.upsert(commit_name, latest_per_key(diff, self.key, ["is_new"]))

    def add(
        self,
        commit_name: object,
        increments: DataFrame,
        predicate: Column | None = None,
    ) -> None:
        """Add ``increments`` to the non-key columns of the stored rows. New keys start at zero.

        ``predicate`` is a filter on the key that limits the scan; all ``increments`` must match it.
        """
        existing = self.read(predicate)
        measures = [name for name in existing.columns if name not in self.key]
        combined = existing.withColumn("changes", F.lit(0)).union(
            increments.select(*existing.columns, F.lit(1))
        )
        self.upsert(
            commit_name,
            sum_by(combined, self.key, [*measures, "changes"]).filter("changes > 0"),
        )

    def _changes(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean, version bigint"
        )
        return reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))

    def _since_snapshot(self) -> list[_Commit]:
        commits = self._finished(last=self.snapshot_every)
        return (
            commits[-1 - commits[-1].version % self.snapshot_every :] if commits else []
        )

    def _finished(self, last: int | None = None) -> list[_Commit]:
        markers = self._markers().glob("*.done", last)
        parts = (marker.removesuffix(".done").split("_", 2) for marker in markers)
        return [_Commit(int(version), folder, name) for version, folder, name in parts]

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_steps")
