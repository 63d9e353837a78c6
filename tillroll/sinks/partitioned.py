"""A file-based table with Hive-style ``name=value`` partitions and per-partition overwrites."""

import json
import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import use_batched_file_listing
from tillroll.storage import Folder, TempFolder, for_each_row

_DATA_FILE_GLOB = "[^_.]*"
_REWRITES_DIR = "_rewrites"
_PLAN_FILE = "plan.json"
_RECOVERED = "recovered"
_PLACEHOLDER_EXTENSION = "nil"
_ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class PartitionedTable:
    """A table that any tool can read. Partitions are identified by path: ``day=2022-08-09``.

    ``layout`` transforms the rows before a write to control what each task outputs. By default
    a small partition gets one file and a large one is split across tasks. If set, ``extension``
    overrides the format's default file extension in replaced partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    layout: Callable[[DataFrame], DataFrame] | None = None
    extension: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partition(self, *values: object) -> str:
        """Return the relative path of the partition with these values."""
        return "/".join(
            f"{n}={v}" for n, v in zip(self.partition_by, values, strict=True)
        )

    def partitions(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List the existing partitions, optionally restricted to ``candidates``."""
        folder = self._folder()
        if candidates is None:
            return folder.glob(self.partition(*"*" * len(self.partition_by)))
        return [partition for partition in candidates if folder.exists(partition)]

    def any_file(self, partition: str) -> str | None:
        """Return one of the partition's data files, or None if it has none."""
        return next(
            iter(self._folder().glob(f"{partition}/{_DATA_FILE_GLOB}", last=1)), None
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, the rest are pruned before file listing."""
        if partitions is None:
            paths = [self.path] if self._folder().exists() else []
        else:
            paths = [
                f"{self.path}/{partition}" for partition in self.partitions(partitions)
            ]
        reader = self.spark.read.schema(self.schema)
        if not paths:
            return reader.parquet()
        with use_batched_file_listing(self.spark):
            df = reader.load(paths, self.format, basePath=self.path, **self.options)
        return df.select(*self.columns)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._partitioned_writer(df).mode("append").save(self.path)

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and clear any others in ``partitions``.

        Safe to rerun after an interruption. If ``df`` reads from this table, use
        :meth:`rewrite` instead.
        """
        self.recover()
        self._overwrite(df, partitions)

    def clear(self, partitions_df: DataFrame) -> None:
        """Clear the partitions listed in ``partitions_df``, in two jobs regardless of their count.

        Dynamic overwrite only replaces partitions that receive a row, so each gets a zero-byte
        placeholder row and tasks then delete the resulting empty files. Both jobs evaluate
        ``partitions_df``, so it must be materialized.
        """
        values = partitions_df.select(*self.partition_by)
        values.withColumn("nothing", F.lit(None).cast("string")).write.save(
            self.path,
            "csv",
            "overwrite",
            list(self.partition_by),
            partitionOverwriteMode="dynamic",
            extension=_PLACEHOLDER_EXTENSION,
        )
        for_each_row(values, self.path, _remove_placeholder).count()

    def rewrite(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Like :meth:`replace`, but safe when ``df`` reads from the partitions it overwrites.

        Spark deletes a partition before moving the new one in, so a failure in between would
        lose data. The new rows are therefore first written to a staging folder, where
        :meth:`recover` can find them. If all partitions are new, no data is at risk: no rows
        are staged, and after an interruption :meth:`recover` clears the partitions again.
        """
        has_rows = bool(self.partitions(partitions))
        plan = {
            "partitions": partitions,
            "schema": df.schema.jsonValue(),
            "has_rows": has_rows,
        }
        staging = TempFolder(self.spark, f"{self.path}/{_REWRITES_DIR}", "rewrite")
        if has_rows:
            df.write.parquet(f"{staging.path}/rows")
        staging.create(_PLAN_FILE, json.dumps(plan))
        self._overwrite(self._saved_rows(staging, plan) if has_rows else df, partitions)
        # Delete the plan first so that recovery never publishes partially deleted staging data.
        staging.remove(_PLAN_FILE)
        staging.remove()

    def recover(self) -> None:
        """Complete any interrupted :meth:`rewrite`. Call this before reading for the next one."""
        for staging in self.unfinished_rewrites():
            plan = json.loads(staging.read_text(_PLAN_FILE))
            self._overwrite(self._saved_rows(staging, plan), plan["partitions"])
            staging.create(_RECOVERED)

    def unfinished_rewrites(self) -> list[Folder]:
        """Return the staging folders of rewrites that may not be fully committed."""
        plans = self._folder().glob(f"{_REWRITES_DIR}/*/{_PLAN_FILE}")
        folders = (
            Folder(self.spark, f"{self.path}/{posixpath.dirname(plan)}")
            for plan in plans
        )
        return [staging for staging in folders if not staging.exists(_RECOVERED)]

    def _saved_rows(self, staging: Folder, plan: Mapping) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(plan["schema"]))
        return (
            reader.parquet(f"{staging.path}/rows")
            if plan["has_rows"]
            else reader.parquet()
        )

    def _overwrite(self, df: DataFrame, partitions: Iterable[str]) -> None:
        folder = self._folder()
        old_files = {partition: self.any_file(partition) for partition in partitions}
        writer = self._partitioned_writer(df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)
        # Dynamic overwrite leaves partitions without new rows unchanged, so clear them explicitly.
        if stale := [
            name for name, file in old_files.items() if file and folder.exists(file)
        ]:
            values = [
                [part.partition("=")[2] for part in name.split("/")] for name in stale
            ]
            self.clear(self.spark.createDataFrame(values, list(self.partition_by)))
        if self.extension:
            for partition in old_files:
                for name in folder.glob(f"{partition}/{_DATA_FILE_GLOB}"):
                    folder.rename(
                        name, f"{posixpath.splitext(name)[0]}.{self.extension}"
                    )

    def _partitioned_writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = (
            self.layout(df) if self.layout else df.hint("rebalance", *self.partition_by)
        )
        writer = output_df.write.format(self.format).option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        return writer.options(**self.options).partitionBy(*self.partition_by)

    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)


def _remove_placeholder(files: FileSystem, root: str, values: dict) -> None:
    partition = "/".join(f"{name}={value}" for name, value in values.items())
    for file in files.get_file_info(FileSelector(f"{root}/{partition}")):
        if file.extension == _PLACEHOLDER_EXTENSION and not file.size:
            files.delete_file(file.path)
