"""Write files with explicit names from the executors.

Spark's built-in writers generate their own file names and would need a folder per page. Each
file is written to a hidden staging path and then renamed, so readers never see a partial file
and task or job retries are idempotent.
"""

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from typing import Any

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import materialize
from tillroll.storage import Folder, for_each_row

# Writes a row's ``content`` to a path on the file system, or raises OSError.
FileWriter = Callable[[FileSystem, str, Mapping[str, Any]], None]


def plain_storage(files: FileSystem, path: str, row: Mapping[str, Any]) -> None:
    """Write the row's ``content`` uncompressed, creating the parent folder if needed."""
    try:
        stream = files.open_output_stream(path, compression=None)
    except FileNotFoundError:
        files.create_dir(posixpath.dirname(path))
        stream = files.open_output_stream(path, compression=None)
    with stream:
        stream.write(row["content"])


def write_files(df: DataFrame, folder: str, file_name: Column, content: Column) -> None:
    """Write each row's ``content`` to ``file_name`` under ``folder``, overwriting if it exists."""
    job_id = uuid.uuid4().hex

    def write_file(files: FileSystem, root: str, row: dict) -> None:
        target = f"{root}/{row['name']}"
        staged = _get_staging_path(target, job_id, TaskContext.get().attemptNumber())
        plain_storage(files, staged, row)
        files.move(staged, target)

    Folder(df.sparkSession, folder).make()
    files_df = df.select(
        file_name.alias("name"), content.cast("binary").alias("content")
    )
    for_each_row(files_df, folder, write_file).count()


def write_series(
    df: DataFrame,
    folder: str,
    series_keys: Sequence[str],
    seq_col: str,
    file_writer: FileWriter,
) -> DataFrame:
    """Write each series of files up to its first failed write, ordered by ``seq_col``.

    ``series_keys`` identify a series. ``df`` also needs a ``name`` and a binary ``content``
    column. Returns one row per failed series, with its ``seq_col`` and ``failure`` message.

    All files are staged first, in parallel regardless of series length. Those before the failure
    are then committed and the rest are deleted, leaving existing files with those names
    unchanged. Staging files left by failed task attempts are deleted too.
    """
    job_id = uuid.uuid4().hex

    def stage_file(files: FileSystem, root: str, row: dict) -> list[dict]:
        row["attempt"] = TaskContext.get().attemptNumber()
        try:
            file_writer(
                files,
                _get_staging_path(f"{root}/{row['name']}", job_id, row["attempt"]),
                row,
            )
        except OSError as error:
            row["failure"] = str(error)
        return [row]

    def commit_file(files: FileSystem, root: str, row: dict) -> list[dict]:
        target = f"{root}/{row['name']}"
        *to_delete, staged = (
            _get_staging_path(target, job_id, n) for n in range(row["attempt"] + 1)
        )
        if row["wanted"]:
            row["failure"] = _commit_staged_file(files, staged, target)
        if not row["wanted"] or row["failure"] is not None:
            to_delete.append(staged)
        for path in to_delete:
            with suppress(OSError):
                files.delete_file(path)
        return [] if row["failure"] is None else [row]

    def get_first_failures(attempts: DataFrame) -> DataFrame:
        failed = attempts.filter("failure IS NOT NULL").groupBy(*series_keys)
        return failed.agg(
            F.min(seq_col).alias(seq_col), F.min_by("failure", seq_col).alias("failure")
        )

    Folder(df.sparkSession, folder).make()
    schema = df.selectExpr(
        *series_keys, seq_col, "name", "0 AS attempt", "'' AS failure"
    ).schema
    staged_df = materialize(for_each_row(df, folder, stage_file, schema))
    cutoffs = materialize(
        get_first_failures(staged_df).select(*series_keys, F.col(seq_col).alias("end"))
    )
    should_commit = F.isnull("end") | (F.col(seq_col) < F.col("end"))
    commit_plan = staged_df.join(cutoffs, list(series_keys), "left").withColumn(
        "wanted", should_commit
    )
    return materialize(
        get_first_failures(for_each_row(commit_plan, folder, commit_file, schema))
    )


def _get_staging_path(target: str, job_id: str, attempt: int) -> str:
    """Return a hidden path next to ``target`` that is unique to the job and task attempt."""
    parent, base_name = posixpath.split(target)
    return posixpath.join(parent, f".{base_name}.{job_id}-{attempt}")


def _commit_staged_file(files: FileSystem, staged: str, target: str) -> str | None:
    """Move a staged file to ``target``, returning an error message on failure.

    A file that an earlier attempt already moved counts as a success.
    """
    try:
        files.move(staged, target)
    except OSError as error:
        file_types = [info.type for info in files.get_file_info([staged, target])]
        if file_types != [FileType.NotFound, FileType.File]:
            return str(error)
    return None
