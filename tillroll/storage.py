"""Utilities for directory listings and small marker files on any file system Spark supports."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RESULTS_PER_BATCH = 2000


class Folder:
    """A folder on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, resolved against the cluster's default file system."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def make(self) -> None:
        self._files.mkdirs(self._root)

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted names matching ``pattern``, optionally only the ``last`` N."""
        matches = self._files.globStatus(self._child(pattern)) or []
        start = 0 if last is None else max(len(matches) - last, 0)
        depth = pattern.count("/") + 1
        paths = (
            matches[index].getPath().toString() for index in range(start, len(matches))
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    @contextmanager
    def lines(self, name: str) -> Iterator[Iterator[str]]:
        """Yield a lazy iterator over a file's lines, including their trailing newlines."""
        scanner = self._jvm.java.util.Scanner(
            self._files.open(self._child(name)), "UTF-8"
        )
        try:
            yield iter(lambda: scanner.findWithinHorizon(r"\G[^\n]*+\n", 0), None)
        finally:
            scanner.close()

    def create(self, name: str, text: str = "") -> None:
        """Atomically create a small file containing ``text``."""
        stream = self._files.create(self._child(f"{name}.draft"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot create {new_name} in {self.uri}")

    def _child(self, name: str):
        return self._root.suffix(f"/{name}") if name else self._root


class TempFolder(Folder):
    """A uniquely named folder under ``parent``. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        self._files.delete(self._child(name), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)


def for_each_row(
    df: DataFrame,
    folder: str,
    func: Callable[[FileSystem, str, dict], Iterable[dict] | None],
    schema: StructType | str = "done boolean",
) -> DataFrame:
    """Apply ``func(files, root, row)`` to each row on the executors.

    Returns a DataFrame with ``schema`` containing any rows that ``func`` produces.
    ``root`` is the path of ``folder`` on the PyArrow file system ``files``.
    """
    uri = re.sub(r"^s3a:", "s3:", Folder(df.sparkSession, folder).uri)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(uri)
        for batch in batches:
            results = (
                out for row in batch.to_pylist() for out in func(files, root, row) or ()
            )
            for chunk in batched(results, _RESULTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, schema)
