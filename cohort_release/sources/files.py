"""Path utilities and atomic writes for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._is_own = False

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._handle).toUri().toString()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark,
            self._file_system.makeQualified(self._handle).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def require(self) -> Location:
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_paths(self) -> Iterator[str]:
        """Recursively yield the relative paths that Spark's readers ignore: names starting with ``_`` or ``.``."""
        pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path.rstrip("/"))
        for depth in count(1):
            if not self._matches(f"{pattern}/*"):
                return
            for status in self._matches(f"{pattern}/[_.]*"):
                yield "/".join(status.getPath().toString().split("/")[-depth:])
            pattern += "/[^_.]*"

    def _matches(self, pattern: str) -> Sequence:
        """Return the file statuses matching a glob. Entries stay in the JVM until they are accessed."""
        return self._file_system.globStatus(Location(self.spark, pattern)._handle) or ()

    def read_json(self) -> Any:
        """Read a small JSON document, such as settings or a manifest."""
        stream = self._file_system.open(self.require()._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document as a single file."""
        with self.staged() as staging:
            stream = self._file_system.create(staging._handle, False)
            try:
                stream.write(json.dumps(document, indent=2).encode())
            finally:
                stream.close()

    @contextmanager
    def staged(self, drafts: Location | None = None) -> Iterator[Location]:
        """Yield a unique hidden staging path, and rename it to this path on success.

        Anything at the final path is therefore complete and has passed the checks inside the ``with``
        block. The staging directory is created next to the target, or under ``drafts`` if given.
        """
        if self.exists():
            raise FileExistsError(self.path)
        parent = self.parent
        staging_dir = (drafts or parent) / f"_draft-{uuid.uuid4().hex}"
        staged_output = staging_dir / "content"
        try:
            yield staged_output
            if not parent.exists():
                parent.make_folder()
            if self.exists():
                raise FileExistsError(self.path)
            if not self._file_system.rename(staged_output._handle, self._handle):
                raise OSError(f"could not rename {staged_output.path} to {self.path}")
            self._is_own = True
        finally:
            self._file_system.delete(staging_dir._handle, True)

    def discard(self, entry: str | None = None) -> None:
        """Delete this path or one of its entries. Raises unless this instance created it through ``staged``."""
        if not self._is_own or entry not in (None, *self.names()):
            raise PermissionError(f"{self.path} was not made by this run")
        self._file_system.delete(
            (self if entry is None else self / entry)._handle, True
        )
        self._is_own = entry is not None


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files. The listing stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing many small files."""
    return df.hint("rebalance")


def write_table(
    df: DataFrame, path: str, validate: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads it.

    ``validate`` is called on the staged data before it is committed, and can raise to abort the write.
    """
    reader = df.sparkSession.read.schema(df.schema)
    with Location(df.sparkSession, path).staged() as staging:
        df.write.parquet(staging.path)
        if validate:
            validate(reader.parquet(staging.path))
    return reader.parquet(path)
