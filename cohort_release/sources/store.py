"""Parquet tables written in atomic, idempotent batches, so that jobs can be safely restarted."""

import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohort_release.session import run_concurrently
from cohort_release.sources.files import Location

# Compaction fan-in: this many parts at one level are merged into one part at the next.
MERGE_PARTS = 8


class BatchStore:
    """A single-writer store laid out as ``<batch number>/<table>`` directories.

    All tables in a batch are committed by one atomic rename, and each batch name is committed at most once.
    Together these give exactly-once writes under retries and replays. Neither commits nor name lookups list
    the batches, so their cost does not grow with the store.

    Tables that are reread for every batch should be ``compacted``. Every 8th batch then also holds a merged copy
    of the last 8, every 64th of the last 64, and so on: a million batches are read from at most 45 directories.
    The merged copy is committed with its batch, so a failure during compaction loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, compacted: Collection[str] = ()):
        self.spark = spark
        self.root = Location(spark, path)
        self._compacted = compacted
        self._written: list[Location] = []
        self._schemas: dict[str, StructType] = {}
        self._last_known = 0

    def batches(self) -> range:
        """Return the committed batch numbers. They are contiguous, so exponential search finds the last one."""

        def is_absent(batch_number: int) -> bool:
            return not self.batch(batch_number).exists()

        step = 1
        while not is_absent(self._last_known + step):
            step *= 2
        self._last_known += bisect_left(
            range(self._last_known + 1, self._last_known + step), True, key=is_absent
        )
        return range(1, self._last_known + 1)

    def batch(self, batch_number: int) -> Location:
        return self.root / f"{batch_number:08d}"

    def is_empty(self) -> bool:
        return not self.batches()

    def commit(self, name: str | None = None, **tables: DataFrame) -> bool:
        """Commit the tables as the next batch. Do nothing and return False if the name is already committed."""
        if name is not None and not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"a batch name may hold only letters, digits, dots, hyphens and underscores: {name}"
            )
        if name is not None and self._holds(name):
            return False
        batch_number = len(self.batches()) + 1
        batch_dir = self.batch(batch_number)
        self._schemas |= {table: df.schema for table, df in tables.items()}
        with batch_dir.staged() as staging_dir:
            run_concurrently(
                self.spark,
                [
                    partial(self._write, staging_dir, batch_number, *item)
                    for item in tables.items()
                ],
            )
            if name is not None:
                (staging_dir / "_name.json").write_json(name)
                if not (
                    index_entry := self.root / f"_names/{name}/{batch_number}"
                ).exists():
                    index_entry.make_folder()
        self._written.append(batch_dir)
        self._last_known = batch_number
        return True

    def discard_own_earlier_batches(self) -> None:
        """Delete all but the latest batch written by this instance. Other instances can no longer read the store."""
        while len(self._written) > 1:
            self._written.pop(0).discard()

    def read(self, table: str) -> DataFrame:
        """Read the table across all committed batches."""
        last_batch = len(self.batches())
        if table in self._compacted or last_batch < MERGE_PARTS:
            return self.read_parts(table, self._parts(table, 0, last_batch))
        return self.read_parts(table, [f"{self.root.path}/[0-9]*/{table}"])

    def latest(self, table: str) -> DataFrame:
        """Read the table from the latest batch, for stores where each batch is a full snapshot."""
        return self.read_parts(
            table, [(self.batch(number) / table).path for number in self.batches()[-1:]]
        )

    def read_parts(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read directories that share the table's schema into one DataFrame."""
        if not paths:
            raise FileNotFoundError(f"nothing is stored in {self.root.path} yet")
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(*paths)

    def _holds(self, name: str) -> bool:
        """Check whether the name is committed, ignoring stale index entries left by a failure before the rename."""
        name_files = (
            self.batch(int(number)) / "_name.json"
            for number in (self.root / f"_names/{name}").names()
        )
        return any(
            name_file.exists() and name_file.read_json() == name
            for name_file in name_files
        )

    def _write(
        self, staging_dir: Location, batch_number: int, table: str, rows: DataFrame
    ) -> None:
        rows.write.parquet((staging_dir / table).path)
        if table in self._compacted and (span := _merged_span(batch_number)) > 1:
            paths = [
                *self._parts(table, batch_number - span, batch_number - 1),
                (staging_dir / table).path,
            ]
            self.read_parts(table, paths).hint("rebalance").write.parquet(
                (staging_dir / f"{table}-merged").path
            )

    def _parts(self, table: str, after_batch: int, last_batch: int) -> list[str]:
        """Return the fewest paths that cover the table for the batch range ``(after_batch, last_batch]``."""
        paths = []
        while last_batch > after_batch:
            span = _merged_span(last_batch)
            merged_dir = self.batch(last_batch) / f"{table}-merged"
            is_merged = span > 1 and merged_dir.exists()
            paths.append(
                (merged_dir if is_merged else self.batch(last_batch) / table).path
            )
            last_batch -= span if is_merged else 1
        return paths


def _merged_span(batch_number: int) -> int:
    span = 1
    while batch_number % (span * MERGE_PARTS) == 0:
        span *= MERGE_PARTS
    return span


class SummaryTable:
    """A persisted aggregate that is updated incrementally from partial aggregates.

    ``combine`` reduces rows with the table's schema to one row per key, for example by summing
    counts. Every ``rewrite_every``-th merge writes a full snapshot. The others write only deltas,
    which are merged on read, so the cost of frequent small merges is proportional to their size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        rewrite_every: int = 1,
    ):
        self._store = BatchStore(spark, path)
        self._combine = combine
        self._rewrite_every = rewrite_every

    def merge(self, name: str, changes: DataFrame) -> bool:
        """Merge ``changes``, which must have one row per key. Return False if this name was already merged."""
        paths = self._current_parts()
        if not paths:
            return self._store.commit(name, whole=changes)
        if len(paths) < self._rewrite_every:
            return self._store.commit(name, changes=changes)
        existing_df = self._store.read_parts("whole", paths)
        return self._store.commit(
            name, whole=self._combine(existing_df.unionByName(changes))
        )

    def read(self) -> DataFrame:
        paths = self._current_parts()
        df = self._store.read_parts("whole", paths)
        return self._combine(df) if len(paths) > 1 else df

    def _current_parts(self) -> list[str]:
        """Return the paths of the latest snapshot and all later deltas."""
        delta_paths = []
        for batch_dir in map(self._store.batch, reversed(self._store.batches())):
            if (batch_dir / "whole").exists():
                return [(batch_dir / "whole").path, *delta_paths]
            delta_paths.append((batch_dir / "changes").path)
        return delta_paths
