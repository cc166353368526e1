"""Helpers for building, reading and comparing small test tables."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohort_release.sources.tables import SCHEMAS

EVENT_SCHEMA = "organization_id string, professional_id string, professional_cohort string, ts timestamp_ntz"
NOON = datetime(2023, 4, 4, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_events_df(spark: SparkSession, lengths: Mapping[tuple, int]) -> DataFrame:
    """Build an event log with the given number of rows for each (organization, professional, cohort)."""
    return make_df(
        spark,
        EVENT_SCHEMA,
        [(*history, NOON) for history, n in lengths.items() for _ in range(n)],
    )


def collect_records(df: DataFrame) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""

    def sort_key(row: Sequence) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=sort_key,
    )
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for left, right in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(left, float)
                and isinstance(right, float)
                and math.isclose(left, right, abs_tol=1e-9)
            )
            assert is_close or left == right, f"{actual_row} instead of {expected_row}"


class PlatformTables:
    """A folder of the platform's Parquet tables, accessed without Spark."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)

    def rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def add_file(self, table: str, rows: Iterable[Sequence]) -> None:
        """Append the rows to the table as a new Parquet part file."""
        folder = Path(self.folder, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows),
            folder / f"part-{len(list(folder.iterdir()))}.parquet",
        )

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
            return connection.sql(query).to_arrow_table()

    def assert_matches_sql(self, result: DataFrame, query: str) -> None:
        expected = self.sql(query)
        assert result.columns == expected.column_names
        assert_same_rows(result, [tuple(row.values()) for row in expected.to_pylist()])


def snapshot_files(folder: Path) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and content of every file under the folder, for detecting changes."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }
