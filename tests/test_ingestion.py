"""Tests for CSV parsing, validation and ingestion. All exports are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, exists, explode, get, lit, transform

from cohort_release.errors import (
    InvalidCellError,
    MalformedFileError,
    MissingColumnsError,
)
from cohort_release.functions import csv_text
from cohort_release.jobs import ingestion
from cohort_release.model import EVENT_COLUMNS
from cohort_release.operators.exports import locate_export_errors
from cohort_release.operators.validation import validate_events
from cohort_release.plans import ingest
from cohort_release.plans.ingest import load_exports, load_raw_events
from cohort_release.sources.csv_files import scan_events_csv
from cohort_release.sources.csv_records import assemble_records, read_lines
from cohort_release.sources.store import BatchStore
from cohort_release.sources.tables import SCHEMAS, Tables
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_records,
    snapshot_files,
    collect_tuples,
)


def split_with_spark(spark, texts: list[str]) -> dict[str, tuple[list, bool]]:
    records = csv_text.split_records(col("text"))
    quotes_closed = ~exists(records, csv_text.has_unclosed_quote)
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(8)
    return {
        row[0]: row[1:]
        for row in collect_tuples(
            df.select("text", transform(records, csv_text.split_cells), quotes_closed)
        )
    }


def test_csv_writer_output_round_trips(spark):
    rng, expected = random.Random(1), {}
    for _ in range(500):
        rows = [
            [
                "".join(rng.choices('a ,"\\\r\né🌱', k=rng.randrange(5)))
                for _ in range(3)
            ]
            for _ in range(3)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(rows)
        expected[buffer.getvalue()] = (rows, True)
    assert split_with_spark(spark, list(expected)) == expected


def test_csv_parsing_matches_brute_force_for_all_short_inputs(spark):
    texts = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"\r\n', repeat=length)
    ]
    assert split_with_spark(spark, texts) == {
        text: brute_force.parse_csv_records(text) for text in texts
    }


def test_first_record_matches_first_element_of_split_records(spark):
    texts = [
        ("".join(characters),)
        for length in range(6)
        for characters in product('a,"\r\n\N{BOM}', repeat=length)
    ]
    df = make_df(spark, "text string", [*texts, (None,)])
    text = col("text")
    assert (
        collect_tuples(
            df.filter(
                ~csv_text.first_record(text).eqNullSafe(
                    get(csv_text.split_records(text), 0)
                )
            )
        )
        == []
    )


def test_long_cells_and_records_are_parsed_without_truncation(spark):
    unclosed_cell = '"' + '""x\n' * 200_000
    wide_record = "a\rb," * 100_000
    assert split_with_spark(
        spark, [unclosed_cell + '"', unclosed_cell, wide_record + '""']
    ) == {
        unclosed_cell + '"': ([['"x\n' * 200_000]], True),
        unclosed_cell: ([['"x\n' * 200_000]], False),
        wide_record + '""': ([["a\rb"] * 100_000 + [""]], True),
    }


HEADER = ",".join(EVENT_COLUMNS)
CELLS = (" org", "007", "2020-01-01", "2023-01-05T09:45:43")
TRUNCATED_RECORD = ",".join(CELLS)


@pytest.mark.parametrize("further", ["plain", "two\nlines"])
@pytest.mark.parametrize(
    ("suffix", "pack"), [("csv", bytes), ("csv.gz", gzip.compress)]
)
def test_scan_returns_same_rows_for_all_read_strategies(
    spark, tmp_path, any_size, further, suffix, pack
):
    files = {
        "one": f'\N{BOM}note,{HEADER},Note,note\r\n"a,""b",{TRUNCATED_RECORD},"a\rb",N,x\r\n\r\nc,{TRUNCATED_RECORD}\r\n,,,,,\r\n   \r\n',
        "below/two": f'event_type,{HEADER.removesuffix(",event_type")}\n"{further}",{TRUNCATED_RECORD}',
    }
    (tmp_path / "below").mkdir()
    for name, text in files.items():
        (tmp_path / f"{name}.{suffix}").write_bytes(pack(text.encode()))
    events_df = scan_events_csv(spark, str(tmp_path))
    assert events_df.columns == [*EVENT_COLUMNS, "Note", "note_"]
    populated_rows = [
        (*CELLS, "a\rb", "N", 'a,"b'),
        (*CELLS, "", "", "c"),
        (*CELLS, further, None, None),
    ]
    assert_same_rows(events_df, [*populated_rows, ("",) * 7, ("",) * 6 + ("   ",)])


@pytest.mark.parametrize(
    ("line", "error", "complaint"),
    [
        (f"{TRUNCATED_RECORD},x,y", MalformedFileError, "surplus cells"),
        (f'{TRUNCATED_RECORD},"x', MalformedFileError, "unclosed quote"),
        (
            TRUNCATED_RECORD.replace("01-05", "02-30"),
            InvalidCellError,
            r"column ts holds an invalid cell \(impossible\)",
        ),
        (
            "   ",
            InvalidCellError,
            r"column professional_cohort holds an invalid cell \(format\)",
        ),
    ],
)
def test_strict_scan_error_reports_file_and_line(
    spark, tmp_path, tiny_blocks, line, error, complaint
):
    (tmp_path / "log.csv").write_text(
        "\n".join(
            [
                HEADER,
                "",
                f'{TRUNCATED_RECORD},"two',
                'lines"',
                line,
                TRUNCATED_RECORD,
                TRUNCATED_RECORD,
            ]
        )
    )
    with pytest.raises(error, match=f"^{complaint} in file:.*/log.csv, line 5$"):
        scan_events_csv(spark, f"{tmp_path}/log.csv", strict=True)


def test_scan_preserves_all_extra_columns(spark, tmp_path):
    extra_columns = [f"extra_{n:04}" for n in range(1100)]
    (tmp_path / "log.csv").write_text(
        f"{HEADER},{','.join(extra_columns)}\n{TRUNCATED_RECORD},x,{','.join(extra_columns)}"
    )
    assert collect_tuples(scan_events_csv(spark, f"{tmp_path}/log.csv")) == [
        (*CELLS, "x", *extra_columns)
    ]


def test_export_errors_report_location(spark):
    texts = [
        None,
        "\N{BOM}\r\n\n",
        f'\n"{HEADER}\n{TRUNCATED_RECORD}',
        f"\N{BOM}\n\norganization_id,professional_id,professional_cohort,TS\n{TRUNCATED_RECORD},surplus",
        f'{HEADER}\r\n{TRUNCATED_RECORD},"a\r\nb"\r\n\r\no,p,20,2023-02-30T09:45:43,"\n"\n{TRUNCATED_RECORD},x,y\n{TRUNCATED_RECORD}\no,"p\n\nq',
        f"{HEADER}\n{TRUNCATED_RECORD}\n\n",
    ]
    files_df = make_df(
        spark,
        SCHEMAS["export_files"],
        [(n, f"{n}.csv", datetime.min, text) for n, text in enumerate(texts)],
    )
    assert_same_rows(
        locate_export_errors(files_df).drop("file_name"),
        [
            (0, 0, 1, "", "empty"),
            (1, 0, 1, "", "empty"),
            (2, 0, 2, "", "unclosed_quote"),
            (3, 0, 3, "ts", "missing_column"),
            (3, 0, 3, "event_type", "missing_column"),
            (4, 2, 5, "professional_cohort", "format"),
            (4, 2, 5, "ts", "impossible"),
            (4, 3, 7, "", "surplus_cells"),
            (4, 5, 9, "", "unclosed_quote"),
        ],
    )
    with pytest.raises(
        InvalidCellError, match=r"professional_cohort .* \(format\) in 4.csv, line 5$"
    ):
        locate_export_errors(files_df.filter("file_id > 3"), strict=True)


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_export_errors_match_brute_force(spark, request, tables):
    platform = request.getfixturevalue(tables)
    files = platform.rows("export_files")
    expected = [
        (file.file_id, file.file_name, *error)
        for file in files
        for error in brute_force.find_export_errors(file.file_text)
    ]
    assert expected
    assert_same_rows(ingestion.locate_export_faults(spark, platform.folder), expected)


@pytest.fixture
def tiny_blocks(spark):
    """Limit Spark input splits to a few lines so that records span split boundaries."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "48",
        "spark.sql.files.maxPartitionNum": "8",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_records_are_reassembled_across_input_splits(spark, tmp_path, tiny_blocks):
    rng, expected = random.Random(5), {}
    while len(expected) < 12:
        text = "".join(rng.choices('ab,,"""\r\n\n', k=500)) + ',"' + "long\n" * 30 + '"'
        records, quotes_closed = brute_force.parse_csv_records(text)
        if quotes_closed:
            expected[f"{len(expected)}.csv"] = records
            (tmp_path / f"{len(expected) - 1}.csv").write_bytes(text.encode())
    records_df = assemble_records(read_lines(spark, str(tmp_path))).withColumn(
        "record", csv_text.split_cells(col("record"))
    )
    rows = sorted(collect_records(records_df), key=lambda row: (row.block, row.place))
    assert len({row.block for row in rows}) > 5
    assert {
        name: [row.record for row in rows if row.file.endswith(f"/{name}")]
        for name in expected
    } == expected


def test_scan_auto_detects_multiline_records(spark, tmp_path, any_size, tiny_blocks):
    notes = [f'line\r\n\n"{n}",' * (n % 4) for n in range(30)]
    with open(tmp_path / "log.csv", "w", newline="") as file:
        rows = [
            ["org", "007", "2020-01-01", "2023-01-05T09:45:43", "", note]
            for note in notes
        ]
        csv.writer(file).writerows([[*EVENT_COLUMNS, "note"], *rows])
    assert_same_rows(scan_events_csv(spark, f"{tmp_path}/log.csv"), rows)


@pytest.mark.parametrize("event_type", ["one line", "two\nlines"])
def test_scan_reads_gzipped_csv(spark, tmp_path, event_type):
    row = ["org", "007", "2020-01-01", "2023-01-05T09:45:43", event_type]
    with gzip.open(tmp_path / "log.csv.gz", "wt", newline="") as file:
        csv.writer(file).writerows([EVENT_COLUMNS, row])
    assert_same_rows(scan_events_csv(spark, f"{tmp_path}/log.csv.gz"), [row])


@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_export_scan_matches_brute_force(spark, request, tmp_path, tables):
    platform = request.getfixturevalue(tables)
    files = {
        file.file_id: brute_force.read_export(file.file_text)
        for file in platform.rows("export_files")
    }
    expected = [
        (
            file_id,
            row_number,
            *(row[column] for column in EVENT_COLUMNS),
            row.get("detail"),
        )
        for file_id, (_, rows) in files.items()
        for row_number, row in enumerate(rows, start=1)
    ]
    assert_same_rows(
        ingestion.scan_export_files(spark, platform.folder, str(tmp_path)), expected
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").select(
        "file_id", "fault"
    )
    assert_same_rows(
        unreadable_df,
        [(file_id, error) for file_id, (error, _) in files.items() if error],
    )


def test_header_validation_matches_brute_force(spark, odd):
    expected = []
    for file in odd.rows("export_files"):
        columns = set(next(iter(brute_force.parse_csv_records(file.file_text)[0]), []))
        missing = sorted(set(EVENT_COLUMNS) - columns)
        extra = sorted(columns - set(EVENT_COLUMNS))
        expected.append(
            (file.file_id, not missing, ", ".join(missing), ", ".join(extra))
        )
    assert_same_rows(ingestion.check_export_headers(spark, odd.folder), expected)


def test_export_ingestion_is_atomic_per_file_and_idempotent(
    spark, odd, any_size, tmp_path
):
    files = odd.rows("export_files")
    file_statuses, events = brute_force.load_exports(files)
    assert {row[1] for row in file_statuses} == {
        "empty",
        "repeat",
        "bad_header",
        "bad_record",
        "bad_cell",
        "loaded",
    }
    assert_same_rows(
        ingestion.ingest_export_files(spark, odd.folder, str(tmp_path)), file_statuses
    )

    store = BatchStore(spark, str(tmp_path))
    stored_rows = [
        (*row[:5], sorted(row[5]))
        for row in collect_tuples(store.read("events").select(*EVENT_COLUMNS, "extras"))
    ]
    event_dicts = [vars(event) for event in events]
    assert_same_rows(
        stored_rows,
        [
            (*(row.pop(column) for column in EVENT_COLUMNS), sorted(row.items()))
            for row in event_dicts
        ],
    )
    texts = {file.file_id: file.file_text for file in files}
    rejected = [
        (file_id, status, texts[file_id])
        for file_id, status, _ in file_statuses
        if status != "loaded"
    ]
    assert_same_rows(
        store.read("quarantine").select("file_id", "status", "file_text"), rejected
    )

    before = snapshot_files(tmp_path)
    assert_same_rows(
        ingestion.ingest_export_files(spark, odd.folder, str(tmp_path)), file_statuses
    )
    assert snapshot_files(tmp_path) == before


def test_files_are_deduplicated_across_loads(spark, tmp_path):
    text = (
        ",".join(EVENT_COLUMNS)
        + "\norg,007,2020-01-01,2023-01-05T09:45:43,message_sent\n"
    )
    original = (1, "a.csv", text)
    duplicate = (2, "a.csv", text)
    corrected = (3, "a.csv", text.replace("007", "008"))
    store = BatchStore(spark, str(tmp_path))
    for batch in ([original], [original, duplicate, corrected]):
        files = [
            (file_id, name, datetime(2024, 1, file_id), content)
            for file_id, name, content in batch
        ]
        load_exports(make_df(spark, SCHEMAS["export_files"], files), store)
    assert_same_rows(
        store.read("files").select("file_id", "status"),
        [(1, "loaded"), (2, "repeat"), (3, "loaded")],
    )
    assert_same_rows(
        store.read("events").select("professional_id"), [("007",), ("008",)]
    )


def test_load_skips_parsing_rejected_exports_and_shuffling_normal_sized_ones(
    spark, tmp_path, monkeypatch
):
    parsed, original_split = [], ingest.split_exports

    def spy_split_exports(files, spread=True):
        parsed.extend((row.file_id, spread) for row in collect_records(files))
        return original_split(files, spread)

    monkeypatch.setattr(ingest, "split_exports", spy_split_exports)
    monkeypatch.setattr(ingest, "SMALL_LOAD_BYTES", -1)
    valid_csv = ",".join(EVENT_COLUMNS) + "\no,p,2020-01-01,2021-01-01T00:00:00,sent\n"
    files = [
        (n, "a.csv", datetime(2024, 1, 1), text)
        for n, text in enumerate([valid_csv, valid_csv, "a,b\n1,2", "\n", None])
    ]
    store = BatchStore(spark, str(tmp_path))
    load_exports(make_df(spark, SCHEMAS["export_files"], files), store)
    assert parsed == [(0, False)] and store.read("events").count() == 1
    statuses = ["loaded", "repeat", "bad_header", "empty", "empty"]
    assert_same_rows(
        store.read("files").select("file_id", "status"), enumerate(statuses)
    )


def test_raw_rows_are_loaded_or_quarantined_exactly_once(spark, odd, tmp_path):
    raw_df = Tables(spark, odd.folder).read("raw_events")
    store = BatchStore(spark, str(tmp_path))
    for batch_df in (
        raw_df.filter("batch_id < 50 AND line_no % 2 = 1"),
        raw_df,
        raw_df,
    ):
        load_raw_events(batch_df, store)
    assert len(store.batches()) == 2
    quarantine_df = store.read("quarantine")
    key_cols = ["batch_id", "line_no"]
    assert_same_rows(
        store.read("events").select(key_cols).union(quarantine_df.select(key_cols)),
        collect_tuples(raw_df.select(key_cols)),
    )
    assert quarantine_df.drop("failing_columns").exceptAll(raw_df).isEmpty()
    violations_df = validate_events(raw_df, key_cols).select(*key_cols, "column_name")
    assert_same_rows(
        quarantine_df.select(*key_cols, explode("failing_columns")),
        collect_tuples(violations_df),
    )


def test_load_fails_on_missing_column_or_wrong_type(spark, odd, tmp_path):
    raw_df = Tables(spark, odd.folder).read("raw_events")
    store = BatchStore(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError) as exc_info:
        load_raw_events(raw_df.withColumnRenamed("ts", "TS"), store)
    assert (exc_info.value.missing_columns, exc_info.value.extra_columns) == (
        {"ts"},
        {"TS", "batch_id", "line_no"},
    )
    with pytest.raises(InvalidCellError, match="professional_id"):
        load_raw_events(raw_df.withColumn("professional_id", lit(7)), store)
    assert store.is_empty()


@pytest.mark.parametrize(
    ("cohort", "time", "column"),
    [
        ("2020-6-1", "2021-01-05T09:45:43", "professional_cohort"),
        ("2019-13-45x", "2021-02-30T09:45:43", "ts"),
    ],
)
def test_strict_validation_reports_invalid_column(spark, cohort, time, column):
    schema = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
    valid_row = ("", None, "2020-06-15", "2024-02-29T23:59:59", "anything")
    assert (
        collect_records(
            validate_events(make_df(spark, schema, [valid_row]), strict=True)
        )
        == []
    )
    with pytest.raises(InvalidCellError) as exc_info:
        validate_events(
            make_df(spark, schema, [valid_row, ("org", "007", cohort, time, "")]),
            strict=True,
        )
    assert exc_info.value.column == column
