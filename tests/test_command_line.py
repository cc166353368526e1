"""Extractions from files on disk, through the command line. All ids are made up for the tests."""

import json
from datetime import date

import pytest

from cohort_release import Release
from cohort_release.cli import main
from cohort_release.jobs.catalog import JOBS
from cohort_release.model import HISTORY_KEYS
from cohort_release.sources.store import BatchStore
from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_records, snapshot_files

HEADER = "organization_id,professional_id,professional_cohort,ts,event_type,note\n"
LINES = [
    f'org,00{n % 6},2020-01-01,2023-01-05T09:45:{n:02},message_sent,"note, {n}"\n'
    for n in range(18)
]


@pytest.fixture
def extract(spark, tmp_path):
    """Return a function that runs ``extract`` on a path under ``tmp_path`` with a sample budget of two."""
    settings = {
        "number_of_samples": 2,
        "start_period": "2022-01-01",
        "end_period": "2024-04-01",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    (tmp_path / "log.csv").write_text(HEADER + "".join(LINES))

    def run(source: str, output: str, *options: str) -> int:
        args = [
            f"{tmp_path}/{source}",
            "--settings",
            f"{tmp_path}/settings.json",
            "--output",
            f"{tmp_path}/{output}",
        ]
        return main(["extract", *args, *options])

    return run


def test_extracts_two_waves_from_one_csv_log(spark, tmp_path, extract, capsys):
    assert extract("log.csv", "one") == 0
    assert "percentile 90" in capsys.readouterr().out
    first = Release(spark, f"{tmp_path}/one")
    assert [(row.ts[:11], row.note[:6]) for row in collect_records(first.dataset)] == [
        ("2023-01-05 ", "note, ")
    ] * 6
    (tmp_path / "other.csv").write_text(HEADER + "".join(LINES))
    assert (
        extract("other.csv", "one") == 1
        and "ArgumentsChangedError" in capsys.readouterr().err
    )

    (tmp_path / "excluded.csv").write_text(
        f"professional_id\n{first.roster.first().professional_id}\n"
    )
    options = [
        "--registry",
        first.registry_json_path,
        "--cumulative",
        "--exclusions",
        f"{tmp_path}/excluded.csv",
    ]
    assert extract("log.csv", "two", *options) == 0
    second = Release(spark, f"{tmp_path}/two")
    assert (
        second.roster.count(),
        second.dataset.count(),
        second.dataset.intersect(first.dataset).count(),
    ) == (2, 9, 3)


def test_export_folder_is_validated_per_file(spark, tmp_path, extract):
    files = {
        "sound é+.csv": HEADER + "".join(LINES),
        "no bytes+%.csv": "",
        "misspelt.csv": HEADER.replace("ts", "time"),
        "2024-02/sound é+.csv": HEADER + "".join(LINES),
        "_aside.csv": HEADER,
        "2024-02/.draft.csv": HEADER,
    }
    (tmp_path / "exports/2024-02").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "exports" / name).write_text(text)
    assert extract("exports", "out", "--output-format", "parquet") == 0
    ingest_log = BatchStore(spark, f"{tmp_path}/out/private/ingest").read("files")
    statuses = ["loaded", "empty", "bad_header", "loaded", "hidden", "hidden"]
    assert_same_rows(ingest_log.select("file_name", "status"), zip(files, statuses))
    assert Release(spark, f"{tmp_path}/out").dataset.columns == HEADER.strip().split(
        ","
    )

    before = snapshot_files(tmp_path / "out")
    assert extract("exports", "out", "--output-format", "parquet") == 0
    (tmp_path / "exports/later.csv").write_text(HEADER + LINES[0])
    assert extract("exports", "out", "--output-format", "parquet") == 1
    assert snapshot_files(tmp_path / "out") == before


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (None, "FileNotFoundError"),
        (
            HEADER.replace("cohort", "cohortes") + LINES[0],
            "lacks ['professional_cohort']",
        ),
        (HEADER + LINES[0].replace("2020-01-01", "2"), "column professional_cohort"),
        (HEADER + LINES[0] + LINES[1].replace("T09:45:01", ""), "column ts"),
        (HEADER + LINES[0] + LINES[1].replace('"', ""), "surplus cells"),
        (HEADER + LINES[0] + LINES[1].replace('1"', "1"), "unclosed quote"),
    ],
)
def test_invalid_log_is_rejected_before_writing_output(
    tmp_path, extract, any_size, capsys, text, complaint
):
    if text is not None:
        (tmp_path / "bad.csv").write_text(text)
    assert extract("bad.csv", "out") == 1
    assert complaint in capsys.readouterr().err and not (tmp_path / "out").exists()


# Registries that are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "text",
    ["", '{"organizations": {}, "professionals": {"000": "t', '{"organizations": {}}'],
)
def test_corrupt_registry_fails_the_run(tmp_path, extract, capsys, text):
    (tmp_path / "registry.json").write_text(text)
    assert extract("log.csv", "out", "--registry", f"{tmp_path}/registry.json") == 1
    assert (
        "DamagedRegistryError" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_jobs_can_be_listed_and_run(spark, odd, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert (
        main(["run", "audit_budgets", odd.folder, "--result", f"{tmp_path}/findings"])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/findings").count()
        == JOBS["audit_budgets"](spark, odd.folder).count()
    )
    assert main(["run", "audit_budgets", odd.folder, "--output", str(tmp_path)]) == 1


def test_keyed_tokens_require_secret_file(spark, odd, tmp_path, capsys):
    assert (
        main(["run", "mint_keyed_tokens", odd.folder]) == 1
        and "--secret-file" in capsys.readouterr().err
    )
    (tmp_path / "secret").write_text("made up for the test\n")
    options = ["--secret-file", f"{tmp_path}/secret", "--result", f"{tmp_path}/tokens"]
    assert main(["run", "mint_keyed_tokens", odd.folder, *options]) == 0
    expected = JOBS["mint_keyed_tokens"](
        spark, odd.folder, secret="made up for the test"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/tokens"), expected.collect())


def test_job_reads_budget_period_and_seed_from_command_line(spark, odd, tmp_path):
    settings = {
        "number_of_samples": 7,
        "start_period": "2023-01-01",
        "end_period": "2023-07-01",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    options = [
        "--settings",
        f"{tmp_path}/settings.json",
        "--seed",
        "0",
        "--result",
        f"{tmp_path}/roster",
    ]
    assert main(["run", "draw_repeatable", odd.folder, *options]) == 0
    events = brute_force.filter_eligible_events(
        odd.rows("care_events"), date(2023, 1, 1), date(2023, 7, 1)
    )
    roster = spark.read.parquet(f"{tmp_path}/roster").select(*HISTORY_KEYS)
    assert_same_rows(roster, brute_force.draw_seeded_sample(events, 7, seed=0))
