import os

import pytest

from cohort_release import session_builder
from cohort_release.operators import allocation, draw, joins, reconciliation, timeline
from cohort_release.plans import ingest, wave
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import PlatformTables


def load_test_platform(dataset_name: str) -> PlatformTables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return PlatformTables(os.path.join(os.environ["TEST_DATA_DIR"], dataset_name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
    )
    builder = builder.config(
        "spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))
    )
    # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
    builder = builder.config(
        "spark.driver.extraJavaOptions",
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    )
    builder = builder.config("spark.driver.memory", "3g")
    # A time zone with daylight saving exposes code that treats wall-clock time as an instant.
    builder = builder.config("spark.sql.session.timeZone", "Europe/Amsterdam")
    session = builder.config("spark.ui.showConsoleProgress", "false").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> PlatformTables:
    """The smallest of the provided datasets."""
    return load_test_platform("sf0.001")


@pytest.fixture(scope="session")
def medium() -> PlatformTables:
    return load_test_platform("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> PlatformTables:
    """Small edge-case tables with nulls, duplicates, hot keys and corrupt files."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(draw, "SLICE_ROWS", 3)
    monkeypatch.setattr(allocation, "TOP_K_DRAWS", 0)
    monkeypatch.setattr(wave, "SMALL_DATASET_ROWS", -1)
    monkeypatch.setattr(ingest, "SMALL_LOAD_BYTES", -1)
    monkeypatch.setattr(ingest, "LARGE_EXPORT_BYTES", 150)
    monkeypatch.setattr(reconciliation, "FEW_PERIODS", 0)
    monkeypatch.setattr(timeline, "CELLS_AT_ONCE", 200)


@pytest.fixture(params=["as_is", "as_if_huge"])
def any_size(request):
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
