import pytest

from cohort_release.llm import (
    arrays,
    components,
    exact_dedup,
    hamming,
    html_extraction,
    lattice,
    packing,
)


@pytest.fixture
def many_tasks(monkeypatch, as_if_huge):
    """Lower the per-task limits so that small inputs are partitioned like a large corpus."""
    monkeypatch.setattr(arrays, "BATCH_BYTES", 3000)
    monkeypatch.setattr(lattice, "INDEX_BYTES", 2000)
    monkeypatch.setattr(packing, "RANGE_ROWS", 150)
    monkeypatch.setattr(hamming, "TILE_ROWS", 40)
    monkeypatch.setattr(hamming, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 400)
    monkeypatch.setattr(exact_dedup, "OWNER_ROWS", 20)
    monkeypatch.setattr(exact_dedup, "SPARE_BITS", -1)
    monkeypatch.setattr(html_extraction, "GROUP_PAGES", 12)


@pytest.fixture(params=["as_is", "many_tasks"])
def any_split(request):
    if request.param == "many_tasks":
        request.getfixturevalue("many_tasks")
