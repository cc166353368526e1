"""Stratified, pseudonymized research extracts from large event logs, on Spark."""

from cohort_release.model import CARE_LOG, EVERYONE, EventLayout, Period, WaveSettings
from cohort_release.plans.from_files import extract_from_files
from cohort_release.plans.release import Release
from cohort_release.plans.studies import run_studies
from cohort_release.plans.wave import (
    Wave,
    extract_cumulative,
    extract_next_wave,
    extract_wave,
)
from cohort_release.session import session_builder

__all__ = [
    "CARE_LOG",
    "EVERYONE",
    "EventLayout",
    "Period",
    "Release",
    "Wave",
    "WaveSettings",
    "extract_cumulative",
    "extract_from_files",
    "extract_next_wave",
    "extract_wave",
    "run_studies",
    "session_builder",
]
