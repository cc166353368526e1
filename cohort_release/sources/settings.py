"""Read and write a wave's JSON settings file::

    {"number_of_samples": 300, "start_period": "2022-01-01", "end_period": "2024-04-01"}

The sample budget may also be a fraction of the population, such as ``"1/10"``. Period bounds may include a time.
"""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import SparkSession

from cohort_release.model import Budget, Period, WaveSettings
from cohort_release.sources.files import Location


def serialize_settings(settings: WaveSettings) -> dict:
    budget = settings.number_of_samples
    return {
        "number_of_samples": (
            f"{budget.numerator}/{budget.denominator}"
            if isinstance(budget, Fraction)
            else budget
        ),
        "start_period": settings.period.start.isoformat(),
        "end_period": settings.period.end.isoformat(),
    }


def write_settings(spark: SparkSession, settings: WaveSettings, path: str) -> str:
    """Write the settings file unless it already contains these settings, and return its path."""
    file = Location(spark, path)
    document = serialize_settings(settings)
    if not (file.exists() and file.read_json() == document):
        file.write_json(document)
    return path


def read_settings(spark: SparkSession, path: str) -> WaveSettings:
    document = Location(spark, path).read_json()
    try:
        period = Period(
            _parse_bound(document["start_period"]), _parse_bound(document["end_period"])
        )
        return WaveSettings(_parse_budget(document["number_of_samples"]), period)
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(f"{path} is not a valid settings file: {error!r}") from error


def _parse_bound(text: str) -> date:
    return datetime.fromisoformat(text) if "T" in text else date.fromisoformat(text)


def _parse_budget(value: object) -> Budget:
    if isinstance(value, str) and "/" in value:
        return Fraction(value)
    if type(value) is not int:
        raise ValueError(
            "number_of_samples must be a whole number or a share such as '1/10'"
        )
    return value
