"""Default job settings, taken from the ongoing study."""

from datetime import date
from fractions import Fraction

from cohort_release.model import Period, WaveSettings

STUDY_PERIOD = Period(date(2022, 1, 1), date(2024, 4, 1))
FIRST_WAVE = WaveSettings(300, STUDY_PERIOD)
NEXT_WAVE = WaveSettings(150, STUDY_PERIOD)
LARGE_WAVE = WaveSettings(Fraction(1, 10), STUDY_PERIOD)

# Load cutoff date of the tables, used in place of the current date.
AS_OF = date(2024, 7, 1)
# Published seed that auditors use to reproduce samples.
AUDIT_SEED = 42
