"""Shared domain types and constants.

A *unit* is the sampling unit, by default a professional. A *stratum* is a group of units with the same
stratum column values, by default one organization and cohort. A *history* is the rows of one unit in one
stratum. The *registry* maps ``(entity, original_id)`` to a ``token`` and also records which units were
previously sampled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import lit

ORGANIZATION = "organization"
PROFESSIONAL = "professional"

EVENT_COLUMNS = (
    "organization_id",
    "professional_id",
    "professional_cohort",
    "ts",
    "event_type",
)
HISTORY_KEYS = ("organization_id", "professional_id", "professional_cohort")
STRATUM_KEYS = ("organization_id", "professional_cohort")
PERIOD_KEYS = ("start_period", "end_period")
REGISTRY_KEYS = ("entity", "original_id")
REGISTRY_COLUMNS = (*REGISTRY_KEYS, "token")
REGISTRY_SCHEMA = "entity string, original_id string, token string"

# Event types documented by the platform. The log may contain others.
EVENT_TYPES = (
    "feedback_sent",
    "client_account_created",
    "message_sent",
    "intervention_added",
    "videocall_started",
)

# An absolute sample size, or a fraction of the population that is rounded up to a whole number of samples.
Budget = int | Fraction
EVERYONE = Fraction(1)


@dataclass(frozen=True)
class EventLayout:
    """Column roles for an event table. The defaults describe the care log.

    ``entities`` maps each column to pseudonymize to the registry entity of its ids.
    """

    unit: str = "professional_id"
    strata: tuple[str, ...] = STRATUM_KEYS
    time: str = "ts"
    entities: Mapping[str, str] = field(
        default_factory=lambda: {
            "organization_id": ORGANIZATION,
            "professional_id": PROFESSIONAL,
        }
    )

    def __post_init__(self) -> None:
        if self.unit not in self.entities:
            raise ValueError(
                f"the unit column {self.unit} must be among the pseudonymized columns"
            )
        if list(self.entities.values()).count(self.unit_entity) > 1:
            raise ValueError(
                "no other column may share the unit's entity: its entries record who was drawn"
            )
        if not self.strata or self.unit in self.strata:
            raise ValueError(
                "strata must name at least one column, and not the unit column"
            )

    @property
    def history_keys(self) -> tuple[str, ...]:
        return (*self.strata, self.unit)

    @property
    def activity_keys(self) -> tuple[str, ...]:
        """The history keys plus any other pseudonymized columns."""
        return tuple(dict.fromkeys([*self.history_keys, *self.entities]))

    @property
    def unit_entity(self) -> str:
        return self.entities[self.unit]


CARE_LOG = EventLayout()


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds, by default from 2022 to today.

    A date is interpreted as midnight, so nearly all of the end date is excluded. Pass a ``datetime``
    for another time of day. A period that ends before it starts is empty.
    """

    start: date = date(2022, 1, 1)
    end: date = field(default_factory=date.today)

    def contains(self, timestamp: Column) -> Column:
        start, end = (
            lit(bound.isoformat()).cast("timestamp_ntz")
            for bound in (self.start, self.end)
        )
        return timestamp.between(start, end)


@dataclass(frozen=True)
class WaveSettings:
    """Study settings for one extraction: the sample budget and the period to sample from."""

    number_of_samples: Budget
    period: Period = field(default_factory=Period)

    def __post_init__(self) -> None:
        if self.number_of_samples < 0:
            raise ValueError(
                f"the budget must not be negative, got {self.number_of_samples}"
            )
