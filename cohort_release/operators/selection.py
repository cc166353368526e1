"""Select the events and sampling units for an extraction. Ids must match exactly; nulls never match."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from cohort_release.model import CARE_LOG, EventLayout, Period
from cohort_release.operators.joins import join_lookup
from cohort_release.session import empty_table

# A DataFrame with the unit column, or a short list of ids.
Units = DataFrame | Iterable[str]


def unit_table(
    spark: SparkSession, units: Units | None, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return the non-null ids in ``units`` as strings, in a DataFrame with only the unit column."""
    if isinstance(units, str):
        raise TypeError(
            "give a list of ids: a single text would be taken for one id per character"
        )
    if not isinstance(units, DataFrame):
        ids = [(unit,) for unit in units or ()]
        schema = f"{layout.unit} string"
        units = (
            spark.createDataFrame(ids, schema) if ids else empty_table(spark, schema)
        )
    return units.select(col(layout.unit).cast("string")).filter(
        col(layout.unit).isNotNull()
    )


def filter_period(
    events: DataFrame, period: Period, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Filter events to the period. The bounds are literals, which allows predicate pushdown."""
    return events.filter(period.contains(col(layout.time)))


def exclude_units(
    df: DataFrame, units: Units, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Drop all rows for the given units. Unknown, duplicate and null ids have no effect."""
    return join_lookup(
        df, unit_table(df.sparkSession, units, layout), layout.unit, "left_anti"
    )


def select_unit_events(
    df: DataFrame, units: Units, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return all rows for the given units, regardless of stratum. Duplicate ids do not duplicate rows."""
    return join_lookup(
        df, unit_table(df.sparkSession, units, layout), layout.unit, "left_semi"
    )


def mark_drawn(
    df: DataFrame, roster: Units, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Add ``drawn``: whether the row's unit is on the roster, regardless of stratum."""
    drawn_units = (
        unit_table(df.sparkSession, roster, layout)
        .distinct()
        .withColumn("drawn", lit(True))
    )
    return join_lookup(df, drawn_units, layout.unit, "left").fillna(False, ["drawn"])


def registered_units(registry: DataFrame, layout: EventLayout = CARE_LOG) -> DataFrame:
    """Return the units that have a token, i.e. those previously drawn."""
    return registry.filter(col("entity") == layout.unit_entity).select(
        col("original_id").alias(layout.unit)
    )


def ineligible_units(
    exclusions: Units, registry: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return one row per unit that cannot be drawn, with ``excluded`` and ``registered`` flags."""
    excluded = unit_table(registry.sparkSession, exclusions, layout).withColumn(
        "listed", lit(True)
    )
    registered = registered_units(registry, layout).withColumn("listed", lit(False))
    return (
        excluded.unionByName(registered)
        .groupBy(layout.unit)
        .agg(
            bool_or("listed").alias("excluded"),
            bool_or(~col("listed")).alias("registered"),
        )
    )


def released_units(
    draws: DataFrame,
    registry: DataFrame,
    exclusions: Units,
    cumulative: bool,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Return the units released in a wave. May contain duplicates, which do not affect row selection.

    Includes the wave's own draws and, in cumulative mode, registered units that are not currently excluded.
    """
    units = draws.select(layout.unit)
    if cumulative:
        units = units.unionByName(
            exclude_units(registered_units(registry, layout), exclusions, layout)
        )
    return units


def release_roster(
    draws: DataFrame,
    registry: DataFrame,
    exclusions: Units,
    cumulative: bool,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Return the deduplicated ``released_units``."""
    return released_units(draws, registry, exclusions, cumulative, layout).distinct()
