"""Measure the re-identification risk from columns that are released unchanged."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unhex,
    when,
    xxhash64,
)

from cohort_release.functions.cells import cohort_year
from cohort_release.model import HISTORY_KEYS, STRATUM_KEYS
from cohort_release.operators.histories import all_not_null
from cohort_release.operators.joins import (
    Lookup,
    join_lookup,
    join_salted,
    prefilter_by_keys,
)
from cohort_release.session import checkpoint, checkpoint_all

# Placeholder for an organization or cohort that is suppressed in a release.
SUPPRESSED_VALUE = "*"

# The log is sorted by these columns before the shuffle. Cohort goes first so equal ids cluster and compress well.
_QUASI_IDENTIFIERS = ("professional_cohort", "ts", "event_type")
# Generalization levels for a stratum, from finest to coarsest, mapped to the columns each one reveals.
_GENERALIZATION_LEVELS = {
    "month": STRATUM_KEYS,
    "year": ("organization_id", "year"),
    "organization": ("organization_id",),
}


def small_stratum_exposure(
    rosters: DataFrame, events: DataFrame, safe_size: int = 5
) -> DataFrame:
    """Find the strata in each run's roster that have fewer than ``safe_size`` professionals in the full log.

    ``organization_population`` shows whether suppressing the cohort would be enough to reach that threshold.
    """
    valid_events = events.filter(all_not_null(["organization_id", "professional_id"]))
    members = checkpoint(valid_events.select(*HISTORY_KEYS).distinct())
    stratum_sizes = members.groupBy(*STRATUM_KEYS).agg(count("*").alias("population"))
    org_sizes = members.groupBy("organization_id").agg(
        count_distinct("professional_id").alias("organization_population")
    )
    stratum_sizes, org_sizes = checkpoint_all(stratum_sizes, org_sizes)
    sample_counts = rosters.groupBy("run_id", *STRATUM_KEYS).agg(
        count_distinct("professional_id").alias("drawn")
    )
    sampled_strata = join_lookup(
        sample_counts, stratum_sizes, STRATUM_KEYS, "left"
    ).fillna(0, ["population"])
    small_strata = sampled_strata.filter(col("population") < safe_size)
    return join_lookup(small_strata, org_sizes, "organization_id", "left").fillna(
        0, ["organization_population"]
    )


def generalize_strata(events: DataFrame, safe_size: int = 5) -> DataFrame:
    """Choose each stratum's finest generalization level that satisfies k-anonymity, with k = ``safe_size``.

    ``show`` is the level: cohort ``month``, cohort ``year``, ``organization`` only, or ``nothing``. ``crowd`` is
    the number of professionals in the resulting equivalence class. Strata released at a finer level do not count
    towards it, since their labels distinguish them. ``organization_label`` and ``cohort_label`` are the released
    values, or ``*`` if suppressed. ``hidden`` is false if the class is too small even with full suppression.
    """
    year = cohort_year(col("professional_cohort"))
    pending = checkpoint(
        events.filter(all_not_null(HISTORY_KEYS))
        .select(*HISTORY_KEYS, year.alias("year"))
        .distinct()
    )
    class_size = count_distinct("professional_id").alias("crowd")
    resolved = []
    for level, keys in _GENERALIZATION_LEVELS.items():
        safe_classes = Lookup(
            checkpoint(
                pending.groupBy(*keys).agg(class_size).filter(col("crowd") >= safe_size)
            ),
            keys,
        )
        resolved.append(
            safe_classes.join(pending).select(
                *STRATUM_KEYS, lit(level).alias("show"), "crowd"
            )
        )
        pending = checkpoint(safe_classes.join(pending, "left_anti"))
    suppressed = pending.select(
        *STRATUM_KEYS, lit("nothing"), pending.agg(class_size).scalar()
    )
    level_col = col("show")
    cohort_label = when(level_col == "month", col("professional_cohort")).when(
        level_col == "year", year
    )
    labels = {
        "organization_label": when(
            level_col != "nothing", col("organization_id")
        ).otherwise(SUPPRESSED_VALUE),
        "cohort_label": cohort_label.otherwise(SUPPRESSED_VALUE),
        "hidden": col("crowd") >= safe_size,
    }
    return (
        reduce(DataFrame.union, [*resolved, suppressed]).distinct().withColumns(labels)
    )


def timestamp_linkage_risk(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Measure the risk of a linkage attack against the log for each run and delivered professional.

    A quasi-identifier tuple (a "moment" in the output columns) is unique if it matches exactly one professional
    in the log. ``suspects`` counts the distinct professionals matched by unique tuples, without exposing their ids.
    """
    has_quasi_identifiers = all_not_null(_QUASI_IDENTIFIERS)
    return (
        match_quasi_identifiers(deliveries, events, by=["run_id"], named=False)
        .groupBy("run_id", "professional_id")
        .agg(
            count_if(has_quasi_identifiers).alias("moments"),
            count_if(has_quasi_identifiers & col("matched").isNull()).alias(
                "unmatched_moments"
            ),
            count("suspect").alias("unique_moments"),
            count_distinct("suspect").alias("suspects"),
        )
        .withColumn("singled_out", col("suspects") == 1)
    )


def match_quasi_identifiers(
    deliveries: DataFrame, events: DataFrame, by: Sequence[str], named: bool = True
) -> DataFrame:
    """Match each delivered professional's distinct (cohort, timestamp, event type) tuples against the log.

    ``matched`` is true if any professional in the log has the tuple, otherwise null. If exactly one does,
    ``suspect`` is their id. If ``named`` is false, it may instead be a unique digest of the id, to reduce shuffle size.
    """
    id_col = col("professional_id")
    delivered = checkpoint(
        deliveries.filter(id_col.isNotNull())
        .select(*by, id_col, *_QUASI_IDENTIFIERS)
        .distinct()
    )
    logged = events.filter(
        all_not_null([*_QUASI_IDENTIFIERS, "professional_id"])
    ).select(*_QUASI_IDENTIFIERS, id_col)
    candidates = prefilter_by_keys(logged, delivered.select(*_QUASI_IDENTIFIERS))
    # If the log was not prefiltered, nearly every row is shuffled, and ids account for most of those bytes.
    if not named and candidates is logged and _digests_differ(events, id_col):
        candidates = logged.withColumn("professional_id", _digest(id_col))
    # Comparing the min and max id detects a unique match, no matter how many professionals share the tuple.
    unique_id = when(F.min(id_col) == F.max(id_col), F.min(id_col))
    matches = candidates.groupBy(*_QUASI_IDENTIFIERS).agg(
        unique_id.alias("suspect"), lit(True).alias("matched")
    )
    return join_salted(delivered, matches, _QUASI_IDENTIFIERS, "left")


def _digest(value: Column) -> Column:
    """Return a 64-bit hash as binary.

    Binary values use sort-based aggregation, whose ordering a sort-merge join reuses. Numeric hashes would
    take more memory.
    """
    return unhex(F.hex(xxhash64(value)))


def _digests_differ(rows: DataFrame, value: Column) -> bool:
    """Return whether the non-null values are free of hash collisions. Only distinct values are shuffled."""
    distinct_values = rows.filter(value.isNotNull()).select(value).distinct()
    return (
        distinct_values.groupBy(_digest(value))
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )
