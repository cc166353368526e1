"""Replace sampled professionals who opted out, and recover lost registry entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from cohort_release.model import PROFESSIONAL, STRATUM_KEYS
from cohort_release.operators.draw import draw_and_audit
from cohort_release.operators.exposure import match_quasi_identifiers
from cohort_release.operators.histories import stratum_stats
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.ordering import running_totals
from cohort_release.operators.pseudonyms import entity_tokens
from cohort_release.operators.selection import (
    exclude_units,
    registered_units,
    select_unit_events,
)
from cohort_release.session import checkpoint, checkpoint_all


def draw_replacements(
    histories: DataFrame,
    rosters: DataFrame,
    exclusions: DataFrame,
    registry: DataFrame,
    seed: int | None = None,
) -> DataFrame:
    """Return one row per draw of a now-excluded professional (``withdrawn_id``), with a ``replacement_id``.

    Replacements are sampled uniformly from the same stratum, so each run keeps its allocation. Candidates
    must not be excluded, registered or on any roster. If a stratum has too few candidates, the lowest
    ``run_id`` takes priority and the remaining slots get null.
    """
    withdrawn = select_unit_events(rosters, exclusions).withColumnRenamed(
        "professional_id", "withdrawn_id"
    )
    sort_keys = [*STRATUM_KEYS, "run_id", "withdrawn_id"]
    # Number the slots globally to avoid shuffling a whole stratum into a single task.
    slots = running_totals(
        withdrawn.select(*sort_keys).distinct(), sort_keys, {"position": lit(1)}
    )
    slots, histories = checkpoint_all(slots, histories)
    slot_counts = slots.groupBy(*STRATUM_KEYS).agg(
        count("*").alias("places"), F.min("position").alias("first")
    )

    unit_col = "professional_id"
    ineligible = (
        registered_units(registry)
        .union(exclusions.select(unit_col))
        .union(rosters.select(unit_col))
    )
    slot_counts, candidates = checkpoint_all(
        slot_counts, exclude_units(histories, ineligible)
    )
    strata = stratum_stats(candidates).join(slot_counts, list(STRATUM_KEYS))
    allocation = checkpoint(
        strata.withColumn("expected_samples", least("places", "bucket_size"))
    )
    draws = draw_and_audit(candidates, allocation, seed)
    return (
        join_lookup(slots, slot_counts, STRATUM_KEYS)
        .withColumn("slot", col("position") - col("first") + 1)
        .join(draws, [*STRATUM_KEYS, "slot"], "left")
        .select(
            "run_id",
            *STRATUM_KEYS,
            "withdrawn_id",
            col(unit_col).alias("replacement_id"),
            "history_length"
        )
    )


def recover_tokens(
    deliveries: DataFrame, events: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each delivered professional ``token`` missing from the registry, with its likely ``original_id``.

    Without a registry entry, a token cannot be traced and its owner can be drawn again. ``evidence`` counts the
    token's timestamps that match exactly one professional in the log. ``status`` is ``no_evidence`` if none do;
    ``ambiguous`` if they match different professionals; ``original_id`` if an id was delivered instead of a token;
    ``has_other_token`` if the owner is already registered; otherwise ``recovered``.
    """
    entries = entity_tokens(registry, PROFESSIONAL)
    unregistered_rows = exclude_units(
        deliveries, entries.select(col("token").alias("professional_id"))
    )
    candidate_id = col("suspect")
    original_id = col("original_id")
    matches = checkpoint(
        match_quasi_identifiers(unregistered_rows, events, by=[])
        .groupBy(col("professional_id").alias("token"))
        .agg(
            when(F.min(candidate_id) == F.max(candidate_id), F.min(candidate_id)).alias(
                "original_id"
            ),
            count(candidate_id).alias("evidence"),
        )
    )
    status = (
        when(col("evidence") == 0, "no_evidence")
        .when(original_id.isNull(), "ambiguous")
        .when(original_id == col("token"), "original_id")
        .when(col("other_token").isNotNull(), "has_other_token")
        .otherwise("recovered")
    )
    joined = join_lookup(
        matches,
        entries.withColumnRenamed("token", "other_token"),
        "original_id",
        "left",
    )
    return joined.select("token", status.alias("status"), "original_id", "evidence")
