"""A supervised linkage attack that lets the data owner assess the re-identification risk of a generalized release.

The attacker has the log and a delivery whose timestamps are truncated to a ``resolution`` such as the month.
A fingerprint (``clue``) combines a cohort with a professional's counts per event type over one, two or three
successive active months. The logged professionals who share a fingerprint form its anonymity set (``crowd``).

Anonymity sets are only counted, so the cost is linear however similar people are. A unique fingerprint
votes for its professional, and a logistic regression learns how reliable these votes are: they can be
wrong when period bounds, late-arriving rows or corruption make the delivery differ from the log.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    log,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from cohort_release.model import PROFESSIONAL
from cohort_release.operators.histories import all_not_null
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.weighting import fit_logistic
from cohort_release.session import checkpoint

RESOLUTIONS = ("week", "month", "quarter", "year")
MAX_FINGERPRINT_SPAN = 3
# One in this many tokens is held out from training, across all runs that delivered it.
HOLDOUT_MODULUS = 4

_PERSON_KEYS = ("run_id", "professional_id")


def build_behaviour_fingerprints(
    events: DataFrame, person_keys: Sequence[str], resolution: str
) -> DataFrame:
    """Return one row per person and fingerprint hash (``clue``), with its ``span`` in buckets and ``events`` count."""
    if resolution not in RESOLUTIONS:
        raise ValueError(f"the resolution must be one of {RESOLUTIONS}")
    # Summing hashes gives an order-independent signature of a time bucket's cohorts and counts per event type.
    time_buckets = (
        events.filter(all_not_null([*person_keys, "ts"]))
        .groupBy(*person_keys, trunc(col("ts").cast("date"), resolution).alias("spell"))
        .agg(
            F.sum(F.hash("professional_cohort", "event_type")).alias("mix"),
            count("*").alias("events"),
        )
    )
    # A person has at most one row per time bucket, so the window partitions are small.
    person_window = Window.partitionBy(*person_keys).orderBy("spell")
    bucket_struct = struct("spell", "mix", "events")
    lagged_buckets = [
        lag(bucket_struct, offset).over(person_window)
        for offset in range(MAX_FINGERPRINT_SPAN)
    ]
    with_lags = time_buckets.select(*person_keys, array(*lagged_buckets).alias("last"))
    recent_buckets = [col("last")[n] for n in range(MAX_FINGERPRINT_SPAN)]
    fingerprints = [
        struct(
            xxhash64(*recent_buckets[:span]).alias("clue"),
            lit(span).alias("span"),
            sum(bucket["events"] for bucket in recent_buckets[:span]).alias("events"),
        )
        for span in range(1, MAX_FINGERPRINT_SPAN + 1)
    ]
    return with_lags.select(*person_keys, inline(array(*fingerprints))).filter(
        col("events").isNotNull()
    )


def estimate_linkage_risk(
    deliveries: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    resolution: str = "month",
) -> DataFrame:
    """Estimate the re-identification risk per run and delivered professional, without returning original ids.

    ``clues`` counts their fingerprints, and ``smallest_crowd`` is the minimum anonymity set size of those in the log.
    ``candidates`` counts the professionals voted for, and ``match_probability`` is the predicted probability of
    the top candidate, or 0 if there is none. ``reidentified`` is true if that candidate is correct, and null for a
    token missing from the registry. Its rate among the ``held_out`` rows estimates the risk.
    """
    anonymity_sets = checkpoint(
        build_behaviour_fingerprints(events, ["professional_id"], resolution)
        .groupBy("clue")
        .agg(
            count("*").alias("crowd"),
            F.max(xxhash64("professional_id")).alias("candidate"),
        )
    )
    fingerprints = checkpoint(
        build_behaviour_fingerprints(deliveries, _PERSON_KEYS, resolution)
    )
    fingerprints = checkpoint(join_lookup(fingerprints, anonymity_sets, "clue", "left"))
    token_owners = registry.filter(col("entity") == PROFESSIONAL).select(
        col("token").alias("professional_id"),
        xxhash64("original_id").alias("candidate"),
    )
    people = checkpoint(_summarize_people(deliveries, fingerprints, token_owners))
    candidates = checkpoint(
        _build_candidate_features(fingerprints, people, token_owners)
    )

    best = F.max(struct("match_probability", "candidate", "is_right"))
    matches = (
        _score_candidates(candidates)
        .groupBy(*_PERSON_KEYS)
        .agg(count("*").alias("candidates"), best.alias("best"))
    )
    return people.join(matches, list(_PERSON_KEYS), "left").select(
        *_PERSON_KEYS,
        "clues",
        "smallest_crowd",
        coalesce("candidates", lit(0)).alias("candidates"),
        coalesce("best.match_probability", lit(0.0)).alias("match_probability"),
        "held_out",
        when(col("is_known"), coalesce("best.is_right", lit(False))).alias(
            "reidentified"
        ),
    )


def _summarize_people(
    deliveries: DataFrame, fingerprints: DataFrame, token_owners: DataFrame
) -> DataFrame:
    delivered_people = deliveries.filter(all_not_null(_PERSON_KEYS)).select(
        *_PERSON_KEYS
    )
    people = (
        fingerprints.select(*_PERSON_KEYS, "clue", "crowd")
        .unionByName(delivered_people, allowMissingColumns=True)
        .groupBy(*_PERSON_KEYS)
        .agg(count("clue").alias("clues"), F.min("crowd").alias("smallest_crowd"))
        .withColumn(
            "held_out", pmod(xxhash64("professional_id"), lit(HOLDOUT_MODULUS)) == 0
        )
    )
    known_tokens = (
        token_owners.select("professional_id")
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return join_lookup(people, known_tokens, "professional_id", "left")


def _build_candidate_features(
    fingerprints: DataFrame, people: DataFrame, token_owners: DataFrame
) -> DataFrame:
    """Return one row per person and candidate match, with ``features`` and the ground-truth label ``is_right``."""
    votes = (
        fingerprints.filter(col("crowd") == 1)
        .groupBy(*_PERSON_KEYS, "candidate")
        .agg(
            count("*").alias("votes"),
            F.max("span").alias("span"),
            F.max("events").alias("events"),
        )
        .join(people, list(_PERSON_KEYS))
    )
    total_votes = F.sum("votes").over(Window.partitionBy(*_PERSON_KEYS))
    vote_share = col("votes") / total_votes
    fingerprint_share = col("votes") / col("clues")
    features = array(log("votes"), vote_share, fingerprint_share, "span", log("events"))
    labels = token_owners.withColumn("is_right", lit(True))
    labelled = join_lookup(
        votes.withColumn("features", features),
        labels,
        ["professional_id", "candidate"],
        "left",
    )
    return labelled.fillna(False, ["is_right"])


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``match_probability`` using a model trained on the candidates of known tokens outside the holdout set."""
    examples = candidates.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("is_right").cast("double"),
        }
    )
    training = examples.filter(col("is_known") & ~col("held_out"))
    training_count, positive_count = training.agg(
        count("*"), count_if("is_right")
    ).first()
    if positive_count in (0, training_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed positive rate.
        return examples.withColumn(
            "match_probability", lit((positive_count + 1) / (training_count + 2))
        )
    model = fit_logistic(
        LogisticRegression(regParam=1 / training_count, maxIter=30, tol=1e-4), training
    )
    return model.transform(examples).withColumn(
        "match_probability", vector_to_array(col("probability"))[1]
    )
