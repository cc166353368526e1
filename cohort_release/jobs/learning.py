"""Models trained on the event log: selection propensity, activity clustering and re-identification risk."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohort_release.jobs.defaults import STUDY_PERIOD
from cohort_release.model import EVENT_TYPES, HISTORY_KEYS, Period
from cohort_release.operators import clustering, linkage, weighting
from cohort_release.operators.histories import history_length
from cohort_release.operators.selection import mark_drawn
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.files import Location
from cohort_release.sources.tables import Tables


def learn_selection_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Fit a selection propensity model on activity and stratum size, and save the coefficients."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "propensity")
    histories = weighting.with_stratum_size(
        checkpoint(history_length(tables.events_in(period)))
    )
    histories = checkpoint(mark_drawn(histories, tables.read("past_rosters")))
    model = weighting.fit_propensity(histories)
    Location(spark, f"{folder}/coefficients.json").write_json(asdict(model))
    propensity = model.propensity().alias("propensity")
    return histories.select(
        *HISTORY_KEYS, "history_length", "bucket_size", "drawn", propensity
    )


def learn_activity_strata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    groups: int = 8,
) -> DataFrame:
    """Cluster professionals by platform activity, and save the centroids for later waves."""
    folder = resolve_output_folder(spark, output_dir, "activity-groups")
    profiles = checkpoint(
        clustering.build_activity_profiles(Tables(spark, data_dir).events_in(period))
    )
    centroids = clustering.fit_activity_clusters(profiles, groups)
    Location(spark, f"{folder}/centres.json").write_json(
        {"event_types": EVENT_TYPES, "centres": centroids}
    )
    cluster_id = clustering.nearest_centre(col("profile"), centroids)
    return profiles.select(
        "professional_id", "event_count", cluster_id.alias("activity_group")
    )


def learn_linkage_risk(
    spark: SparkSession, data_dir: str, resolution: str = "month"
) -> DataFrame:
    """Train a model linking delivered to source activity to measure re-identification risk without exact timestamps."""
    deliveries, events, registry = map(
        Tables(spark, data_dir).read, ("delivered_events", "care_events", "id_registry")
    )
    return linkage.estimate_linkage_risk(deliveries, events, registry, resolution)
