"""Cluster professionals by platform usage with k-means.

The algorithm is implemented here because it needs custom initial clusters, which MLlib's estimator does
not support. Initializing from bands of total activity makes the result deterministic regardless of
partitioning, and never worse than those bands, the baseline stratification it is meant to improve on.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    log2,
    struct,
    transform,
    when,
    zip_with,
)

from cohort_release.errors import NotConvergedWarning
from cohort_release.model import EVENT_TYPES
from cohort_release.operators.histories import event_type_counts
from cohort_release.session import checkpoint

Centres = Sequence[Sequence[float]]


def build_activity_profiles(events: DataFrame) -> DataFrame:
    """Compute each professional's ``event_count`` and ``profile``: ln(1 + count) per documented event type."""
    return (
        events.filter(col("professional_id").isNotNull())
        .groupBy("professional_id")
        .agg(
            count("*").alias("event_count"),
            transform(event_type_counts(), log1p).alias("profile"),
        )
    )


def nearest_centre(profile: Column, centres: Centres) -> Column:
    """Return the 0-based index of the nearest centre (the lowest on a tie), or null if there are no centres."""

    def squared_distance(centre: Column) -> Column:
        return aggregate(
            zip_with(profile, centre, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    distances = transform(
        lit([list(centre) for centre in centres]).cast("array<array<double>>"),
        squared_distance,
    )
    return array_min(
        transform(distances, lambda d, i: struct(d.alias("distance"), i.alias("group")))
    )["group"]


def fit_activity_clusters(
    profiles: DataFrame,
    num_clusters: int = 8,
    min_stable_fraction: float = 0.99,
    max_iterations: int = 100,
) -> Centres:
    """Fit k-means and return at most ``num_clusters`` centres for use with ``nearest_centre``.

    Converges when at least ``min_stable_fraction`` of the professionals would keep their cluster after
    the returned centres are updated to the cluster means. Identical profiles are aggregated into weighted
    points, and each iteration collects only per-cluster aggregates.
    """
    band = least(floor(log2("event_count")), lit(num_clusters - 1)).alias("band")
    points = checkpoint(profiles.groupBy("profile", band).count())
    profile, weight = col("profile"), col("count")
    mean = array(
        *(
            F.sum(profile[axis] * weight) / F.sum(weight)
            for axis in range(len(EVENT_TYPES))
        )
    )

    def summarize_clusters(
        cluster: Column, prev_cluster: Column
    ) -> tuple[dict[int, list[float]], float]:
        """Return the mean of each non-empty cluster and the fraction of professionals whose cluster is unchanged."""
        assignments = points.withColumns(
            {"group": cluster, "earlier_group": prev_cluster}
        )
        stable_weight = F.sum(
            when(col("group") == col("earlier_group"), weight).otherwise(0)
        )
        rows = (
            assignments.groupBy("group")
            .agg(mean, F.sum(weight), stable_weight)
            .collect()
        )
        total_weight = sum(row[2] for row in rows)
        return {row[0]: row[1] for row in rows}, (
            sum(row[3] for row in rows) / total_weight if total_weight else 1.0
        )

    band_means, _ = summarize_clusters(col("band"), col("band"))
    centres = prev_centres = [band_means[cluster] for cluster in sorted(band_means)]
    prev_cluster = lit(None).cast("int")
    for _ in range(max_iterations):
        cluster = nearest_centre(profile, centres)
        means, stable_fraction = summarize_clusters(cluster, prev_cluster)
        if stable_fraction >= min_stable_fraction:
            break
        prev_centres, prev_cluster = centres, cluster
        centres = [means.get(index, centre) for index, centre in enumerate(centres)]
    else:
        warnings.warn(
            f"groups still moved after {max_iterations} iterations",
            NotConvergedWarning,
            stacklevel=2,
        )
    return prev_centres
