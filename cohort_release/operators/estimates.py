"""Estimates with known error bounds: sketches for quick planning, and a bootstrap confidence interval."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from cohort_release.model import CARE_LOG, EventLayout
from cohort_release.operators.compare import DECILES, length_histogram
from cohort_release.operators.histories import all_not_null

# The theta sketch keeps the 2^13 smallest hashes: exact up to that many units, with about 1.1% error beyond.
_SKETCH_BITS = 13


def approx_stratum_sizes(
    events: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return each stratum's exact ``event_count`` and approximate distinct unit count (``approx_size``).

    Shuffles bounded-size sketches once instead of shuffling every history.
    """
    # Hash the id first, because the sketch ignores empty strings.
    unit_count = theta_sketch_estimate(
        theta_sketch_agg(xxhash64(layout.unit), _SKETCH_BITS)
    )
    return (
        events.filter(all_not_null(layout.history_keys))
        .groupBy(*layout.strata)
        .agg(count("*").alias("event_count"), unit_count.alias("approx_size"))
    )


def approx_length_deciles(
    histories: DataFrame, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return an observed ``history_length`` per group and ``percentile``, within ``rank_error`` of the exact rank."""
    deciles = percentile_approx(
        "history_length", [decile / 100 for decile in DECILES], round(1 / rank_error)
    )
    summary = histories.groupBy(*by).agg(
        count("*").alias("histories"), deciles.alias("history_length")
    )
    return (
        summary.withColumn("percentile", lit(list(DECILES)))
        .select(*by, "histories", inline(arrays_zip("percentile", "history_length")))
        .select(*by, "percentile", "histories", "history_length")
    )


def bootstrap_median(
    histories: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return each group's exact ``median_length`` and its percentile bootstrap confidence interval.

    The interval is computed analytically, without resampling. Sampling n of n sorted lengths with
    replacement is equivalent to picking ranks ceil(n * u) for n uniform variates u, so the median of
    those variates determines the rank of the resampled median. It follows a symmetric beta distribution
    with variance 1 / (4n + 8), approximated here as normal.
    """
    window = Window.partitionBy(*by)
    ranked = length_histogram(histories, by).withColumns(
        {
            "n": F.sum("histories").over(window),
            "up_to": F.sum("histories").over(window.orderBy("history_length")),
        }
    )
    n = col("n")
    half_width = NormalDist().inv_cdf((1 + confidence) / 2) / sqrt(4 * n + 8)

    def length_at(rank: Column) -> Column:
        return F.min(when(col("up_to") >= least(rank, n), col("history_length"))).cast(
            "double"
        )

    lower_median_rank = floor((n + 1) / 2)
    upper_median_rank = ceil((n + 1) / 2)
    return ranked.groupBy(*by).agg(
        F.max(n).alias("histories"),
        ((length_at(lower_median_rank) + length_at(upper_median_rank)) / 2).alias(
            "median_length"
        ),
        length_at(least(ceil(n * (0.5 - half_width)), lower_median_rank)).alias(
            "lower_bound"
        ),
        length_at(greatest(ceil(n * (0.5 + half_width)), upper_median_rank)).alias(
            "upper_bound"
        ),
    )
