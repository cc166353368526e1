"""Sampling weights and propensity models that let researchers correct for allocation bias."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_and,
    bool_or,
    col,
    count_if,
    element_at,
    exp,
    lit,
    log,
    zip_with,
)

from cohort_release.errors import NotConvergedWarning
from cohort_release.model import HISTORY_KEYS, PERIOD_KEYS, STRATUM_KEYS
from cohort_release.operators.histories import all_not_null, stratum_stats
from cohort_release.operators.joins import join_lookup, join_salted
from cohort_release.operators.timeline import Timeline, count_rows_in_period
from cohort_release.session import checkpoint, checkpoint_all

# A history's activity band is 1 plus the number of these length thresholds it meets.
BAND_STARTS = (10, 100)
# Finite substitute for the infinite intercept when all or none of the histories were drawn.
_MAX_LOG_ODDS = 40.0


def post_stratified_means(
    events: DataFrame, runs: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return the mean length of each run's drawn histories, both unweighted and weighted by stratum size.

    ``covered_share`` is the fraction of the period's histories in strata with at least one drawn history.
    Weighting cannot account for the remaining strata.
    """
    periods = runs.select("run_id", *PERIOD_KEYS)
    timeline = Timeline(periods)
    spells = checkpoint(
        timeline.spells(events.filter(all_not_null(HISTORY_KEYS)), HISTORY_KEYS)
    )
    period_stratum_keys = [*PERIOD_KEYS, *STRATUM_KEYS]

    roster_periods = join_lookup(
        rosters.select("run_id", *HISTORY_KEYS).distinct(), periods, "run_id"
    )
    length = col("history_length")
    sample_stats = (
        join_salted(roster_periods, spells, HISTORY_KEYS)
        .withColumn("history_length", count_rows_in_period(*map(col, PERIOD_KEYS)))
        .groupBy("run_id", *period_stratum_keys)
        .agg(count_if(length > 0).alias("drawn"), F.sum(length).alias("rows"))
        .filter(col("drawn") > 0)
    )
    sample_stats, transitions = checkpoint_all(
        sample_stats, timeline.returns(spells, STRATUM_KEYS)
    )
    stratum_sizes, population_sizes = checkpoint_all(
        timeline.count_active(
            transitions, sample_stats.select(period_stratum_keys).distinct()
        ),
        timeline.count_all_active(transitions).withColumnRenamed("count", "population"),
    )

    estimates = (
        join_lookup(sample_stats, stratum_sizes, period_stratum_keys)
        .groupBy("run_id")
        .agg(
            F.sum("drawn").alias("sampled_histories"),
            (F.sum("rows") / F.sum("drawn")).alias("plain_mean"),
            (F.sum(col("rows") / col("drawn") * col("count")) / F.sum("count")).alias(
                "weighted_mean"
            ),
            F.sum("count").alias("covered"),
        )
    )
    return (
        join_lookup(periods, population_sizes, PERIOD_KEYS, "left")
        .join(estimates, "run_id", "left")
        .fillna(0, ["sampled_histories", "covered"])
        .withColumn("covered_share", col("covered") / col("population"))
        .select(
            "run_id",
            "sampled_histories",
            "plain_mean",
            "weighted_mean",
            "covered_share",
        )
    )


def activity_band(length: Column) -> Column:
    return sum(((length >= threshold).cast("int") for threshold in BAND_STARTS), lit(1))


def rake_weights(histories: DataFrame, margin: str, sweeps: int = 20) -> DataFrame:
    """Return the ``drawn`` histories with a ``band`` and a ``weight`` from iterative proportional fitting.

    Each of the ``sweeps`` iterations scales the weights to the population counts by ``margin``, then by band.
    Margin values and bands absent from the sample cannot be matched and are excluded from the population.

    Each weight is a margin factor times a band factor, and margin factors are derived from band factors. An
    iteration is therefore one aggregation over a table with a row per margin value, and passes one factor per
    band to the next. ``histories`` is scanned twice.
    """
    histories = histories.withColumn("band", activity_band(col("history_length")))
    bands = range(len(BAND_STARTS) + 1)
    band_conditions = [col("band") == band + 1 for band in bands]
    crosstab = checkpoint(
        histories.groupBy(margin)
        .agg(
            array(*(count_if(in_band) for in_band in band_conditions)).alias(
                "everyone"
            ),
            array(
                *(count_if(in_band & col("drawn")) for in_band in band_conditions)
            ).alias("sample"),
        )
        .filter(array_max("sample") > 0)
    )
    population_counts = col("everyone")
    sample_counts = col("sample")

    def sum_by_band(counts: Column, scale: Column) -> list[float]:
        return [
            total or 0.0
            for total in crosstab.agg(
                *(F.sum(counts[band] * scale) for band in bands)
            ).first()
        ]

    def dot(counts: Column, factors: Sequence[float]) -> Column:
        return aggregate(
            zip_with(counts, lit(list(factors)), lambda n, f: n * f),
            lit(0.0),
            lambda a, b: a + b,
        )

    band_factors = [float(total > 0) for total in sum_by_band(sample_counts, lit(1))]
    margin_target = dot(population_counts, band_factors)
    band_targets = sum_by_band(population_counts, lit(1))
    margin_factor = lit(1.0)
    for _ in range(sweeps):
        margin_factor = margin_target / dot(sample_counts, band_factors)
        band_totals = sum_by_band(sample_counts, margin_factor)
        band_factors = [
            target / total if total else 0.0
            for target, total in zip(band_targets, band_totals)
        ]

    weighted = join_lookup(
        histories.filter("drawn"),
        crosstab.select(margin, margin_factor.alias("weight")),
        margin,
    )
    return weighted.withColumn(
        "weight", col("weight") * element_at(lit(band_factors), col("band"))
    )


@dataclass(frozen=True)
class PropensityModel:
    """Models the log-odds of being drawn as linear in log history length and log stratum size."""

    intercept: float
    log_history_length: float = 0.0
    log_bucket_size: float = 0.0

    def propensity(self) -> Column:
        log_odds = (
            self.intercept
            + self.log_history_length * log("history_length")
            + self.log_bucket_size * log("bucket_size")
        )
        return 1 / (1 + exp(-log_odds))


def with_stratum_size(histories: DataFrame) -> DataFrame:
    """Add the stratum size as ``bucket_size``. Scans ``histories`` twice."""
    return join_lookup(
        histories,
        checkpoint(stratum_stats(histories).drop("avg_history_length")),
        STRATUM_KEYS,
    )


def fit_propensity(histories: DataFrame) -> PropensityModel:
    """Fit an unregularized maximum-likelihood model of ``drawn``.

    Histories with the same length, stratum size and outcome are aggregated into one weighted row. This
    leaves the likelihood unchanged, and the optimizer iterates over far fewer rows.
    """
    group_counts = checkpoint(
        histories.groupBy("history_length", "bucket_size", "drawn").count()
    )
    any_drawn, all_drawn = group_counts.agg(bool_or("drawn"), bool_and("drawn")).first()
    if all_drawn or not any_drawn:
        return PropensityModel(_MAX_LOG_ODDS if all_drawn else -_MAX_LOG_ODDS)
    training = group_counts.select(
        array_to_vector(array(log("history_length"), log("bucket_size"))).alias(
            "features"
        ),
        col("drawn").cast("double").alias("label"),
        "count",
    )
    model = fit_logistic(
        LogisticRegression(weightCol="count", regParam=0.0, tol=1e-12, maxIter=200),
        training,
    )
    return PropensityModel(model.intercept, *model.coefficients.toArray().tolist())


def fit_logistic(
    estimator: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit the estimator and warn if the optimizer reached its iteration limit."""
    model = estimator.fit(training)
    max_iter = estimator.getMaxIter()
    if model.summary.totalIterations >= max_iter:
        warnings.warn(
            f"a logistic model still changed after {max_iter} iterations",
            NotConvergedWarning,
            stacklevel=2,
        )
    return model
