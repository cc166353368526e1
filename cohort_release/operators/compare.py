"""Compare an extract with the event log it was sampled from.

Distributions are computed exactly from histograms of history length. N events produce at most sqrt(2N)
distinct lengths, so a histogram stays small even for the full log or a very large extract.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    nullifzero,
    struct,
    transform,
    try_divide,
    when,
)

from cohort_release.model import EVENT_TYPES, HISTORY_KEYS, PERIOD_KEYS
from cohort_release.operators.histories import all_not_null, history_length
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.timeline import Timeline, count_event_types_by_period
from cohort_release.session import checkpoint, checkpoint_all

DECILES = tuple(range(10, 100, 10))
OTHER_EVENT_TYPE = "other"


def length_histogram(histories: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``histories`` for each ``history_length``."""
    return histories.groupBy(*by, "history_length").agg(count("*").alias("histories"))


def length_deciles(histories: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the linearly interpolated ``deciles`` array of history length, or null if there are no histories."""
    fractions = [decile / 100 for decile in DECILES]
    deciles = F.percentile("history_length", fractions, col("histories")).alias(
        "deciles"
    )
    return length_histogram(histories, by).groupBy(*by).agg(deciles)


def compare_mean_history(
    original: DataFrame, sampled: DataFrame, extracts: DataFrame | None = None
) -> DataFrame:
    """Return the mean history length of both inputs and the signed ``difference`` (sampled minus original).

    If ``sampled`` contains multiple extracts, ``extracts`` lists the keys to report, including empty extracts.
    """
    by = [] if extracts is None else extracts.columns
    means = sampled.groupBy(*by).agg(avg("history_length").alias("sampled_mean"))
    if extracts is not None:
        means = extracts.join(means, by, "left")
    combined = means.select(
        *by,
        original.agg(avg("history_length")).scalar().alias("original_mean"),
        "sampled_mean",
    )
    return combined.withColumn("difference", col("sampled_mean") - col("original_mean"))


def compare_history_percentiles(
    original: DataFrame, sampled: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return both inputs' history length and the absolute ``difference`` per decile, rounded to 6 decimals."""
    combined = length_deciles(sampled, by).withColumn(
        "original", length_deciles(original).scalar()
    )
    return combined.select(*by, inline(_zip_deciles(col("original"), col("deciles"))))


def comparison_report(original: DataFrame, sampled: DataFrame) -> dict:
    """Return the mean and decile comparisons for one extract as a dict, scanning each input once."""
    tagged = original.select(
        "history_length", lit(1).alias("original"), lit(0).alias("sampled")
    )
    histogram = tagged.union(sampled.select("history_length", lit(0), lit(1))).groupBy(
        "history_length"
    )
    histogram = histogram.agg(
        F.sum("original").alias("original"), F.sum("sampled").alias("sampled")
    )
    counts = (col("original"), col("sampled"))
    fractions = [decile / 100 for decile in DECILES]
    original_mean, sampled_mean = (
        F.sum(col("history_length") * n) / nullifzero(F.sum(n)) for n in counts
    )
    report = histogram.agg(
        original_mean.alias("original_mean"),
        sampled_mean.alias("sampled_mean"),
        (sampled_mean - original_mean).alias("difference"),
        array(*(F.percentile("history_length", fractions, n) for n in counts)).alias(
            "deciles"
        ),
    )
    deciles = _zip_deciles(col("deciles")[0], col("deciles")[1])
    return report.withColumn("deciles", deciles).first().asDict(recursive=True)


def _zip_deciles(original: Column, sampled: Column) -> Column:
    """Zip two decile arrays into an array with one comparison struct per ``percentile``."""

    def compare_decile(percentile: Column, index: Column) -> Column:
        full_data = get(original, index)
        sample = get(sampled, index)
        values = {
            "full_data": full_data,
            "sampled": sample,
            "difference": F.abs(sample - full_data),
        }
        rounded = (F.round(value, 6).alias(name) for name, value in values.items())
        return struct(percentile.alias("percentile"), *rounded)

    return transform(lit(list(DECILES)), compare_decile)


def compare_event_mix(
    events: DataFrame, deliveries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare row counts and shares by event type between each run's delivery and the log for its period."""
    kind = (
        when(col("event_type").isin(*EVENT_TYPES), col("event_type"))
        .otherwise(OTHER_EVENT_TYPE)
        .alias("kind")
    )
    run_kinds = runs.select(
        "run_id",
        *PERIOD_KEYS,
        explode(lit([*EVENT_TYPES, OTHER_EVENT_TYPE])).alias("kind"),
    )
    delivered_counts = deliveries.groupBy("run_id", kind).agg(
        count("*").alias("delivered_rows")
    )
    shares = [
        try_divide(
            f"{side}_rows", F.sum(f"{side}_rows").over(Window.partitionBy("run_id"))
        ).alias(f"{side}_share")
        for side in ("delivered", "log")
    ]
    return (
        count_event_types_by_period(events.select(kind, "ts"), run_kinds)
        .join(delivered_counts, ["run_id", "kind"], "left")
        .fillna(0, ["delivered_rows"])
        .select("run_id", "kind", "delivered_rows", "log_rows", *shares)
    )


def compare_within_period(
    events: DataFrame, deliveries: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each run's delivered histories with the log's histories for the same period.

    Returns the history count and mean length of each side, and the Kolmogorov-Smirnov distance as ``largest_gap``.
    """
    periods = runs.select("run_id", *PERIOD_KEYS)
    timeline = Timeline(periods)
    spells = timeline.spells(events.filter(all_not_null(HISTORY_KEYS)), HISTORY_KEYS)
    population = timeline.length_histograms(spells)
    sample = length_histogram(
        history_length(deliveries, by=["run_id"]), ["run_id"]
    ).join(periods, "run_id")
    population, sample = checkpoint_all(population, sample)

    run_stats = join_lookup(
        periods,
        _size_and_mean(population, PERIOD_KEYS, "population"),
        PERIOD_KEYS,
        "left",
    )
    return (
        run_stats.join(_size_and_mean(sample, ["run_id"], "sampled"), "run_id", "left")
        .join(_compute_ks_distances(population, sample), "run_id", "left")
        .fillna(0, ["population_histories", "sampled_histories"])
        .select(
            "run_id",
            "population_histories",
            "sampled_histories",
            "population_mean",
            "sampled_mean",
            "largest_gap",
        )
    )


def _size_and_mean(histogram: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    size = F.sum("histories")
    mean = F.sum(col("history_length") * col("histories")) / size
    return histogram.groupBy(*by).agg(
        size.alias(f"{prefix}_histories"), mean.alias(f"{prefix}_mean")
    )


def _empirical_cdf(histogram: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    """Replace the counts with the cumulative fractions P(X < length) and P(X <= length)."""
    window = Window.partitionBy(*by)
    total = F.sum("histories").over(window)
    cumulative = F.sum("histories").over(window.orderBy("history_length"))
    preceding = cumulative - col("histories")
    cdf_cols = {
        f"{prefix}_below": try_divide(preceding, total),
        f"{prefix}_up_to": try_divide(cumulative, total),
    }
    return histogram.withColumns(cdf_cols).drop("histories")


def _compute_ks_distances(population: DataFrame, sample: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each run's sample and its population.

    The sample CDF is a step function, so the distance peaks at or just below a sampled length. The CDFs
    are therefore compared only at the run's sampled lengths, not at every length in its period.
    """
    join_keys = [*PERIOD_KEYS, "history_length"]
    eval_points = sample.select(*join_keys, lit(0).alias("histories"))
    padded = (
        population.unionByName(eval_points)
        .groupBy(*join_keys)
        .agg(F.sum("histories").alias("histories"))
    )
    population_cdf = checkpoint(_empirical_cdf(padded, PERIOD_KEYS, "population"))
    cdfs = join_lookup(
        _empirical_cdf(sample, ["run_id"], "sample"), population_cdf, join_keys
    )
    distances = [
        F.abs(col(f"sample_{suffix}") - col(f"population_{suffix}"))
        for suffix in ("below", "up_to")
    ]
    return cdfs.groupBy("run_id").agg(F.max(greatest(*distances)).alias("largest_gap"))
