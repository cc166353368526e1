"""Run all studies in a plan. Each study is a sequence of waves that share and extend one registry."""

from functools import partial, reduce
from itertools import accumulate, chain, groupby, islice
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from cohort_release.model import CARE_LOG, Period, WaveSettings
from cohort_release.operators.selection import select_unit_events
from cohort_release.operators.timeline import Timeline, count_rows_in_period
from cohort_release.plans.release import Release
from cohort_release.plans.wave import Wave
from cohort_release.session import checkpoint, run_concurrently

# Maximum number of studies processed per batch, regardless of plan size.
STUDIES_AT_ONCE = 64
# Small waves share one scan of the event log if together they release at most this fraction of its rows.
MAX_PREFILTER_FRACTION = 0.1


def run_studies(
    events: DataFrame,
    plan: DataFrame,
    folder: str,
    exclusions: DataFrame | None = None,
    seed: int | None = None,
) -> dict[tuple[str, int], Release]:
    """Run the plan's unfinished waves and return all releases, keyed by study and wave.

    The plan has the columns ``study``, ``wave``, ``number_of_samples``, ``start_period`` and
    ``end_period``; a budget below 1 yields an empty sample. Studies are independent and run concurrently.
    Within a study, waves are sampled in order, each using the previous wave's saved registry, so no one is
    sampled twice. One scan of the event log counts the histories for all waves, and small waves share another.
    """
    spark = events.sparkSession
    activity_spans = checkpoint(Timeline(plan).spells(events, CARE_LOG.activity_keys))

    def prepare_study(rows: list[Row]) -> list[Wave]:
        waves, previous_release = [], None
        for row in rows:
            period = Period(row.start_period, row.end_period)
            wave = Wave(
                events,
                WaveSettings(max(row.number_of_samples, 0), period),
                f"{folder}/study-{quote(row.study, safe='')}/wave-{row.wave}",
                exclusions=exclusions,
                registry=previous_release and previous_release.registry,
                registry_name=previous_release and previous_release.registry_path,
                seed=seed,
                activity=_count_period_activity(activity_spans, period),
            )
            previous_release = wave.prepare()
            waves.append(wave)
        return waves

    releases = {}
    plan_rows = plan.orderBy("study", "wave").toLocalIterator()
    remaining_studies = (
        list(rows) for _, rows in groupby(plan_rows, key=lambda row: row.study)
    )
    while studies := list(islice(remaining_studies, STUDIES_AT_ONCE)):
        waves = list(
            chain(
                *run_concurrently(
                    spark, [partial(prepare_study, rows) for rows in studies]
                )
            )
        )
        prefiltered_events = _prefilter_wave_events(events, waves)
        run_concurrently(
            spark,
            [partial(wave.run, prefiltered_events.get(wave.folder)) for wave in waves],
        )
        releases |= {
            (row.study, row.wave): wave.release
            for row, wave in zip(chain(*studies), waves)
        }
    return releases


def _count_period_activity(activity_spans: DataFrame, period: Period) -> DataFrame:
    start, end = (
        lit(day.isoformat()).cast("date") for day in (period.start, period.end)
    )
    counts = activity_spans.select(
        *CARE_LOG.activity_keys, count_rows_in_period(start, end).alias("period_rows")
    )
    return counts.filter(col("period_rows") > 0)


def _prefilter_wave_events(
    events: DataFrame, waves: list[Wave]
) -> dict[str, DataFrame]:
    """Map the folders of small waves to one shared checkpoint with the events of all their professionals."""
    if len(waves) < 2:
        return {}
    event_count, *sizes = run_concurrently(
        events.sparkSession, [events.count, *(wave.release.rows_due for wave in waves)]
    )
    by_size = sorted(zip(sizes, waves), key=lambda pair: pair[0])
    running_totals = accumulate(size for size, _ in by_size)
    small_waves = [
        wave
        for (_, wave), total in zip(by_size, running_totals)
        if total <= MAX_PREFILTER_FRACTION * event_count
    ]
    if len(small_waves) < 2:
        return {}
    ledgers = reduce(DataFrame.union, (wave.release.ledger for wave in small_waves))
    return dict.fromkeys(
        (wave.folder for wave in small_waves),
        checkpoint(select_unit_events(events, ledgers)),
    )
