"""Count events for many periods in a single pass over the log.

A period here is a row with the dates ``start_period`` and ``end_period``. Tables with at most one row
per tick have at most two rows per day, so they are safe to collect or sort in a single task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cohort_release.functions.ticks import tick_to_midnight, midnight_tick, to_tick
from cohort_release.model import PERIOD_KEYS
from cohort_release.operators.joins import Lookup, join_lookup
from cohort_release.session import checkpoint

# Number of history lengths a task computes per chunk.
CELLS_AT_ONCE = 2**21

_PERIOD_SCHEMA = "start_period date, end_period date"


class Timeline:
    """A time axis split at period boundaries, so that each period is a contiguous range of whole *segments*.

    Events are counted once per segment, and the counts are reused for every period and every run that shares it.
    """

    def __init__(self, periods: DataFrame):
        start_tick, end_tick = (midnight_tick(col(bound)) for bound in PERIOD_KEYS)
        self._periods = periods.select(*PERIOD_KEYS).filter(start_tick <= end_tick)
        boundaries = self._periods.select(
            explode(array(start_tick, end_tick + 1))
        ).distinct()
        self._cuts = sorted(boundary for (boundary,) in boundaries.collect()) or [0]

    def spells(
        self, events: DataFrame, keys: Sequence[str], time: str = "ts"
    ) -> DataFrame:
        """Group events by ``keys`` into a ``spells`` array, for use with ``count_rows_in_period``.

        A spell summarizes a key's events in one ``segment``: the earliest ``tick`` and the event count (``rows``).
        """
        time_range = [
            tick_to_midnight(lit(boundary))
            for boundary in (self._cuts[0], self._cuts[-1])
        ]
        ticks = events.filter(col(time).between(*time_range)).select(
            *keys, to_tick(col(time)).alias("tick")
        )
        return (
            self._with_segment(ticks, col("tick"))
            .groupBy(*keys, "segment")
            .agg(F.min("tick").alias("tick"), count("*").alias("rows"))
            .groupBy(*keys)
            .agg(collect_list(struct("segment", "tick", "rows")).alias("spells"))
        )

    def by_period(self, spells: DataFrame) -> DataFrame:
        """Expand ``spells`` into one row per distinct period with events, and add its ``history_length``.

        Intended for a few periods. The methods below scale to thousands by not joining histories to periods.
        """
        start, end = (col(bound) for bound in PERIOD_KEYS)
        # Join a row only to periods that end in or after its first segment and start before its last one ends.
        end_segments = self._with_segment(self._periods.distinct(), midnight_tick(end))
        candidate_periods = end_segments.withColumn(
            "segment", explode(sequence(lit(1), "segment"))
        )
        segmented_spells = self._with_segment(spells, array_min("spells.tick"))
        return (
            join_lookup(segmented_spells, candidate_periods, "segment")
            .filter(midnight_tick(start) <= array_max("spells.tick"))
            # Wrap the sum in explode to evaluate it once; otherwise Spark would inline it into the join condition.
            .withColumn(
                "history_length", explode(array(count_rows_in_period(start, end)))
            )
            .filter(col("history_length") > 0)
            .drop("segment", "spells")
        )

    def length_histograms(self, spells: DataFrame) -> DataFrame:
        """Count ``histories`` per distinct period and positive ``history_length``.

        Each task computes prefix sums by segment for a chunk of histories. A history's length in a period is the
        difference of two prefix sums, and the task emits only the aggregated counts.
        """
        first_seg, last_seg, dates = self._spans
        num_segments = len(self._cuts) + 1
        max_cells = CELLS_AT_ONCE
        chunk_size = max(max_cells // max(num_segments, len(first_seg)), 1)
        names = [*PERIOD_KEYS, "history_length", "histories"]

        def count_chunk(chunk: pa.Array) -> pa.RecordBatch:
            flat = chunk.flatten()
            history_idx = np.repeat(
                np.arange(len(chunk)), chunk.value_lengths().to_numpy()
            )
            prefix_sums = np.zeros((num_segments, len(chunk)), np.int64)
            prefix_sums[flat.field("segment").to_numpy(), history_idx] = flat.field(
                "rows"
            ).to_numpy()
            np.cumsum(prefix_sums, axis=0, out=prefix_sums)
            lengths = np.sort(
                prefix_sums[last_seg] - prefix_sums[first_seg - 1], axis=1
            )
            bin_starts = np.flatnonzero(np.diff(lengths, axis=1, prepend=-1))
            bin_sizes = np.diff(bin_starts, append=lengths.size)
            return pa.record_batch(
                [
                    *dates.take(bin_starts // len(chunk)),
                    lengths.ravel()[bin_starts],
                    bin_sizes,
                ],
                names,
            )

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                partials = [
                    count_chunk(batch["spells"][i : i + chunk_size])
                    for i in range(0, len(batch), chunk_size)
                ]
                grouped = pa.Table.from_batches(partials).group_by(
                    names[:-1], use_threads=False
                )
                yield from grouped.aggregate([("histories", "sum")]).rename_columns(
                    names
                ).to_batches()

        counts = spells.select("spells").mapInArrow(
            count_partition, f"{_PERIOD_SCHEMA}, history_length long, histories long"
        )
        return (
            counts.filter("history_length > 0")
            .groupBy(names[:-1])
            .agg(F.sum("histories").alias("histories"))
        )

    def returns(self, spells: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count transitions from a row's ``previous`` active segment to its next ``segment``, grouped by ``by``.

        A row active in a period has exactly one spell there whose predecessor is absent or precedes the period, so
        summing those transitions counts the active rows. The result size per group is bounded by the date range.
        """
        sorted_segments = spells.select(
            *by, sort_array("spells.segment").alias("segment")
        )
        previous = F.slice(array_prepend("segment", 0), 1, size("segment")).alias(
            "previous"
        )
        transitions = sorted_segments.select(
            *by, inline(arrays_zip(previous, "segment"))
        )
        return transitions.groupBy(transitions.columns).count()

    def count_active(self, transitions: DataFrame, targets: DataFrame) -> DataFrame:
        """Count the active rows for each period and group in ``targets``, using the output of ``returns``."""
        start, end = (midnight_tick(col(bound)) for bound in PERIOD_KEYS)
        spans = self._with_segment(targets, start).withColumnRenamed("segment", "first")
        spans = checkpoint(
            self._with_segment(spans, end).withColumnRenamed("segment", "last")
        )
        joined = join_lookup(
            transitions,
            spans,
            [column for column in targets.columns if column not in PERIOD_KEYS],
        )
        enters_period = (col("previous") < col("first")) & col("segment").between(
            col("first"), col("last")
        )
        return (
            joined.filter(enters_period)
            .groupBy(targets.columns)
            .agg(F.sum("count").alias("count"))
        )

    def count_all_active(self, transitions: DataFrame) -> DataFrame:
        """Count all active rows per distinct period. Periods with the same start share one prefix sum."""
        first_seg, last_seg, dates = self._spans
        num_segments = len(self._cuts) + 1
        names = [*PERIOD_KEYS, "count"]

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            active_counts = np.zeros(len(first_seg), np.int64)
            starts, bounds = np.unique(first_seg, return_index=True)
            for batch in batches:
                previous, segment, spell_counts = (
                    column.to_numpy() for column in batch.sort_by("previous").columns
                )
                entry_counts = np.zeros(num_segments, np.int64)
                offset = 0
                for stop, periods in zip(
                    np.searchsorted(previous, starts),
                    map(slice, bounds, [*bounds[1:], None]),
                ):
                    np.add.at(
                        entry_counts, segment[offset:stop], spell_counts[offset:stop]
                    )
                    prefix_sums = np.cumsum(entry_counts)
                    offset = stop
                    active_counts[periods] += (
                        prefix_sums[last_seg[periods]]
                        - prefix_sums[first_seg[periods] - 1]
                    )
            yield pa.record_batch([*dates, active_counts], names)

        counts = transitions.select("previous", "segment", "count").mapInArrow(
            count_partition, f"{_PERIOD_SCHEMA}, count long"
        )
        return (
            counts.filter("count > 0")
            .groupBy(*PERIOD_KEYS)
            .agg(F.sum("count").alias("count"))
        )

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        """Each distinct period's first and last segment and dates, sorted by start; bounded by the date range."""
        bounds = self._periods.distinct().toArrow().sort_by("start_period")
        dates = pa.record_batch(
            [column.combine_chunks() for column in bounds.columns], list(PERIOD_KEYS)
        )
        first_seg, last_seg = (
            np.searchsorted(self._cuts, 2 * c.cast(pa.int32()).to_numpy(), "right")
            for c in dates
        )
        return first_seg, last_seg, dates

    def _with_segment(self, rows: DataFrame, position: Column) -> DataFrame:
        """Add the index of the ``segment`` containing the tick ``position``, using binary search."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._cuts, math.inf],
            inputCol="_position",
            outputCol="_found",
        )
        bucketized = bucketizer.transform(rows.withColumn("_position", position))
        return bucketized.withColumn("segment", col("_found").cast("int")).drop(
            "_position", "_found"
        )


def count_rows_in_period(start: Column, end: Column) -> Column:
    """Sum the event counts in a row's ``spells`` between two dates, which must be one of the timeline's periods."""
    start_tick = midnight_tick(start)
    end_tick = midnight_tick(end)

    def add_spell_count(acc: Column, spell: Column) -> Column:
        return acc + when(
            spell["tick"].between(start_tick, end_tick), spell["rows"]
        ).otherwise(0)

    return aggregate("spells", lit(0).cast("long"), add_spell_count)


def count_event_types_by_period(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``log_rows`` to each row of ``targets``: the number of events of its ``kind`` in its period.

    ``kind`` must have low cardinality. Each count is the difference of two running totals over time,
    so the cost does not grow with the number or length of the periods.
    """
    bounds = {
        "before": midnight_tick(col("start_period")) - 1,
        "through": midnight_tick(col("end_period")),
    }
    timestamped = events.filter(col("ts").isNotNull())
    event_ticks = timestamped.select(
        "kind", to_tick(col("ts")).alias("tick"), lit(1).alias("rows")
    )
    boundary_ticks = targets.select(
        "kind", explode(array(*bounds.values())).alias("tick"), lit(0).alias("rows")
    )
    tick_counts = (
        event_ticks.unionByName(boundary_ticks)
        .groupBy("kind", "tick")
        .agg(F.sum("rows").alias("rows"))
    )
    running_total = F.sum("rows").over(Window.partitionBy("kind").orderBy("tick"))
    totals = Lookup(
        checkpoint(tick_counts.withColumn("rows", running_total)), ["kind", "tick"]
    )
    for name, bound in bounds.items():
        targets = totals.join(targets.withColumn("tick", bound)).withColumnRenamed(
            "rows", name
        )
    log_rows = greatest(col("through") - col("before"), lit(0))
    return targets.withColumn("log_rows", log_rows).drop("tick", *bounds)
