"""Keep stratum statistics and a small sample per stratum current as events arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    row_number,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cohort_release.functions.hashing import draw_key
from cohort_release.model import CARE_LOG, EventLayout
from cohort_release.operators.histories import all_not_null
from cohort_release.session import checkpoint_with_metrics
from cohort_release.sources.store import BatchStore, SummaryTable
from cohort_release.streaming.runner import start

# Micro-batches write only deltas; one in this many writes a full snapshot to keep reads cheap.
REWRITE_EVERY = 32


class StratumStats:
    """A persisted table of each stratum's exact ``bucket_size``, ``event_count`` and ``avg_history_length``."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: EventLayout = CARE_LOG
    ):
        self._folder = folder
        self._layout = layout
        self._table = SummaryTable(
            spark, f"{folder}/private/strata", self._combine, REWRITE_EVERY
        )
        self._counted = BatchStore(
            spark, f"{folder}/private/counted", compacted=["histories"]
        )

    def follow(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Update the table from a stream of the events to be counted.

        One streaming aggregation keeps a running count per stratum and per history. Unlike deduplication, it
        pre-aggregates before the shuffle, which hot keys require. A history can be new only if all its rows
        arrived at this micro-batch's timestamp. Two micro-batches may share a timestamp, so the history is counted
        only if no other batch recorded it at that timestamp. Parquet statistics let this check skip other timestamps.
        """
        layout = self._layout
        keys = list(self._layout.history_keys)
        timestamped_df = events.filter(all_not_null(keys)).withColumn(
            "arrival", unix_micros(current_timestamp())
        )
        totals_df = timestamped_df.groupingSets([layout.strata, keys], *keys).agg(
            count("*").alias("event_count"),
            when(F.min("arrival") == F.max("arrival"), F.min("arrival")).alias(
                "arrival"
            ),
        )

        def write_batch(updates_df: DataFrame, batch_name: str) -> None:
            # Spark commits state only if the batch is evaluated, so do that even when a replay has nothing to write.
            updates_df, metrics = checkpoint_with_metrics(
                updates_df, time=F.max("arrival")
            )
            new_histories_df = updates_df.filter(
                all_not_null([layout.unit, "arrival"])
            ).select(*keys, "arrival")
            if not self._counted.is_empty():
                already_counted = (col("arrival") == metrics["time"]) & (
                    col("batch") != batch_name
                )
                new_histories_df = new_histories_df.join(
                    self._counted.read("histories").filter(already_counted),
                    keys,
                    "left_anti",
                )
            self._counted.commit(
                batch_name,
                histories=new_histories_df.withColumn("batch", lit(batch_name)),
            )
            sizes_df = new_histories_df.withColumn("bucket_size", lit(1))
            counts_df = updates_df.filter(col(layout.unit).isNull()).withColumn(
                "bucket_size", lit(0)
            )
            self._table.merge(
                batch_name,
                self._combine(
                    counts_df.unionByName(sizes_df, allowMissingColumns=True)
                ),
            )

        return start(
            totals_df, self._folder, write_batch, trigger_interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumn(
            "avg_history_length", col("event_count") / col("bucket_size")
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates per stratum. Bucket sizes are increments; event counts are running totals."""
        return partials_df.groupBy(*self._layout.strata).agg(
            F.sum("bucket_size").alias("bucket_size"),
            F.max("event_count").alias("event_count"),
        )


class StratumSample:
    """A persisted uniform sample of up to ``size`` units per stratum, matching the batch draw for the same seed.

    This is bottom-k sampling: the smallest draw keys of a union are among the smallest of its parts, so the
    sample is the only state needed, and neither arrival order nor duplicates affect it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int,
        seed: int,
        layout: EventLayout = CARE_LOG,
    ):
        self._folder = folder
        self._size = size
        self._seed = seed
        self._layout = layout
        self._table = SummaryTable(
            spark, f"{folder}/private/sample", self._leaders, REWRITE_EVERY
        )

    def follow(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        histories_df = events.filter(all_not_null(self._layout.history_keys)).select(
            *self._layout.history_keys
        )
        return start(
            histories_df,
            self._folder,
            lambda rows, batch_name: self._table.merge(batch_name, self._leaders(rows)),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the sampled histories, with ``slot`` as the 1-based rank within each stratum."""
        return self._table.read()

    def _leaders(self, rows: DataFrame) -> DataFrame:
        keys = self._layout.history_keys
        stratum_window = Window.partitionBy(*self._layout.strata).orderBy(
            draw_key(lit(self._seed), keys)
        )
        # With a literal rank limit, each task emits at most ``size`` rows per stratum, however large the stratum is.
        ranked_df = (
            rows.select(*keys)
            .distinct()
            .withColumn("slot", row_number().over(stratum_window))
        )
        return ranked_df.filter(col("slot") <= self._size)
