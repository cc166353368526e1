"""A persisted table of history lengths, updated incrementally on each load to avoid rescanning the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohort_release.model import HISTORY_KEYS
from cohort_release.operators.histories import all_not_null
from cohort_release.sources.store import SummaryTable


class HistoryTable:
    """Stores ``history_length``, ``first_ts``, ``last_ts`` and ``last_loaded_on`` for each history.

    Each merge writes a new version, so the previous one stays readable if the merge is interrupted. For
    many small loads, increase ``rewrite_every`` (see ``SummaryTable``).
    """

    def __init__(self, spark: SparkSession, folder: str, rewrite_every: int = 1):
        self._table = SummaryTable(spark, folder, _combine, rewrite_every)

    def merge(self, load_name: str, events: DataFrame) -> bool:
        """Upsert the histories of a load. If ``load_name`` was already merged, do nothing and return False."""
        event_stats = events.filter(all_not_null(HISTORY_KEYS)).select(
            *HISTORY_KEYS,
            lit(1).alias("history_length"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            col("loaded_on").alias("last_loaded_on"),
        )
        return self._table.merge(load_name, _combine(event_stats))

    def read(self) -> DataFrame:
        return self._table.read()


def _combine(parts: DataFrame) -> DataFrame:
    agg_funcs = {
        "history_length": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
        "last_loaded_on": F.max,
    }
    return parts.groupBy(*HISTORY_KEYS).agg(
        *(func(column).alias(column) for column, func in agg_funcs.items())
    )
