"""The saved outputs of one wave::

    private/arguments.json    the run arguments, including the seed and input identifiers; written first
    private/exclusions/       the excluded ids
    private/roster/           the sampled histories, with original ids
    private/ledger/           the number of released rows per stratum and unit, with original ids
    private/registry/         all old and new tokens
    private/comparison.json   mean and deciles of history length, input vs. extract (optional)
    private/roster_csv/       the sampled ids as a one-column CSV (CSV releases)
    private/registry_json/    the registry as JSON documents (CSV releases)
    shared/dataset/           the pseudonymized events
    shared/manifest.json      their format, columns, period and checksum

Only ``shared`` may be distributed. It is committed last and atomically, which marks the wave as complete.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohort_release.errors import ArgumentsChangedError
from cohort_release.model import CARE_LOG, REGISTRY_SCHEMA, EventLayout
from cohort_release.operators.joins import join_lookup, join_salted
from cohort_release.operators.pseudonyms import entity_tokens
from cohort_release.sources.csv_files import read_dataset, write_dataset
from cohort_release.sources.files import Location, write_table


class Release:
    """Reader for a wave's complete or partial outputs. ``also_tally`` adds extra aggregates to ``tally``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: EventLayout = CARE_LOG,
        also_tally: Sequence[Column] = (),
    ):
        self.spark = spark
        self.layout = layout
        self._also_tally = also_tally
        self.private = Location(spark, f"{folder}/private")
        self.shared = Location(spark, f"{folder}/shared")

    @property
    def is_finished(self) -> bool:
        return (self.shared / "manifest.json").exists()

    @property
    def arguments(self) -> dict:
        return (self.private / "arguments.json").read_json()

    def refuse_other_arguments(self, arguments: dict) -> None:
        """Raise ``ArgumentsChangedError`` if a run in this folder started with different values for ``arguments``."""
        saved_args = (
            self.arguments if (self.private / "arguments.json").exists() else arguments
        )
        if changed := [
            name for name, value in arguments.items() if saved_args.get(name) != value
        ]:
            raise ArgumentsChangedError(
                f"the run in {self.private.parent.path} began with other values for {changed}"
            )

    @property
    def manifest(self) -> dict:
        return (self.shared / "manifest.json").read_json()

    @property
    def comparison(self) -> dict:
        return (self.private / "comparison.json").read_json()

    @cached_property
    def roster(self) -> DataFrame:
        """One row per newly sampled history, with its ``slot`` and its stratum's size and sample allocation."""
        return self.spark.read.parquet(f"{self.private.path}/roster")

    @cached_property
    def ledger(self) -> DataFrame:
        """Released row counts (``period_rows``) by original id. The dataset is reconciled against them."""
        return self.spark.read.parquet(f"{self.private.path}/ledger")

    @property
    def registry_path(self) -> str:
        return f"{self.private.path}/registry"

    @property
    def registry_json_path(self) -> str:
        return f"{self.private.path}/registry_json"

    @cached_property
    def registry(self) -> DataFrame:
        """The registry for the next wave. ``is_new`` marks the entries that this wave added."""
        return self.spark.read.schema(f"{REGISTRY_SCHEMA}, is_new boolean").parquet(
            self.registry_path
        )

    @property
    def dataset(self) -> DataFrame:
        path = f"{self.shared.path}/dataset"
        return (
            read_dataset(self.spark, path)
            if self.manifest["format"] == "csv"
            else self.spark.read.parquet(path)
        )

    @cached_property
    def tally(self) -> DataFrame:
        """Row counts of the saved dataset (see ``tally_of``). The wave writing it caches its audited counts here."""
        return self.tally_of(self.dataset)

    def tally_of(self, dataset: DataFrame) -> DataFrame:
        """Return the row ``count`` for each combination of tokens, including nulls."""
        return dataset.groupBy(*self.layout.entities).agg(
            count("*").alias("count"), *self._also_tally
        )

    def rows_due(self) -> int:
        """Return the dataset's expected row count, whether or not the wave has finished."""
        return self.ledger.agg(F.sum("period_rows")).first()[0] or 0

    def summarize_units(
        self, rows: DataFrame | None = None, /, **aggregates: Column
    ) -> DataFrame:
        """Aggregate the saved dataset by unit token and map each token back to its original id.

        Pass ``tally`` as ``rows`` to aggregate it instead and avoid a scan of the dataset.
        """
        unit = self.layout.unit
        summaries = (self.dataset if rows is None else rows).groupBy(
            col(unit).alias("token")
        )
        summaries = summaries.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        tokens = entity_tokens(self.registry, self.layout.unit_entity)
        return tokens.join(summaries, "token").select(
            col("original_id").alias(unit), *aggregates
        )

    def draws_with_released_events(self) -> DataFrame:
        """Return the roster with ``released_events``, the number of rows written for each sampled unit's token."""
        counts = self.summarize_units(self.tally, released_events=F.sum("count"))
        return join_salted(self.roster, counts, self.layout.unit, "left").fillna(
            0, ["released_events"]
        )

    def with_kept_token(self, rows: DataFrame, column: str) -> DataFrame:
        """Add ``kept_token``: the saved token of the id in ``column``, if it had one before this wave."""
        existing_tokens = entity_tokens(
            self.registry.filter(~col("is_new")), self.layout.entities[column]
        )
        return join_lookup(
            rows, existing_tokens.toDF(column, "kept_token"), column, "left"
        )


def write_released(dataset: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a dataset and return a DataFrame that reads it back."""
    if file_format == "parquet":
        return write_table(dataset, path)
    write_dataset(dataset, path)
    return read_dataset(dataset.sparkSession, path)
