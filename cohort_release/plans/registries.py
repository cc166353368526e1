"""Persisted registries. They are append-only, so a token never changes once it is saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohort_release.model import REGISTRY_COLUMNS, REGISTRY_KEYS
from cohort_release.operators.audits import require_distinct_new_tokens
from cohort_release.operators.joins import prefilter_by_keys
from cohort_release.operators.pseudonyms import extend_registry, generate_pseudonyms
from cohort_release.operators.registry_files import unregistered_entries
from cohort_release.session import checkpoint
from cohort_release.sources.store import BatchStore


class StoredRegistry:
    """A registry persisted in a folder, initialized from ``initial`` unless the folder already holds one.

    Each insert is a separate batch, so it writes only the new entries, and an interrupted insert leaves
    the registry unchanged. ``is_new`` flags entries that were not in the initial registry, and
    ``source_run_id`` identifies the run whose file an entry was imported from, if any.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        self._store = BatchStore(spark, folder, compacted=["entries"])
        if initial is not None and self._store.is_empty():
            self._insert(initial.select(*REGISTRY_COLUMNS), is_new=False)

    def read(self) -> DataFrame:
        return self._store.read("entries")

    def register(self, ids: DataFrame) -> DataFrame:
        """Assign random tokens to unregistered ids and return the entries for all ``ids``, which must be distinct.

        The registry is scanned once for the lookup, and again only if there are new tokens to audit. It is not
        shuffled as long as there are few ids.
        """
        registry = self.read().select(*REGISTRY_COLUMNS)
        ids = ids.select(*REGISTRY_KEYS)
        id_tokens = checkpoint(
            ids.join(prefilter_by_keys(registry, ids), list(REGISTRY_KEYS), "left")
        )
        # Checkpoint the random tokens so they are not regenerated between the audit and the write.
        new_entries = checkpoint(
            generate_pseudonyms(id_tokens.filter(col("token").isNull()))
        )
        if not new_entries.isEmpty():
            require_distinct_new_tokens(extend_registry(registry, new_entries))
            self._insert(new_entries, is_new=True)
        return id_tokens.filter(col("token").isNotNull()).unionByName(new_entries)

    def merge(self, entries: DataFrame) -> bool:
        """Insert unregistered ids from ``entries``, which must have a ``run_id``. Return whether any were added."""
        new_entries = checkpoint(unregistered_entries(self.read(), entries))
        return not new_entries.isEmpty() and self._insert(new_entries, is_new=True)

    def _insert(self, entries: DataFrame, is_new: bool) -> bool:
        source_run_id = (
            col("source_run_id") if "source_run_id" in entries.columns else lit(None)
        )
        lineage_cols = lit(is_new).alias("is_new"), source_run_id.cast("long").alias(
            "source_run_id"
        )
        return self._store.commit(
            entries=entries.select(*REGISTRY_COLUMNS, *lineage_cols)
        )
