"""Versioned archive of all deliveries, with support for deleting withdrawn professionals::

<version>/key_block=<n>/   rows for a block of consecutive runs, if written by this version
<version>/_blocks.json     manifest with the schema and the version that holds each non-empty block
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from cohort_release.operators.deliveries import get_withdrawn_ids
from cohort_release.operators.joins import Lookup
from cohort_release.session import checkpoint
from cohort_release.sources.files import Location
from cohort_release.sources.keyed import BLOCK_COLUMN, block_for_key, write_keyed

logger = logging.getLogger(__name__)


class DeliveryArchive:
    """A delivery archive stored in ``folder``, initialized from ``initial`` unless it already exists."""

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ):
        self._root = Location(spark, folder)
        self._own_versions: dict[str, Location] = {}
        if initial is not None and not self._root.names():
            self._commit(initial, unchanged={})

    def read(self) -> DataFrame:
        return self._read(self._contents()["blocks"])

    def superseded_blocks(self) -> list[str]:
        """Return the block directories that are no longer read but still contain withdrawn rows.

        The library deletes only what it wrote in the same run. These blocks come from earlier runs, so deleting
        them is up to the archive's owner, and doing so leaves the archive intact.
        """
        current = self._contents()["blocks"]
        stored = (
            (version, block)
            for version in self._root.names()
            for block in (self._root / version).names()
        )
        return [
            f"{self._root.path}/{version}/{block}"
            for version, block in stored
            if current.get(block) != version
        ]

    def withdraw(self, exclusions: DataFrame, registry: DataFrame) -> DataFrame:
        """Delete the rows of excluded professionals by rewriting the affected blocks.

        Returns deletion counts per run. Registry entries are retained so that these professionals are not
        drawn again. If there is nothing to delete, nothing is written. See also ``superseded_blocks``.
        """
        withdrawn_ids = checkpoint(
            get_withdrawn_ids(exclusions, registry).withColumn("gone", lit(True))
        )
        withdrawn_lookup = Lookup(withdrawn_ids, "professional_id")
        deliveries = self.read()
        deletion_stats = checkpoint(
            withdrawn_lookup.join(
                deliveries.groupBy("run_id", "professional_id").count(), "left"
            )
            .groupBy("run_id")
            .agg(
                F.sum("count").alias("rows_before"),
                F.sum(when(col("gone"), col("count")).otherwise(0)).alias(
                    "rows_removed"
                ),
                count("gone").alias("professionals_removed"),
            )
        )
        affected_blocks = (
            deletion_stats.filter(col("rows_removed") > 0)
            .select(block_for_key("run_id"))
            .distinct()
        )
        if block_names := [
            f"{BLOCK_COLUMN}={block_id}" for (block_id,) in affected_blocks.collect()
        ]:
            unchanged = self._contents()["blocks"]
            blocks_to_rewrite = {name: unchanged.pop(name) for name in block_names}
            self._commit(
                withdrawn_lookup.join(self._read(blocks_to_rewrite), "left_anti"),
                unchanged,
            )
            for block, version in blocks_to_rewrite.items():
                if version in self._own_versions:
                    self._own_versions[version].discard(block)
        if superseded := self.superseded_blocks():
            logger.warning(
                "Withdrawn rows remain in blocks from earlier runs; erase these: %s",
                superseded,
            )
        counts_after = self.read().groupBy("run_id").agg(count("*").alias("rows_after"))
        return checkpoint(
            deletion_stats.join(counts_after, "run_id", "left")
            .fillna(0, ["rows_after"])
            .select(
                "run_id",
                "rows_before",
                "rows_removed",
                "rows_after",
                "professionals_removed",
            )
        )

    def _contents(self) -> dict:
        return (
            self._root / f"{max(self._root.names(), default='00000001')}/_blocks.json"
        ).read_json()

    def _read(self, blocks: dict[str, str]) -> DataFrame:
        reader = self._root.spark.read.schema(
            StructType.fromJson(self._contents()["schema"])
        )
        return reader.parquet(
            *(
                f"{self._root.path}/{version}/{block}"
                for block, version in blocks.items()
            )
        )

    def _commit(self, df: DataFrame, unchanged: dict[str, str]) -> None:
        version = f"{int(max(self._root.names(), default=0)) + 1:08d}"
        with (version_dir := self._root / version).staged() as staging_dir:
            write_keyed(df, staging_dir.path, "run_id")
            # An empty DataFrame writes a single schema-only block, which must not replace an existing block.
            blocks = dict.fromkeys(staging_dir.names(), version) | unchanged
            (staging_dir / "_blocks.json").write_json(
                {"schema": df.schema.jsonValue(), "blocks": blocks}
            )
        self._own_versions[version] = version_dir
