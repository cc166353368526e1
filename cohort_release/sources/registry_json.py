"""Read and write the registry as JSON: ``{"organizations": {id: token}, "professionals": {id: token}}``.

A saved registry is a single file, or a directory of shards when it is too large for one document.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohort_release.errors import DamagedRegistryError
from cohort_release.model import REGISTRY_COLUMNS, REGISTRY_KEYS
from cohort_release.operators.audits import require_audits_pass
from cohort_release.operators.registry_files import (
    MEMBERS,
    parse_registry_files,
    explode_registry_entries,
)
from cohort_release.sources.files import Location
from cohort_release.sources.whole_files import read_whole_files

ENTRIES_PER_DOCUMENT = 100_000
# Records the document count, so that a missing file is not mistaken for a smaller registry.
_MANIFEST_FILE = "_contents.json"


def read_id_registry(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved registry as a DataFrame. Raises unless it is complete and maps each id to one token."""
    files_df = parse_registry_files(
        read_whole_files(spark, path).select("file_text"), strict=True
    )
    source = Location(spark, path)
    num_documents = files_df.count()
    has_manifest = source.is_folder() and (source / _MANIFEST_FILE).exists()
    if num_documents == 0 or (
        has_manifest
        and num_documents != (source / _MANIFEST_FILE).read_json()["documents"]
    ):
        raise DamagedRegistryError(
            f"{path} does not hold the documents that were saved there"
        )
    entries = explode_registry_entries(files_df)
    if (
        num_documents > 1
        and not entries.groupBy(*REGISTRY_KEYS).count().filter("count > 1").isEmpty()
    ):
        raise DamagedRegistryError(f"several documents in {path} hold the same id")
    return entries


def write_id_registry(
    registry: DataFrame, path: str, entries_per_document: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Write the organization and professional entries to a new directory and return them as read back.

    The write is committed only if the entries read back match the input.
    """
    spark = registry.sparkSession
    entries = registry.filter(col("entity").isin(*MEMBERS)).select(*REGISTRY_COLUMNS)
    num_documents = max(1, math.ceil(entries.count() / entries_per_document))
    with Location(spark, path).staged() as staging:
        _as_documents(entries, num_documents).write.option("maxRecordsPerFile", 1).json(
            staging.path
        )
        (staging / _MANIFEST_FILE).write_json({"documents": num_documents})
        saved_df = read_id_registry(spark, staging.path)
        unmatched_df = (
            entries.unionByName(saved_df)
            .groupBy(*REGISTRY_COLUMNS)
            .count()
            .filter("count != 2")
        )
        require_audits_pass({"entries that did not read back": unmatched_df})
    return saved_df


def _as_documents(entries: DataFrame, num_documents: int) -> DataFrame:
    """Hash-partition the entries into exactly ``num_documents`` similarly sized rows, with one map per entity."""
    bucketed_df = entries.withColumn(
        "document", pmod(xxhash64(*REGISTRY_KEYS), lit(num_documents))
    )
    document_ids = entries.sparkSession.range(num_documents).toDF("document")
    entry = struct("original_id", "token")
    map_cols = [
        map_from_entries(
            sort_array(collect_list(when(col("entity") == entity, entry)))
        ).alias(json_key)
        for entity, json_key in MEMBERS.items()
    ]
    padded_df = bucketed_df.unionByName(document_ids, allowMissingColumns=True)
    return padded_df.groupBy("document").agg(*map_cols).drop("document")
