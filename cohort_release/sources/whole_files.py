"""Read each file as one row, for formats that are accepted or rejected per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from cohort_release.session import checkpoint
from cohort_release.sources.files import Location, list_input_files


def read_whole_files(
    spark: SparkSession, path: str, with_hidden: bool = False
) -> DataFrame:
    """Read ``path`` recursively and return one row per file.

    The columns are ``file_id`` (a hash of name and time), ``file_name`` (the relative path), ``received_at`` (the
    modification time), ``file_text`` and ``hidden``. Spark's sources skip zero-byte files, which must still be
    reported, so they are added with null text and time. With ``with_hidden``, the hidden files and directories
    that Spark does not read are added in the same way.
    """
    source = Location(spark, path).require()
    root = _decode_uri(
        lit((source if source.is_folder() else source.parent).uri.rstrip("/"))
    )

    def to_relative_path(full_path: Column) -> Column:
        file_path, root_path = (
            regexp_replace(uri, "^[^/]*(//[^/]*)?", "") for uri in (full_path, root)
        )
        return substr(file_path, length(root_path) + 2).alias("file_name")

    binary_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files_df = binary_df.select(
        to_relative_path(col("path")),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        col("content").cast("string").alias("file_text"),
    )
    empty_files_df = (
        list_input_files(binary_df)
        .select(to_relative_path(_decode_uri(col("uri"))))
        .subtract(files_df.select("file_name"))
    )
    files_df = files_df.unionByName(
        checkpoint(empty_files_df), allowMissingColumns=True
    ).withColumn("hidden", lit(False))
    if with_hidden and (hidden_paths := list(source.hidden_paths())):
        hidden_df = spark.range(1).select(
            explode(lit(hidden_paths)).alias("file_name"), lit(True).alias("hidden")
        )
        files_df = files_df.unionByName(hidden_df, allowMissingColumns=True)
    return files_df.select(xxhash64("file_name", "received_at").alias("file_id"), "*")


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
