"""Parquet tables laid out for looking up a single run or study without a full scan.

Partitioning by key would create millions of small files. Instead, consecutive keys share a partition and
are sorted within its files, so a lookup prunes partitions first and then row groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright

from cohort_release.sources.files import Location

KEYS_PER_BLOCK = 1024
BLOCK_COLUMN = "key_block"


def block_for_key(key_col: str) -> Column:
    return shiftright(col(key_col).cast("long"), KEYS_PER_BLOCK.bit_length() - 1).alias(
        BLOCK_COLUMN
    )


def write_keyed(df: DataFrame, path: str, key_col: str) -> DataFrame:
    """Write a new table partitioned by ranges of the integer ``key_col``, and return a DataFrame that reads it."""
    spark = df.sparkSession
    with_block_df = df.select("*", block_for_key(key_col))
    with Location(spark, path).staged() as staging:
        # Rebalancing colocates each block's rows, but splits blocks that are too large for one task.
        with_block_df.hint("rebalance", BLOCK_COLUMN).sortWithinPartitions(
            BLOCK_COLUMN, key_col
        ).write.parquet(staging.path, partitionBy=BLOCK_COLUMN)
        if not staging.names():
            # An empty partitioned write produces no files, which would leave readers without a schema.
            df.limit(0).write.parquet(f"{staging.path}/{BLOCK_COLUMN}=0")
    return spark.read.schema(with_block_df.schema).parquet(path).drop(BLOCK_COLUMN)


def fetch_keyed(spark: SparkSession, path: str, key_col: str, value: int) -> DataFrame:
    """Return the rows where ``key_col`` equals ``value`` from a table written by ``write_keyed``."""
    predicate = (col(BLOCK_COLUMN) == value // KEYS_PER_BLOCK) & (col(key_col) == value)
    return spark.read.parquet(path).filter(predicate).drop(BLOCK_COLUMN)
