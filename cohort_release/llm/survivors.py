"""Filter documents using the keep/drop decisions of a deduplication strategy."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from cohort_release.llm.frames import unique_column_name
from cohort_release.operators.joins import join_lookup
from cohort_release.session import stored


def deduplicate_documents(
    documents: DataFrame,
    flag_rows_to_keep: Callable[[DataFrame], DataFrame],
    key: str,
    text: str,
    nulls_last: bool = False,
) -> DataFrame:
    """Return one unchanged row from each group of duplicates.

    ``flag_rows_to_keep`` takes a DataFrame of ``key`` and ``text`` and returns each row's ``key`` with a ``kept``
    flag. Only the dropped keys are joined, so no text is shuffled as long as they fit in a broadcast.

    If any keys are null or duplicated, rows are identified by key and then by the SHA-256 of their text. Null keys
    sort first, or last with ``nulls_last``. Among rows with the same key and text, one is chosen deterministically.
    """
    texts_df = documents.select(col(key).alias("key"), col(text).alias("text"))
    if texts_df.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
        dropped_keys_df = (
            flag_rows_to_keep(texts_df)
            .filter(~col("kept"))
            .select(col("key").alias(key))
        )
        return join_lookup(
            documents, stored(dropped_keys_df, "dropped"), key, "left_anti"
        )

    composite_key = struct(
        (col(key).isNull() & lit(nulls_last)).alias("is_last"),
        col(key).alias("key"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    join_key = unique_column_name(documents, "identity")
    flagged_df = flag_rows_to_keep(
        documents.select(composite_key.alias("key"), col(text).alias("text"))
    )
    counts_df = flagged_df.groupBy(col("key").alias(join_key), "kept").count()
    dropped_or_repeated_df = stored(
        counts_df.filter("NOT kept OR count > 1"), "dropped-or-repeated"
    )

    keyed_df = documents.withColumn(join_key, composite_key)
    unique_df = join_lookup(
        keyed_df, dropped_or_repeated_df.select(join_key), join_key, "left_anti"
    )
    duplicates_df = join_lookup(
        keyed_df,
        dropped_or_repeated_df.filter("kept").select(join_key),
        join_key,
        "left_semi",
    )
    return unique_df.unionByName(_deduplicate_by_key(duplicates_df, join_key)).drop(
        join_key
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, using an aggregate instead of a window so each task shuffles a hot key only once."""
    row = struct("*")
    return (
        df.groupBy(key)
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
        .select("row.*")
    )
