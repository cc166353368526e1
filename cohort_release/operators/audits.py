"""Data quality checks for a release. Each audit returns the violating rows, so a valid release yields none.

``by`` lists the columns that identify a release when several are audited at once.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cohort_release.errors import AuditError
from cohort_release.functions.hashing import row_digest, sum_of_digests
from cohort_release.model import CARE_LOG, EventLayout
from cohort_release.operators.joins import join_lookup, prefilter_by_keys
from cohort_release.session import checkpoint, collect_metrics


def require_audits_pass(audits: Mapping[str, DataFrame]) -> None:
    """Run the named audits in a single query and raise if any returns rows. Only counts are reported."""
    violations = _union_with_table_index(df.select() for df in audits.values())
    counts = collect_metrics(
        violations, *(count_if(col("table") == index) for index in range(len(audits)))
    )
    if any(counts):
        raise AuditError({name: count for name, count in zip(audits, counts) if count})


def checksums(*tables: DataFrame) -> list[str]:
    """Compute the ``checksum`` of each table in a single job."""
    if not tables:
        return []
    digests = _union_with_table_index(
        df.select(row_digest(df).alias("digest")) for df in tables
    )
    table_digests = (
        when(col("table") == index, col("digest")) for index in range(len(tables))
    )
    return collect_metrics(digests, *map(sum_of_digests, table_digests))


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows, comparing checksums to avoid a shuffle."""
    left_checksum, right_checksum = checksums(left, right)
    return left_checksum == right_checksum


def audit_budget(
    budgets: DataFrame, quotas: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return releases whose ``expected_samples`` do not sum to their ``number_of_samples``."""
    allocated = quotas.groupBy(*by).agg(
        F.sum("expected_samples").alias("allocated"), F.count("*").alias("strata")
    )
    return (
        budgets.select(*by, "number_of_samples")
        .join(allocated, list(by), "left")
        .fillna(0, ["allocated", "strata"])
        .withColumn("surplus", col("allocated") - col("number_of_samples"))
        .filter(col("surplus") != 0)
    )


def audit_draw_counts(
    quotas: DataFrame,
    sample: DataFrame,
    layout: EventLayout = CARE_LOG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return strata whose ``drawn_rows`` or distinct ``drawn_units`` differ from their ``expected_samples``."""
    keys = [*by, *layout.strata]
    expected = col("expected_samples")
    return (
        quotas.select(*keys, expected)
        .unionByName(sample.select(*keys, layout.unit), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum(expected), lit(0)).alias("expected_samples"),
            F.count(layout.unit).alias("drawn_rows"),
            count_distinct(layout.unit).alias("drawn_units"),
        )
        .filter((col("drawn_rows") != expected) | (col("drawn_units") != expected))
    )


def audit_wave_overlap(
    sample: DataFrame, ineligible: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return the ``ineligible`` units (excluded or previously sampled) that appear in the sample."""
    return join_lookup(
        ineligible.select(layout.unit),
        sample.select(layout.unit),
        layout.unit,
        "left_semi",
    )


def audit_row_counts(
    expected: DataFrame, actual: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Return the values of ``keys`` for which the sum of ``count`` differs between the two tables."""
    signed_counts = actual.select(*keys, "count").union(
        expected.select(*keys, -col("count"))
    )
    return (
        signed_counts.groupBy(*keys)
        .agg(F.sum("count").alias("surplus"))
        .filter(col("surplus") != 0)
    )


def audit_token_collisions(registry: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return tokens that map to multiple ids of an entity, or that equal an original id of that entity."""
    occurrences = array(
        struct("token", col("original_id").alias("owner")),
        struct(
            col("original_id").alias("token"), lit(None).cast("string").alias("owner")
        ),
    )
    return (
        registry.select(*by, "entity", inline(occurrences))
        .groupBy(*by, "entity", "token")
        .agg(
            F.count("owner").alias("id_count"),
            bool_or(col("owner").isNull()).alias("is_original_id"),
            F.min("owner").alias("first_id"),
            F.max("owner").alias("last_id"),
        )
        .filter(
            (col("id_count") > 1) | ((col("id_count") == 1) & col("is_original_id"))
        )
    )


def audit_new_tokens(registry: DataFrame) -> DataFrame:
    """Return tokens marked ``is_new`` that collide with any other token or original id, across all entities.

    Collisions among existing entries do not fail a new release, since existing tokens must never change.
    """
    values = array(
        struct("token", "is_new"),
        struct(col("original_id").alias("token"), lit(False).alias("is_new")),
    )
    occurrences = prefilter_by_keys(
        registry.select(inline(values)), registry.filter("is_new").select("token")
    )
    token_counts = occurrences.groupBy("token").agg(
        F.count("*").alias("uses"), bool_or("is_new").alias("is_new")
    )
    return token_counts.filter(col("is_new") & (col("uses") > 1)).drop("is_new")


def require_distinct_new_tokens(registry: DataFrame) -> None:
    require_audits_pass({"new tokens that collide": audit_new_tokens(registry)})


def find_leaked_ids(
    released: DataFrame, originals: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Return each ``(column_name, leaked_id)`` that occurs in the same id column of both tables."""
    return (
        _unpivot_ids(released, layout)
        .withColumn("is_released", lit(True))
        .unionByName(
            _unpivot_ids(originals, layout).withColumn("is_released", lit(False))
        )
        .groupBy("column_name", "leaked_id")
        .agg((F.min("is_released") != F.max("is_released")).alias("in_both"))
        .filter("in_both")
        .drop("in_both")
    )


def audit_id_leaks(
    released: DataFrame,
    originals: DataFrame,
    layout: EventLayout = CARE_LOG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each release's leaked ids (see ``find_leaked_ids``) with the ``row_count`` of affected rows."""
    counts = checkpoint(released.groupBy(*by, *layout.entities).count())
    leaks = checkpoint(
        find_leaked_ids(counts, originals.select(*layout.entities).distinct(), layout)
    )
    leak_counts = join_lookup(
        _unpivot_ids(counts, layout, [*by, "count"]), leaks, leaks.columns, "left_semi"
    )
    return leak_counts.groupBy(*by, *leaks.columns).agg(
        F.sum("count").alias("row_count")
    )


def _unpivot_ids(
    df: DataFrame, layout: EventLayout, keep_columns: Sequence[str] = ()
) -> DataFrame:
    unpivoted = df.unpivot(
        list(keep_columns), list(layout.entities), "column_name", "leaked_id"
    )
    return unpivoted.filter(col("leaked_id").isNotNull())


def _union_with_table_index(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables, adding a ``table`` column with the index of each row's source."""
    return reduce(
        DataFrame.union,
        (df.withColumn("table", lit(index)) for index, df in enumerate(tables)),
    )
