"""Global running totals, computed without moving the table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id

from cohort_release.session import checkpoint


def running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each expression in ``totals``, including the current row.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition is summed
    independently and offset by the total of the preceding partitions. Summing 1 gives row numbers.
    """
    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitioning.
    partitioned = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_cols = {name: f"_start_{name}" for name in totals}

    # One row per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(totals[name]).alias(col) for name, col in offset_cols.items())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.withColumns(
        {
            col: coalesce(F.sum(col).over(preceding_window), lit(0))
            for col in offset_cols.values()
        }
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.col(col) + F.sum(totals[name]).over(window)
                for name, col in offset_cols.items()
            }
        )
        .drop("_range", *offset_cols.values())
    )
