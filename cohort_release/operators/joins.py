"""Lookup joins that handle lookup tables of any size and skewed join keys.

One account or organization can make up a third of the log, while registries, rosters and exclusion lists
grow with it, so neither an unconditional broadcast nor a plain shuffle join is safe. A lookup table is
broadcast only after a size check. Larger tables use a shuffle join with salted hot keys.

Supports inner, left, semi and anti joins. The left side's columns come first and keep their order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cohort_release.session import checkpoint

# Maximum size of a broadcast table.
BROADCAST_BYTES = 64 * 1024**2
# Inputs up to this size on disk are not worth prefiltering or checking for hot keys.
ONE_TASK_BYTES = 8 * 1024**2
# Row count above which a key is hot. Also the target number of rows per salt.
HOT_KEY_ROWS = 1_000_000
# Caps the broadcast list of hot keys. Any key past the cap has under 1/100,000 of the rows and stays unsalted.
MAX_HOT_KEYS = 100_000
# A stream cannot be profiled in advance, so every key gets this many salts.
STREAM_SALTS = 16

# Hot key detection samples this many of every ``HOT_KEY_ROWS`` rows. This affects performance, never results.
_PROBES = 200
# Files are compressed, so a table is measured unless its estimated size is below the limit by this factor.
_ESTIMATE_MARGIN = 32
_ROW_BYTES = 32
_FIELD_BYTES = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

Keys = str | Sequence[str]


class Lookup:
    """A lookup table that is size-checked once and can be reused across joins.

    Tiny tables rely on Spark's automatic broadcast. Other tables are measured, which overrides Spark's estimate
    in either direction. Measuring scans the table and hot key detection scans the input rows, so checkpoint
    either side first if it is expensive to compute. With ``null_safe``, null keys match each other.
    """

    def __init__(self, table: DataFrame, on: Keys, null_safe: bool = False):
        self.on = _normalize_join_keys(on)
        self._null_safe = null_safe
        self._table = table
        self.is_small = _is_tiny(table) and _spark_would_broadcast(table)
        if not self.is_small and _measured_bytes(table) <= BROADCAST_BYTES:
            self.is_small = True
            self._table = broadcast(table)

    def join(
        self, rows: DataFrame, how: str = "inner", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. See ``join_salted`` for ``counts``."""
        if self.is_small:
            return _join(rows, self._table, self.on, how, self._null_safe)
        return join_salted(rows, self._table, self.on, how, self._null_safe, counts)


class LookupChain:
    """A sequence of lookup joins, each with its own join type, that shuffles the input rows at most once.

    If any lookup is large, all lookups are joined to the much smaller set of distinct key combinations, and
    the rows are joined to that result. Pass ``counts`` (the join keys and their row ``count``) to skip the
    scan that finds these combinations. It may omit unmatched rows and therefore miss a hot key. Pass
    ``all_counts``, which has the same columns but covers all rows, to skip the scan that detects hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookups: Mapping[Lookup, str],
        counts: DataFrame | None = None,
        all_counts: DataFrame | None = None,
    ):
        self._rows = rows
        self._lookups = lookups
        self._keys = sorted({key for lookup in lookups for key in lookup.on})
        self._counts = (
            rows.withColumn("count", lit(1)) if counts is None else counts
        ).select(*self._keys, "count")
        self._all_counts = all_counts
        self._combinations = None
        if not all(lookup.is_small for lookup in lookups):
            combinations = checkpoint(
                self._counts.groupBy(*self._keys).agg(F.sum("count").alias("count"))
            )
            self._combinations = checkpoint(self._join_in_turn(combinations))
            if counts is None:
                self._all_counts = combinations

    def rows(self, where: Column | None = None) -> DataFrame:
        """Return the joined rows, optionally filtered by a predicate on the join keys and lookup columns."""
        condition = lit(True) if where is None else where
        if self._combinations is None:
            return self._join_in_turn(self._rows).filter(condition)
        combined_lookup = Lookup(
            self._combinations.filter(condition).drop("count"),
            self._keys,
            null_safe=True,
        )
        return combined_lookup.join(self._rows, counts=self._all_counts)

    def counts(self) -> DataFrame:
        """Return only the join keys, lookup columns and row ``count`` of the joined rows."""
        return (
            self._join_in_turn(self._counts)
            if self._combinations is None
            else self._combinations
        )

    def _join_in_turn(self, rows: DataFrame) -> DataFrame:
        for lookup, how in self._lookups.items():
            rows = lookup.join(rows, how)
        return rows


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` using a single-use ``Lookup``."""
    return Lookup(table, on).join(rows, how)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter rows by ``keys``, if those can be broadcast, to reduce a later shuffle. Unmatched rows may remain."""
    if _fits_one_task(rows) or not (lookup := Lookup(keys, keys.columns)).is_small:
        return rows
    return lookup.join(rows, "left_semi")


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    null_safe: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows``, or a plain join if there are none.

    Pass ``counts`` (the join keys and their row ``count``) to skip the scan that detects hot keys.
    """
    keys = _normalize_join_keys(on)
    if how in ("left_semi", "left_anti"):
        table = table.select(*keys).distinct()
    if how == "left_semi":
        # Equivalent on distinct keys, and Spark would push a semi join below filters that are themselves joins.
        how = "inner"
    key_hash = _key_hash(rows, table, keys)
    hot_key, num_salts, salt = (
        _unique_column_name(name, rows, table)
        for name in ("_hot_key", "_salts", "_salt")
    )
    if rows.isStreaming:
        rows, table = (
            side.withColumn(num_salts, lit(STREAM_SALTS)) for side in (rows, table)
        )
    elif (hot_keys := _find_hot_keys(rows, key_hash, counts)) is not None:
        rows, table = (
            _with_salts(side, key_hash, hot_keys.toDF(hot_key, num_salts))
            for side in (rows, table)
        )
    else:
        return _join(rows, _disable_broadcast(table), keys, how, null_safe)
    # Salting by partition id also spreads duplicate rows and, unlike a random salt, is stable across retries.
    salted = rows.withColumn(salt, spark_partition_id() % col(num_salts)).drop(
        num_salts
    )
    replicated = table.withColumn(
        salt, explode(sequence(lit(0), col(num_salts) - 1))
    ).drop(num_salts)
    return _join(
        salted, _disable_broadcast(replicated), [*keys, salt], how, null_safe
    ).drop(salt)


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _normalize_join_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _estimated_bytes(table: DataFrame) -> float:
    """Return the optimizer's size estimate, derived from file sizes without reading any rows."""
    statistics = table._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes()
    except ValueError:
        # Every join multiplies the estimate, so it can exceed Python's digit limit for integer conversion.
        return math.inf


def _is_tiny(table: DataFrame) -> bool:
    return _estimated_bytes(table) * _ESTIMATE_MARGIN <= BROADCAST_BYTES


def _spark_would_broadcast(table: DataFrame) -> bool:
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _disable_broadcast(table: DataFrame) -> DataFrame:
    """Stop Spark from broadcasting a table that may look small only because its files are compressed."""
    return (
        table.hint("merge")
        if _spark_would_broadcast(table) and not _is_tiny(table)
        else table
    )


def _fits_one_task(rows: DataFrame) -> bool:
    return _estimated_bytes(rows) <= ONE_TASK_BYTES


def _measured_bytes(table: DataFrame) -> int:
    """Scan the table's values to approximate its size in bytes as a hash table."""
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {
        key: _unique_column_name(f"_lookup_key_{position}", rows, table)
        for position, key in enumerate(keys)
    }
    key_pairs = [(col(key), col(name)) for key, name in aliases.items()]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _key_hash(rows: DataFrame, table: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys after widening each to a common type, so that both sides hash identically.

    Null keys are hashed too: they match nothing, but can be the main source of skew in a left or anti join.
    """

    def widen_key(key: str) -> Column:
        return coalesce(
            col(key),
            *(lit(None).cast(side.schema[key].dataType) for side in (rows, table)),
        )

    return xxhash64(*map(widen_key, keys))


def _find_hot_keys(
    rows: DataFrame, key_hash: Column, counts: DataFrame | None
) -> DataFrame | None:
    """Return the hash and required number of salts for each hot key, or ``None`` if there are no hot keys."""
    if _fits_one_task(rows):
        return None
    if counts is None:
        fraction = min(_PROBES / HOT_KEY_ROWS, 1.0)
        counts = rows.sample(fraction, seed=0).withColumn("count", lit(1 / fraction))
    num_salts = ceil(F.sum("count") / HOT_KEY_ROWS).cast("int").alias("_salts")
    hot_keys = (
        counts.groupBy(key_hash.alias("_hot_key"))
        .agg(num_salts)
        .filter(col("_salts") > 1)
    )
    top_hot_keys = checkpoint(hot_keys.orderBy(desc("_salts")).limit(MAX_HOT_KEYS))
    return None if top_hot_keys.isEmpty() else top_hot_keys


def _with_salts(rows: DataFrame, key_hash: Column, hot_keys: DataFrame) -> DataFrame:
    hot_key, num_salts = hot_keys.columns
    joined = rows.join(broadcast(hot_keys), key_hash == col(hot_key), "left")
    return joined.withColumn(num_salts, coalesce(num_salts, lit(1))).drop(hot_key)
