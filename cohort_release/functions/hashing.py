"""Expressions for sampling keys, checksums and pseudonymization tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    lit,
    reflect,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_FRACTION_DIGITS = 12


def draw_key(seed: Column, columns: Sequence[str]) -> Column:
    """Return a row's deterministic sampling key: the hex SHA-256 of ``draw|seed|value|value|...``.

    Unlike ``rand``, it depends only on the seed and the row's values, so partitioning and task retries
    cannot change the sample, and an auditor can recompute it on any system.
    """
    values = [F.col(column).cast("string") for column in columns]
    return sha2(concat_ws("|", lit("draw"), seed.cast("string"), *values), 256)


def key_to_fraction(key: Column) -> Column:
    """Map a draw key to a uniform value in [0, 1). The mapping is monotonically non-decreasing."""
    return (
        conv(substring(key, 1, _FRACTION_DIGITS), 16, 10).cast("double")
        / 16**_FRACTION_DIGITS
    )


def fast_hash_fraction(seed: int, column: str) -> Column:
    """Map a seed and column value to a uniform value in [0, 1), using a hash cheap enough to run per event."""
    return shiftrightunsigned(xxhash64(lit(str(seed)), column), 11) / 2**53


def row_digest(df: DataFrame) -> Column:
    """Hash all columns of each row."""
    columns = [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
    hashable = [
        col.cast("string") if "map<" in dtype else col
        for col, (_, dtype) in zip(columns, df.dtypes)
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*hashable, *(col.isNull() for col in columns))


def sum_of_digests(digest: Column, repeats: Column | None = None) -> Column:
    """Sum the digests, optionally weighted by ``repeats`` so pre-aggregated rows give the same sum as raw rows."""
    term = digest.cast("decimal(28, 0)")
    return coalesce(F.sum(term if repeats is None else term * repeats), lit(0)).cast(
        "string"
    )


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return sum_of_digests(row_digest(df))


def keyed_token(secret: str, entity: Column, original_id: Column) -> Column:
    """Return the SHA-256 of ``token|secret|entity|id``, formatted as a version-4 UUID.

    Anyone with the secret can test guessed ids, and Spark exposes literals in query plans and event logs.
    """
    if not secret:
        raise ValueError("keyed tokens need a secret")
    digest = sha2(concat_ws("|", lit("token"), lit(secret), entity, original_id), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-4$3-8$4-$5"
    )


def random_token() -> Column:
    """Generate a version-4 UUID with the JVM's secure RNG; Spark's built-in ``uuid`` is seeded and predictable.

    The value changes on every evaluation, so write it to storage and use only the values read back.
    """
    return reflect(lit("java.util.UUID"), lit("randomUUID"))
