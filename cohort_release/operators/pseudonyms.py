"""Find unmapped ids, generate tokens for them, and replace ids with their tokens."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from cohort_release.functions.hashing import keyed_token, random_token
from cohort_release.functions.words import ascii_lower
from cohort_release.model import CARE_LOG, REGISTRY_COLUMNS, REGISTRY_KEYS, EventLayout
from cohort_release.operators.joins import (
    Lookup,
    LookupChain,
    join_lookup,
    prefilter_by_keys,
)
from cohort_release.operators.selection import select_unit_events, unit_table
from cohort_release.session import checkpoint

# Whitespace to trim from copy-pasted tokens.
_WHITESPACE_CHARS = " \t\r\n"


def entity_tokens(
    registry: DataFrame, entity: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``original_id`` to ``token`` mapping for one entity."""
    return registry.filter(col("entity") == entity).select(*by, "original_id", "token")


def stack_ids(
    rows: DataFrame, layout: EventLayout = CARE_LOG, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the id columns to one row per non-null id, with ``entity``, ``original_id`` and the ``keep`` columns."""
    ids = [
        struct(lit(entity).alias("entity"), col(column).alias("original_id"))
        for column, entity in layout.entities.items()
    ]
    return rows.select(inline(array(*ids)), *keep).filter(
        col("original_id").isNotNull()
    )


def distinct_ids(events: DataFrame, layout: EventLayout = CARE_LOG) -> DataFrame:
    """Return the distinct ``(entity, original_id)`` pairs in the events, deduplicating before the unpivot."""
    return stack_ids(events.select(*layout.entities).distinct(), layout).distinct()


def unmapped_ids(
    events: DataFrame,
    roster: DataFrame,
    registry: DataFrame,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Return the ids that need a token before the roster's events can be released, with their ``event_count``.

    A unit on the roster needs a token even if it has no events.
    """
    event_ids = stack_ids(
        select_unit_events(events, roster, layout), layout
    ).withColumn("rows", lit(1))
    roster_ids = unit_table(events.sparkSession, roster, layout).select(
        lit(layout.unit_entity).alias("entity"),
        col(layout.unit).alias("original_id"),
        lit(0).alias("rows"),
    )
    required_ids = (
        event_ids.unionByName(roster_ids)
        .groupBy(*REGISTRY_KEYS)
        .agg(F.sum("rows").alias("event_count"))
    )
    return required_ids.join(registry, list(REGISTRY_KEYS), "left_anti")


def generate_pseudonyms(ids: DataFrame) -> DataFrame:
    """Generate a random ``token`` for each of the distinct ids. Materialize the result before using it."""
    return ids.select(*REGISTRY_KEYS, random_token().alias("token"))


def generate_keyed_pseudonyms(ids: DataFrame, secret: str) -> DataFrame:
    """Generate a deterministic ``token`` for each id, reproducible by anyone with the secret."""
    return ids.select(
        *REGISTRY_KEYS,
        keyed_token(secret, col("entity"), col("original_id")).alias("token"),
    )


def create_missing_entries(
    registry: DataFrame, ids: DataFrame, secret: str | None = None
) -> DataFrame:
    """Create entries for the ids missing from the registry. Tokens are random unless a secret is given.

    ``ids`` must be distinct and is read several times. If it is small, the registry is scanned but not shuffled.
    """
    existing = prefilter_by_keys(registry, ids.select(*REGISTRY_KEYS))
    missing = ids.join(existing, list(REGISTRY_KEYS), "left_anti")
    return (
        generate_pseudonyms(missing)
        if secret is None
        else generate_keyed_pseudonyms(missing, secret)
    )


def extend_registry(registry: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Union all existing entries, used or not, with the output of ``create_missing_entries``, flagged ``is_new``."""
    existing = registry.select(*REGISTRY_COLUMNS, lit(False).alias("is_new"))
    return existing.unionByName(
        new_entries.select(*REGISTRY_COLUMNS, lit(True).alias("is_new"))
    )


class PseudonymizedEvents:
    """Events joined to the tokens for their ids in a stored registry.

    Each id is replaced once, even if its token equals another original id. Null ids, all other columns and
    duplicate rows are preserved. With ``registered_only``, only rows of registered units are kept.
    ``counts`` holds optional precomputed event counts, grouped by the id columns or at a finer grain. ``by`` lists
    columns in both tables, such as a run or a study, that scope the registry: each value has its own mapping.
    ``all_counts`` is like ``counts`` but also covers the filtered-out events; see ``LookupChain``.
    """

    def __init__(
        self,
        events: DataFrame,
        registry: DataFrame,
        layout: EventLayout = CARE_LOG,
        registered_only: bool = False,
        counts: DataFrame | None = None,
        by: Sequence[str] = (),
        all_counts: DataFrame | None = None,
    ):
        self._token_columns = {
            column: f"_token_{position}"
            for position, column in enumerate(layout.entities)
        }
        lookups = {}
        # Join on the unit column first, since that join may filter rows.
        for column in dict.fromkeys([layout.unit, *layout.entities]):
            tokens = entity_tokens(registry, layout.entities[column], by).toDF(
                *by, column, self._token_columns[column]
            )
            lookups[Lookup(tokens, [*by, column])] = (
                "inner" if registered_only and column == layout.unit else "left"
            )
        self._chain = LookupChain(events, lookups, counts, all_counts)

    def releasable(self) -> DataFrame:
        """Pseudonymize and return the rows whose non-null ids all have tokens."""
        return self._under_tokens(self._chain.rows(~self._lacks_any_token()))

    def held_back(self) -> DataFrame:
        """Return the rows that ``releasable`` excludes, with their original ids."""
        return self._chain.rows(self._lacks_any_token()).drop(
            *self._token_columns.values()
        )

    def strictly(self) -> DataFrame:
        """Pseudonymize all rows. Evaluating an unmapped id raises an error that does not expose the id."""
        tokens = {}
        for column, token in self._token_columns.items():
            missing_token_error = raise_error(f"an id in {column} has no token")
            tokens[column] = when(
                self._lacks_token(column), missing_token_error
            ).otherwise(col(token))
        return (
            self._chain.rows().withColumns(tokens).drop(*self._token_columns.values())
        )

    def token_counts(self) -> DataFrame:
        """Return token combinations with a ``count`` that sums to the number of rows for each combination."""
        return self._under_tokens(self._chain.counts())

    def _under_tokens(self, rows: DataFrame) -> DataFrame:
        tokens = {column: col(token) for column, token in self._token_columns.items()}
        return rows.withColumns(tokens).drop(*self._token_columns.values())

    def _lacks_token(self, column: str) -> Column:
        return col(column).isNotNull() & col(self._token_columns[column]).isNull()

    def _lacks_any_token(self) -> Column:
        return reduce(operator.or_, map(self._lacks_token, self._token_columns))


def pseudonymize_events(
    events: DataFrame, registry: DataFrame, layout: EventLayout = CARE_LOG
) -> DataFrame:
    """Replace all ids with their tokens. An unmapped id fails the job that reads it."""
    return PseudonymizedEvents(events, registry, layout).strictly()


def trace_tokens(
    requests: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    layout: EventLayout = CARE_LOG,
) -> DataFrame:
    """Normalize each requested ``token`` and look up its owner and the owner's logged activity.

    ``status`` is ``found``, ``ambiguous`` if several entries share the token, or ``unknown``. Owner
    details are returned only for ``found`` tokens.
    """
    normalized = requests.select(
        "request_id", ascii_lower(btrim("token", lit(_WHITESPACE_CHARS))).alias("token")
    )
    event_stats = events.groupBy(*layout.entities).agg(
        count("*").alias("rows"), F.max(layout.time).alias("last_ts")
    )
    activity = (
        stack_ids(event_stats, layout, keep=["rows", "last_ts"])
        .groupBy(*REGISTRY_KEYS)
        .agg(F.sum("rows").alias("event_count"), F.max("last_ts").alias("last_ts"))
    )
    owner = struct(
        *REGISTRY_KEYS, coalesce("event_count", lit(0)).alias("event_count"), "last_ts"
    )
    token_owners = checkpoint(
        registry.withColumn("token", ascii_lower(col("token")))
        .join(normalized.select("token").distinct(), "token", "left_semi")
        .join(activity, list(REGISTRY_KEYS), "left")
        .groupBy("token")
        .agg(
            count("*").alias("owners"),
            when(count("*") == 1, first(owner)).alias("owner"),
        )
    )
    status = (
        when(col("owners") == 1, "found")
        .when(col("owners") > 1, "ambiguous")
        .otherwise("unknown")
    )
    return join_lookup(normalized, token_owners, "token", "left").select(
        "request_id", status.alias("status"), "owner.*"
    )
