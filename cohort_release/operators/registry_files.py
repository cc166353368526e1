"""Parse and audit saved registries, given as a DataFrame with one JSON document per row in ``file_text``."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    min_by,
    udf,
)

from cohort_release.errors import DamagedRegistryError
from cohort_release.model import (
    ORGANIZATION,
    PROFESSIONAL,
    REGISTRY_COLUMNS,
    REGISTRY_KEYS,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.runs import previous_runs
from cohort_release.session import checkpoint

# The top-level JSON key that holds each entity's id-to-token map.
MEMBERS = {ORGANIZATION: "organizations", PROFESSIONAL: "professionals"}


def parse_registry_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``file_text`` into a ``status`` and one map column per entity, and checkpoint the result.

    The status is ``not_json``, ``missing_member``, ``bad_member`` or ``ok``, and the maps are null
    unless it is ``ok``. In strict mode any other status raises ``DamagedRegistryError``.
    """
    id_cols = [column for column in files.columns if column != "file_text"]
    parsed = checkpoint(
        files.withColumn("document", _make_json_decoder()("file_text")).select(
            *id_cols, "document.*"
        )
    )
    if strict and (corrupt_file := unreadable_files(parsed).first()):
        raise DamagedRegistryError(
            f"a registry file is unreadable ({corrupt_file.status})"
        )
    return parsed


def unreadable_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("status") != "ok").drop(*MEMBERS.values())


def explode_registry_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry of each readable file, with the file's identifying columns first."""
    id_cols = [
        column
        for column in parsed.columns
        if column not in ("status", *MEMBERS.values())
    ]
    map_cols = [col(member).alias(entity) for entity, member in MEMBERS.items()]
    by_entity = parsed.unpivot(id_cols, map_cols, "entity", "tokens")
    return by_entity.select(
        *id_cols, "entity", explode("tokens").alias("original_id", "token")
    )


def registry_file_report(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each run's file status (``no_file`` if missing) and its entry count per entity."""
    entry_counts = [
        array_size(map_keys(member)).cast("long").alias(member)
        for member in MEMBERS.values()
    ]
    file_stats = parsed.select("run_id", "status", *entry_counts)
    return (
        runs.select("run_id")
        .join(file_stats, "run_id", "left")
        .fillna({"status": "no_file"})
    )


def unregistered_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ids missing from the registry, each with the token from its lowest run id (``source_run_id``)."""
    first_entries = entries.groupBy(*REGISTRY_KEYS).agg(
        min_by("token", "run_id").alias("token"), F.min("run_id").alias("source_run_id")
    )
    return first_entries.join(registry, list(REGISTRY_KEYS), "left_anti")


def count_conflicting_tokens(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``overruled_tokens``: each id's count of distinct file tokens that conflict with the registry."""
    conflicts = (
        entries.select(*REGISTRY_COLUMNS)
        .distinct()
        .join(registry, list(REGISTRY_COLUMNS), "left_anti")
    )
    counts = conflicts.groupBy(*REGISTRY_KEYS).agg(count("*").alias("overruled_tokens"))
    return registry.join(counts, list(REGISTRY_KEYS), "left").fillna(
        0, ["overruled_tokens"]
    )


def token_stability(runs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Compare each readable file with the study's previous readable one, per entity.

    Counts the ids that were ``kept``, ``changed``, ``dropped`` and ``added``.
    """
    readable_runs = parsed.filter(col("status") == "ok").select("run_id")
    pairs = checkpoint(previous_runs(runs.join(readable_runs, "run_id", "left_semi")))
    entries = explode_registry_entries(parsed)
    previous_entries = join_lookup(
        entries.withColumnsRenamed(
            {"run_id": "previous_run_id", "token": "previous_token"}
        ),
        pairs,
        "previous_run_id",
    )
    old, new = col("previous_token"), col("token")
    change_conditions = {
        "kept": old == new,
        "changed": old != new,
        "dropped": new.isNull(),
        "added": old.isNull(),
    }
    counts = (
        previous_entries.join(entries, ["run_id", *REGISTRY_KEYS], "full")
        .groupBy("run_id", "entity")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    return (
        pairs.withColumn("entity", explode(lit(list(MEMBERS))))
        .join(counts, ["run_id", "entity"], "left")
        .fillna(0, list(change_conditions))
        .withColumn("is_stable", col("changed") + col("dropped") == 0)
    )


def _make_json_decoder() -> Callable[[str], Column]:
    """Build an Arrow-optimized UDF for strict JSON decoding.

    ``from_json`` is too permissive: it coerces numbers to strings, ignores trailing content and
    keeps duplicate keys, so it would accept corrupt registries. The UDF is a closure over plain
    values, so executors need only the standard library to run it.
    """
    members = list(MEMBERS.values())

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode(text: str | None) -> dict:
        try:
            document = json.loads(
                text or "", parse_constant=reject_constant, parse_int=float
            )
        except (ValueError, RecursionError):
            document = None
        if not isinstance(document, dict):
            return {"status": "not_json"}
        if any(member not in document for member in members):
            return {"status": "missing_member"}
        token_maps = {member: document[member] for member in members}
        try:
            # Raises unless both members are objects whose keys and values are all valid Unicode strings.
            for tokens in token_maps.values():
                "".join([*tokens.keys(), *tokens.values()]).encode()
        except (AttributeError, TypeError, UnicodeEncodeError):
            return {"status": "bad_member"}
        return {"status": "ok", **token_maps}

    schema = ", ".join(
        ["status string", *(f"{member} map<string, string>" for member in members)]
    )
    return udf(decode, schema, useArrow=True)
