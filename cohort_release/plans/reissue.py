"""Reissue the datasets of past runs without resampling. Rebuilds and token rotations both write to a new folder::

private/held_back/   the rows that cannot be released, with their ids unchanged
private/...          other outputs restricted to the data owner
shared/datasets/     the new datasets, written last; fetch one with ``fetch_keyed``
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from cohort_release.functions.hashing import random_token
from cohort_release.model import CARE_LOG, REGISTRY_KEYS
from cohort_release.operators.audits import (
    audit_new_tokens,
    audit_row_counts,
    audit_token_collisions,
    require_audits_pass,
)
from cohort_release.operators.deliveries import select_run_events
from cohort_release.operators.joins import Lookup, join_lookup
from cohort_release.operators.pseudonyms import (
    PseudonymizedEvents,
    extend_registry,
    stack_ids,
)
from cohort_release.operators.registry_files import (
    parse_registry_files,
    explode_registry_entries,
    registry_file_report,
)
from cohort_release.operators.runs import run_members
from cohort_release.operators.selection import exclude_units
from cohort_release.session import checkpoint, checkpoint_all
from cohort_release.sources.files import Location, repartition_for_write, write_table
from cohort_release.sources.keyed import write_keyed


def rebuild_releases(
    events: DataFrame,
    runs: DataFrame,
    rosters: DataFrame,
    registry_files: DataFrame,
    exclusions: DataFrame,
    folder: str,
) -> DataFrame:
    """Rebuild each run's dataset from the event log and the run's registry file; return the saved datasets.

    Current exclusions are applied. A run whose file is missing or unreadable, or has ``colliding_tokens``,
    is skipped and listed with that ``reason`` in ``private/not_rebuilt``.
    """
    parsed = parse_registry_files(registry_files)
    entries = explode_registry_entries(parsed)
    colliding = audit_token_collisions(entries, ["run_id"]).select(
        "run_id", lit("colliding_tokens").alias("reason")
    )
    unreadable = (
        registry_file_report(runs, parsed)
        .filter(col("status") != "ok")
        .select("run_id", "status")
    )
    skipped_runs = (
        colliding.distinct().join(runs, "run_id", "left_semi").union(unreadable)
    )
    valid_runs = runs.join(
        write_table(skipped_runs, f"{folder}/private/not_rebuilt"),
        "run_id",
        "left_anti",
    )

    members = exclude_units(checkpoint(run_members(runs, rosters)), exclusions)
    run_events = checkpoint(
        select_run_events(events, checkpoint(valid_runs), members).drop("loaded_on")
    )
    rebuilt = PseudonymizedEvents(run_events, entries, by=["run_id"])
    write_table(
        repartition_for_write(rebuilt.held_back()), f"{folder}/private/held_back"
    )
    return write_keyed(rebuilt.releasable(), f"{folder}/shared/datasets", "run_id")


def rotate_tokens(
    deliveries: DataFrame, runs: DataFrame, registry: DataFrame, folder: str
) -> DataFrame:
    """Rewrite the deliveries with new random tokens per study, and save the tokens to ``private/registries``.

    Rows with an unknown run, or a token that does not map to exactly one id, are held back. Returns the
    ``original_id``, ``new_token``, and written ``row_count`` and ``runs`` per study, entity and ``old_token``.
    """
    spark = deliveries.sparkSession
    study_keys = ["study_id"]
    studies = Lookup(runs.select("run_id", *study_keys), "run_id")
    owners = registry.groupBy("entity", "token").agg(
        count("*").alias("owners"), F.min("original_id").alias("owner")
    )
    # From here on, the old token is treated as the original id.
    owners, counts = checkpoint_all(
        owners.filter("owners = 1").select(
            "entity", col("token").alias("original_id"), "token", "owner"
        ),
        studies.join(deliveries.groupBy("run_id", *CARE_LOG.entities).count()),
    )
    old_usage = checkpoint(
        _summarize_token_usage(PseudonymizedEvents(counts, owners).releasable())
    )
    to_rotate = join_lookup(old_usage, owners.drop("token"), REGISTRY_KEYS).select(
        *study_keys,
        "entity",
        col("original_id").alias("old_token"),
        col("owner").alias("original_id"),
    )

    def audit_tokens(entries: DataFrame) -> None:
        require_audits_pass(
            {
                "new tokens that collide": audit_new_tokens(
                    extend_registry(registry, entries)
                )
            }
        )

    new_entries = write_table(
        to_rotate.withColumn("token", random_token()),
        f"{folder}/private/registries",
        audit_tokens,
    )
    token_mapping = new_entries.select(
        *study_keys, "entity", col("old_token").alias("original_id"), "token"
    )
    reissued = PseudonymizedEvents(
        studies.join(deliveries), token_mapping, by=study_keys
    )
    held_back = (
        reissued.held_back()
        .drop(*study_keys)
        .unionByName(studies.join(deliveries, "left_anti"))
    )
    write_table(repartition_for_write(held_back), f"{folder}/private/held_back")

    with Location(spark, f"{folder}/shared").staged(
        drafts=Location(spark, f"{folder}/private")
    ) as staging:
        datasets = write_keyed(
            reissued.releasable().drop(*study_keys),
            f"{staging.path}/datasets",
            "run_id",
        )
        new_usage = _summarize_token_usage(
            studies.join(datasets.groupBy("run_id", *CARE_LOG.entities).count())
        )
        new_usage, keys = checkpoint(
            new_usage.withColumnRenamed("original_id", "token")
        ), [*study_keys, "entity", "token"]
        # New tokens differ from all old tokens and ids, so any unreplaced value would show up as excess rows.
        expected = old_usage.join(token_mapping, [*study_keys, *REGISTRY_KEYS])
        require_audits_pass(
            {
                "values that are no new token, or have rows lost": audit_row_counts(
                    expected, new_usage, keys
                )
            }
        )
    report = new_entries.join(new_usage, keys).withColumnsRenamed(
        {"token": "new_token", "count": "row_count"}
    )
    return report.select(
        *study_keys,
        "entity",
        "old_token",
        "original_id",
        "new_token",
        "row_count",
        "runs",
    )


def _summarize_token_usage(counts: DataFrame) -> DataFrame:
    """Aggregate row counts by study, run and id columns into row and run counts per study, entity and id."""
    grouped = stack_ids(counts, keep=["study_id", "run_id", "count"]).groupBy(
        "study_id", *REGISTRY_KEYS
    )
    return grouped.agg(
        F.sum("count").alias("count"), count_distinct("run_id").alias("runs")
    )
