"""Audit past runs in bulk and publish those that pass::

private/verdicts/     the audit results for every run; written first
private/rosters/      the rosters of the published runs
private/arguments/    their arguments, one JSON object per line
shared/datasets/      their datasets; fetch one with ``fetch_keyed``
shared/manifest.json  committed together with the datasets; marks the publication as complete
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, count, lit, size

from cohort_release.errors import ArgumentsChangedError
from cohort_release.operators.audits import (
    audit_budget,
    audit_draw_counts,
    audit_id_leaks,
    have_same_rows,
)
from cohort_release.operators.joins import Lookup
from cohort_release.operators.runs import find_ineligible_draws
from cohort_release.sources.files import Location, write_table
from cohort_release.sources.keyed import BLOCK_COLUMN, write_keyed


@dataclass(frozen=True)
class PastRuns:
    """The tables recorded by previous extractions. Every table has a ``run_id`` column."""

    runs: DataFrame
    quotas: DataFrame
    rosters: DataFrame
    deliveries: DataFrame


def audit_runs(
    past_runs: PastRuns, exclusions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per run with a pass flag for each of the four audits; ``published`` is true if all pass."""
    draw_counts = audit_draw_counts(past_runs.quotas, past_runs.rosters, by=["run_id"])
    violations_by_check = {
        "budget_ok": audit_budget(past_runs.runs, past_runs.quotas),
        "draw_ok": draw_counts.filter(col("drawn_rows") != col("expected_samples")),
        "overlap_ok": find_ineligible_draws(
            past_runs.runs, past_runs.rosters, exclusions
        ),
        "leak_ok": audit_id_leaks(past_runs.deliveries, events, by=["run_id"]),
    }
    audit_flags = past_runs.runs.select("run_id", lit("run").alias("mark"))
    for check, violations in violations_by_check.items():
        audit_flags = audit_flags.union(violations.select("run_id", lit(check)))
    return (
        audit_flags.groupBy("run_id")
        .agg(collect_set("mark").alias("marks"))
        .filter(array_contains("marks", "run"))
        .select(
            "run_id",
            *(
                (~array_contains("marks", check)).alias(check)
                for check in violations_by_check
            ),
            (size("marks") == 1).alias("published"),
        )
    )


def publish_valid_runs(
    past_runs: PastRuns, exclusions: DataFrame, events: DataFrame, folder: str
) -> DataFrame:
    """Publish the runs that pass all audits; return the audit results and written row counts for each run.

    A folder holds a single publication, which is resumed if it was interrupted. Raises ``ArgumentsChangedError``
    if it was started or completed with different runs, audit results, rosters or datasets.
    """
    spark = events.sparkSession
    private = Location(spark, f"{folder}/private")
    shared = Location(spark, f"{folder}/shared")
    if (private / "verdicts").exists():
        audit_results = spark.read.parquet(f"{private.path}/verdicts")
        if not have_same_rows(audit_results, audit_runs(past_runs, exclusions, events)):
            raise ArgumentsChangedError(
                f"the publication in {folder} began with other runs or verdicts"
            )
    else:
        audit_results = write_table(
            audit_runs(past_runs, exclusions, events), f"{private.path}/verdicts"
        )
    valid_runs = Lookup(audit_results.filter("published").select("run_id"), "run_id")
    for target, df in (
        (private / "rosters", past_runs.rosters),
        (shared / "datasets", past_runs.deliveries),
    ):
        if target.exists() and not have_same_rows(
            spark.read.parquet(target.path).drop(BLOCK_COLUMN), valid_runs.join(df)
        ):
            raise ArgumentsChangedError(f"{target.path} was published from other rows")

    if not (private / "rosters").exists():
        write_keyed(
            valid_runs.join(past_runs.rosters), f"{private.path}/rosters", "run_id"
        )
    if not (private / "arguments").exists():
        with (private / "arguments").staged() as staging:
            valid_runs.join(past_runs.runs).write.json(
                staging.path, dateFormat="yyyy-MM-dd"
            )
    if not shared.exists():
        with shared.staged(drafts=private) as staging:
            write_keyed(
                valid_runs.join(past_runs.deliveries),
                f"{staging.path}/datasets",
                "run_id",
            )
            (staging / "manifest.json").write_json(
                {"published_runs": audit_results.filter("published").count()}
            )

    report = audit_results
    for name, path in {
        "dataset_rows": f"{shared.path}/datasets",
        "roster_rows": f"{private.path}/rosters",
    }.items():
        row_counts = (
            spark.read.parquet(path).groupBy("run_id").agg(count("*").alias(name))
        )
        report = report.join(row_counts, "run_id", "left").fillna(0, [name])
    return report
