"""Run one extraction wave: sample a roster, extend the registry, and release the pseudonymized events.

The event log is scanned twice. The first pass counts rows per history, and every step up to the registry
is derived from those counts. The second pass streams the selected rows into the dataset.

Each step persists its output before the next one uses it, and is skipped if that output exists. An interrupted
wave therefore resumes with the same sample and tokens, and rerunning a finished wave changes nothing. Both
fail if the input differs from the original run's: each pass computes a checksum of the data it scans.
If all private outputs already exist, a restart does not need the counts and runs only the second pass.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from cohort_release.errors import ArgumentsChangedError, MissingColumnsError
from cohort_release.functions.hashing import (
    checksum,
    keyed_token,
    row_digest,
    sum_of_digests,
)
from cohort_release.model import (
    CARE_LOG,
    REGISTRY_COLUMNS,
    REGISTRY_KEYS,
    REGISTRY_SCHEMA,
    EventLayout,
    WaveSettings,
)
from cohort_release.operators.allocation import allocate_with_max_sizes
from cohort_release.operators.audits import (
    audit_draw_counts,
    audit_row_counts,
    audit_wave_overlap,
    checksums,
    find_leaked_ids,
    require_audits_pass,
    require_distinct_new_tokens,
)
from cohort_release.operators.compare import comparison_report
from cohort_release.operators.draw import draw_stratified, generate_seed
from cohort_release.operators.histories import (
    histories_from_activity,
    count_activity,
    stratum_stats,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.pseudonyms import (
    PseudonymizedEvents,
    extend_registry,
    create_missing_entries,
    stack_ids,
)
from cohort_release.operators.selection import (
    Units,
    exclude_units,
    filter_period,
    registered_units,
    released_units,
    select_unit_events,
    unit_table,
)
from cohort_release.plans.release import Release, write_released
from cohort_release.session import (
    checkpoint,
    checkpoint_with_metrics,
    empty_table,
    run_concurrently,
)
from cohort_release.sources.csv_files import write_roster
from cohort_release.sources.files import Location, repartition_for_write, write_table
from cohort_release.sources.registry_json import write_id_registry
from cohort_release.sources.settings import serialize_settings

FILE_FORMATS = ("parquet", "csv")
# Datasets up to this row count are repartitioned into a few files. Larger ones keep their input partitioning.
SMALL_DATASET_ROWS = 1_000_000


@dataclass
class Wave:
    """A resumable extraction from ``events`` into ``folder``; see ``Release`` for its outputs.

    input_name:    source of the events. Must be the same on restart.
    exclusions:    units to exclude from both sampling and release.
    registry:      tokens from earlier waves. Its units are not sampled again, and its tokens are preserved.
    registry_name: source of that registry, recorded for lineage.
    cumulative:    also release the registry's units for this wave's period.
    seed:          makes sampling reproducible. If omitted, a new seed is generated and saved.
    secret:        makes the tokens deterministic instead of random. Never persisted.
    file_format:   output format of the dataset. ``csv`` also writes the roster as CSV and the registry as JSON.
    compare:       also write a report comparing history lengths in the full input and the extract.
    activity:      precomputed output of ``count_activity``. If provided, the first pass is skipped.
    also_tally:    extra aggregates for the release's ``tally``, computed while the audit reads the saved dataset.
    """

    events: DataFrame
    settings: WaveSettings
    folder: str
    _: KW_ONLY
    input_name: str | None = None
    exclusions: Units | None = None
    registry: DataFrame | None = None
    registry_name: str | None = None
    cumulative: bool = False
    seed: int | None = None
    secret: str | None = None
    layout: EventLayout = CARE_LOG
    file_format: str = "parquet"
    compare: bool = False
    activity: DataFrame | None = None
    also_tally: Sequence[Column] = ()

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"the file format must be one of {FILE_FORMATS}")
        present = set(self.events.columns)
        required = {*self.layout.activity_keys, self.layout.time}
        if not required <= present:
            raise MissingColumnsError(required - present, present - required)
        self._spark = self.events.sparkSession
        self._events = self.events.withColumns(
            {name: col(name).cast("string") for name in self.layout.entities}
        )
        self._excluded = unit_table(self._spark, self.exclusions, self.layout)
        self._known = (
            empty_table(self._spark, REGISTRY_SCHEMA)
            if self.registry is None
            else self.registry
        )
        self._is_prepared = False
        self._rows_due = None
        self._log_checksum = None
        self.release = Release(self._spark, self.folder, self.layout, self.also_tally)

    def __repr__(self) -> str:
        return f"Wave({self.settings}, {self.folder!r})"

    def prepare(self) -> Release:
        """Write all private outputs, including the extended registry, without publishing anything."""
        self._settle_arguments()
        for pending_steps in self._stages_due():
            run_concurrently(self._spark, pending_steps)
        self._is_prepared = True
        return self.release

    def run(self, shortlist: DataFrame | None = None) -> Release:
        """Run any pending steps, then write the dataset and publish it only after it passes the audits.

        If provided, ``shortlist`` is read instead of the full log. It must contain all events of the released units.
        """
        if shortlist is None and not self._needs_first_pass():
            self._settle_arguments(first_pass=False)
        elif not self._is_prepared:
            self.prepare()
        events = self._events if shortlist is None else shortlist
        if not self.release.is_finished:
            with self.release.shared.staged(
                drafts=self.release.private
            ) as staging_dir, self._same_log(events) as log:
                self._write_shared(log, staging_dir)
            return self.release
        with self._same_log(events) as log:
            if checksums(self._as_shared(self._pseudonymized(log))) != [
                self.release.manifest.get("checksum")
            ]:
                raise ArgumentsChangedError(
                    f"the run in {self.folder} released other rows than this input has"
                )
        return self.release

    def _stages_due(self) -> list[list[Callable[[], None]]]:
        """Return the steps whose private output does not exist yet, grouped by stage."""
        is_csv = self.file_format == "csv"
        # Each step is (output name, writer, enabled). Steps within a stage are independent.
        stages = [
            [
                ("roster", self._save_roster, True),
                ("exclusions", self._save_exclusions, self.exclusions is not None),
            ],
            [
                ("ledger", self._save_ledger, True),
                ("roster_csv", self._save_roster_csv, is_csv),
            ],
            [
                ("registry", self._save_registry, True),
                ("comparison.json", self._save_comparison, self.compare),
            ],
            [("registry_json", self._save_registry_json, is_csv)],
        ]
        folder = self.release.private.path
        existing = self.release.private.names()
        return [
            [
                partial(writer, f"{folder}/{name}")
                for name, writer, enabled in steps
                if enabled and name not in existing
            ]
            for steps in stages
        ]

    def _needs_first_pass(self) -> bool:
        """Return False if no pending step needs the counts and the second pass can verify the log is unchanged."""
        if (
            self.activity is not None
            or any(self._stages_due())
            or "arguments.json" not in self.release.private.names()
        ):
            return True
        # If no units are released, Spark skips the log scan in the second pass.
        self._rows_due = self.release.rows_due()
        return self._rows_due == 0 or self.release.arguments.get("log_checksum") is None

    @contextmanager
    def _same_log(self, events: DataFrame) -> Iterator[DataFrame]:
        """Yield the events for the second pass. If the first was skipped, raise on exit if the log has changed."""
        if self.activity is not None:
            yield events
            return
        period = self.settings.period
        metrics = Observation()
        rows = events if self.compare else filter_period(events, period, self.layout)
        in_period = (
            period.contains(col(self.layout.time)).cast("int") if self.compare else None
        )
        # A failed pass produces no checksum and a stage retry produces a wrong one, so fall back to the row counts.
        try:
            yield rows.observe(
                metrics, self._checksum_of_log(rows, in_period, None).alias("checksum")
            )
        except Exception:
            self._refuse_other_counts()
            raise
        if metrics.get["checksum"] != self.release.arguments["log_checksum"]:
            self._refuse_other_counts()

    def _refuse_other_counts(self) -> None:
        self.release.refuse_other_arguments({"activity_checksum": self._first_pass()})

    def _checksum_of_log(
        self, rows: DataFrame, period_rows: Column | None, all_rows: Column | None
    ) -> Column:
        """Build an aggregate checksum of the log's counts that is identical for pre-aggregated and raw rows."""
        digest = row_digest(rows.select(*self.layout.activity_keys))
        counts = [period_rows, all_rows] if self.compare else [period_rows]
        return concat_ws(" ", *(sum_of_digests(digest, weight) for weight in counts))

    def _settle_arguments(self, first_pass: bool = True) -> None:
        """Save the arguments of a new run, or validate a restart's arguments against the saved ones."""
        arguments = {
            **serialize_settings(self.settings),
            "include_all_in_output": self.cumulative,
            "tokens": "random" if self.secret is None else "keyed",
            "file_format": self.file_format,
            "compare": self.compare,
            "layout": {**asdict(self.layout), "strata": list(self.layout.strata)},
            "input": self.input_name,
            "input_schema": self.events.schema.simpleString(),
            "input_registry": self.registry_name,
            **self._checksums(first_pass),
        }
        if self.seed is not None:
            arguments["seed"] = self.seed
        arguments_file = self.release.private / "arguments.json"
        if not arguments_file.exists():
            arguments_file.write_json(
                {
                    "seed": generate_seed(),
                    **arguments,
                    "log_checksum": self._log_checksum,
                }
            )
            return
        self.release.refuse_other_arguments(arguments)
        if self._has_other_secret():
            raise ArgumentsChangedError(
                f"the run in {self.folder} began with another secret"
            )

    def _checksums(self, first_pass: bool) -> dict[str, str | None]:
        """Return checksums of the exclusions, the input registry and, if ``first_pass`` is set, the log's counts."""
        tables = {
            "exclusions_checksum": None if self.exclusions is None else self._excluded,
            "registry_checksum": (
                None
                if self.registry is None
                else self.registry.select(*REGISTRY_COLUMNS)
            ),
        }
        provided = {name: df for name, df in tables.items() if df is not None}
        if not first_pass:
            return {
                **dict.fromkeys(tables),
                **dict(zip(provided, checksums(*provided.values()))),
            }
        activity, others = run_concurrently(
            self._spark, [self._first_pass, partial(checksums, *provided.values())]
        )
        return {
            "activity_checksum": activity,
            **dict.fromkeys(tables),
            **dict(zip(provided, others)),
        }

    def _has_other_secret(self) -> bool:
        """Detect a changed secret by recomputing the saved tokens, since the secret itself is never persisted."""
        if self.secret is None or not (self.release.private / "registry").exists():
            return False
        expected = keyed_token(self.secret, col("entity"), col("original_id"))
        return not self.release.registry.filter(
            col("is_new") & (col("token") != expected)
        ).isEmpty()

    def _first_pass(self) -> str:
        """Compute the log's row counts if they are not already available, and return their checksum."""
        if self.activity is not None:
            return checksums(self.activity)[0]
        counts = count_activity(
            self._events, self.settings.period, self.layout, whole_log=self.compare
        )
        log_checksum = self._checksum_of_log(
            counts, col("period_rows"), col("all_rows")
        )
        self.activity, metrics = checkpoint_with_metrics(
            counts, checksum=checksum(counts), of_log=log_checksum
        )
        self._log_checksum = metrics["of_log"]
        return metrics["checksum"]

    def _save_exclusions(self, path: str) -> None:
        write_table(self._excluded, path)

    def _save_roster(self, path: str) -> None:
        layout = self.layout
        ineligible = self._excluded.unionByName(registered_units(self._known, layout))
        histories = histories_from_activity(self.activity, "period_rows", layout)
        if self.exclusions is not None or self.registry is not None:
            histories = checkpoint(exclude_units(histories, ineligible, layout))
        strata = stratum_stats(histories, layout)
        allocation, max_sizes = allocate_with_max_sizes(
            strata, self.settings.number_of_samples, layout
        )

        def audit_roster(roster: DataFrame) -> None:
            require_audits_pass(
                {
                    "strata that miss their grant": audit_draw_counts(
                        allocation, roster, layout
                    ),
                    "draws of ineligible units": audit_wave_overlap(
                        roster, ineligible, layout
                    ),
                }
            )

        sample = draw_stratified(
            histories, allocation, self.release.arguments["seed"], layout, max_sizes
        )
        self.release.roster = write_table(sample, path, audit_roster)

    def _save_roster_csv(self, path: str) -> None:
        write_roster(self.release.roster, path, self.layout)

    def _save_ledger(self, path: str) -> None:
        units = released_units(
            self.release.roster,
            self._known,
            self._excluded,
            self.cumulative,
            self.layout,
        )
        active = self.activity.filter(col("period_rows") > 0).drop("all_rows")
        ledger = select_unit_events(active, units, self.layout)
        metrics = Observation()
        self.release.ledger = write_table(
            ledger.observe(metrics, F.sum("period_rows").alias("rows")), path
        )
        self._rows_due = metrics.get["rows"] or 0

    def _save_registry(self, path: str) -> None:
        released_ids = stack_ids(self.release.ledger, self.layout).distinct()
        new_entries = create_missing_entries(self._known, released_ids, self.secret)
        write_table(
            extend_registry(self._known, new_entries), path, require_distinct_new_tokens
        )

    def _save_registry_json(self, path: str) -> None:
        write_id_registry(self.release.registry, path)

    def _input_histories(self) -> DataFrame:
        return histories_from_activity(self.activity, "all_rows", self.layout)

    def _save_comparison(self, path: str) -> None:
        extract_histories = histories_from_activity(
            self.release.ledger, "period_rows", self.layout
        )
        Location(self._spark, path).write_json(
            comparison_report(self._input_histories(), extract_histories)
        )

    def _due(self) -> DataFrame:
        return self.release.ledger.withColumnRenamed("period_rows", "count")

    def _pseudonymized(self, events: DataFrame) -> PseudonymizedEvents:
        # Restrict the registry to released ids so a single join both filters the rows and maps ids to tokens.
        tokens = self.release.registry
        if self.registry is not None:
            tokens = checkpoint(
                join_lookup(
                    tokens,
                    stack_ids(self._due(), self.layout),
                    REGISTRY_KEYS,
                    "left_semi",
                )
            )
        period_events = filter_period(events, self.settings.period, self.layout)
        all_counts = (
            None
            if self.activity is None
            else self.activity.withColumnRenamed("period_rows", "count")
        )
        return PseudonymizedEvents(
            period_events,
            tokens,
            self.layout,
            registered_only=True,
            counts=self._due(),
            all_counts=all_counts,
        )

    def _as_shared(self, released: PseudonymizedEvents) -> DataFrame:
        return released.strictly()

    def _as_audited(self, saved: DataFrame) -> DataFrame:
        return saved

    def _write_shared(self, events: DataFrame, staging_dir: Location) -> None:
        """Run the second pass: write the dataset and reconcile its per-token row counts with the ledger."""
        layout = self.layout
        period = self.settings.period
        released = self._pseudonymized(events)
        dataset = self._as_shared(released)
        metrics = Observation()
        if (
            self.release.rows_due() if self._rows_due is None else self._rows_due
        ) <= SMALL_DATASET_ROWS:
            dataset = repartition_for_write(dataset)
        dataset = dataset.observe(metrics, checksum(dataset).alias("checksum"))
        saved = write_released(dataset, f"{staging_dir.path}/dataset", self.file_format)

        # Read the dataset back only once. Both audits and any release reports reuse the aggregated counts.
        saved_counts = checkpoint(self.release.tally_of(saved))
        actual = self._as_audited(saved_counts)
        require_audits_pass(
            {
                "original ids left in the dataset": find_leaked_ids(
                    actual, self._due(), layout
                ),
                "tokens with rows lost or doubled": audit_row_counts(
                    released.token_counts(), actual, layout.entities
                ),
            }
        )
        bounds = {
            "start_period": period.start.isoformat(),
            "end_period": period.end.isoformat(),
        }
        manifest = {
            "format": self.file_format,
            "columns": dataset.columns,
            **bounds,
            **metrics.get,
        }
        (staging_dir / "manifest.json").write_json(manifest)
        self.release.tally = saved_counts


def extract_wave(
    events: DataFrame, settings: WaveSettings, folder: str, **options
) -> Release:
    """Run a study's first wave. See ``Wave`` for the supported options."""
    return Wave(events, settings, folder, **options).run()


def extract_next_wave(
    events: DataFrame,
    settings: WaveSettings,
    folder: str,
    registry: DataFrame,
    **options,
) -> Release:
    """Run a subsequent wave that samples and releases only units not already in the registry."""
    return Wave(events, settings, folder, registry=registry, **options).run()


def extract_cumulative(
    events: DataFrame,
    settings: WaveSettings,
    folder: str,
    registry: DataFrame,
    **options,
) -> Release:
    """Run a subsequent wave that releases its new units along with those from all earlier waves."""
    return Wave(
        events, settings, folder, registry=registry, cumulative=True, **options
    ).run()
