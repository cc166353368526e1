"""A wave that samples from generalized strata and releases only their labels, so small groups are not identifiable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from cohort_release.model import HISTORY_KEYS, STRATUM_KEYS, EventLayout, WaveSettings
from cohort_release.operators.exposure import SUPPRESSED_VALUE, generalize_strata
from cohort_release.operators.histories import all_not_null, history_length
from cohort_release.operators.joins import join_lookup
from cohort_release.operators.pseudonyms import PseudonymizedEvents
from cohort_release.plans.wave import Wave
from cohort_release.session import checkpoint


class GeneralizedWave(Wave):
    """A ``Wave`` over the care log with each stratum replaced by its labels from ``generalize_strata``.

    Rows with a null history key are excluded, as are strata that remain too small at the coarsest level. Retained
    organizations are pseudonymized as usual; suppressed ones get no token and are released as ``*``.
    """

    def __init__(
        self,
        events: DataFrame,
        settings: WaveSettings,
        folder: str,
        safe_size: int = 5,
        **options
    ):
        self._logged_histories = checkpoint(history_length(events))
        safe_strata = generalize_strata(self._logged_histories, safe_size).filter(
            "hidden"
        )
        labels = checkpoint(
            safe_strata.select(*STRATUM_KEYS, "organization_label", "cohort_label")
        )
        label_cols = {
            "organization_id": nullif(col("organization_label"), lit(SUPPRESSED_VALUE)),
            "professional_cohort": col("cohort_label"),
        }
        labelled = join_lookup(
            events.filter(all_not_null(HISTORY_KEYS)), labels, STRATUM_KEYS
        ).withColumns(label_cols)
        layout = EventLayout(strata=("organization_label", "professional_cohort"))
        super().__init__(
            labelled.drop("cohort_label"), settings, folder, layout=layout, **options
        )

    def _input_histories(self) -> DataFrame:
        return self._logged_histories

    def _as_shared(self, released: PseudonymizedEvents) -> DataFrame:
        return (
            released.strictly()
            .drop("organization_label")
            .fillna({"organization_id": SUPPRESSED_VALUE})
        )

    def _as_audited(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "organization_id", nullif(col("organization_id"), lit(SUPPRESSED_VALUE))
        )
