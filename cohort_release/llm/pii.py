"""PII detection: generate candidate spans, score them with boosted trees, and apply calibrated thresholds.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are *base* spans and
are always reported. The model adds PII that patterns alone cannot distinguish from non-PII: national phone numbers,
mistyped cards, social security and account numbers, birth dates, street addresses, IPv6 addresses and obfuscated
e-mail addresses. Detection is one column expression, so it needs no shuffle and no Python on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    lit,
    pmod,
    transform,
    xxhash64,
)

from cohort_release.llm.boosting import BoostedTrees, fit_sigmoid, sigmoid
from cohort_release.llm.pii_candidates import (
    PII_KINDS,
    extract_features,
    generate_candidates,
)
from cohort_release.llm.spans import as_text, redact, resolve_nested_spans
from cohort_release.session import checkpoint


@dataclass(frozen=True)
class PiiDetector:
    """Accepts a candidate if ``sigmoid(slope * margin + intercept)`` is at least the threshold for its kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def spans(self, text: Column) -> Column:
        """Return all base spans plus accepted candidates not nested in another span, sorted by start, then kind."""
        thresholds = lit([self.thresholds[kind] for kind in PII_KINDS])

        def is_accepted(candidate: Column) -> Column:
            probability = 1 / (
                1
                + exp(
                    -self.slope * self.trees.margin(extract_features(candidate))
                    - self.intercept
                )
            )
            return candidate["base"] | (probability >= thresholds[candidate["rank"]])

        return resolve_nested_spans(F.filter(generate_candidates(text), is_accepted))


def fit_detector(
    annotated: DataFrame, precision: float = 0.95, sample_rows: int = 20_000
) -> PiiDetector:
    """Fit a detector on a sample of at most ``sample_rows`` rows of ``text`` and ground-truth ``spans``.

    A candidate is positive if its kind, start and end match a ground-truth span. Two thirds of the texts train the
    trees. The rest are held out to calibrate probabilities and select, per kind, the lowest threshold of at least
    0.5 that meets the target ``precision``. A kind that never meets it, or has no examples, adds no spans.
    """
    candidate = col("candidate")
    sample = (
        annotated.select("text", "spans", xxhash64("text").alias("draw"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    candidates = checkpoint(sample).withColumn(
        "candidate", explode_outer(generate_candidates(col("text")))
    )
    is_positive = array_contains(transform("spans", as_text), as_text(candidate))
    non_base = candidates.filter(~candidate["base"])
    groups = non_base.groupBy(
        pmod("draw", lit(3)) == 0, candidate["rank"], extract_features(candidate)
    )
    group_counts = sorted(groups.agg(count_if(is_positive), count("*")).collect())
    if not group_counts:
        return PiiDetector(
            BoostedTrees((0.0,)), 1.0, 0.0, dict.fromkeys(PII_KINDS, math.inf)
        )
    held_out, kind_indices, features, positives, totals = map(
        np.array, zip(*group_counts)
    )

    trees = BoostedTrees.fit(
        features[~held_out], positives[~held_out], totals[~held_out]
    )
    margins = trees.margins(features)
    slope, intercept = fit_sigmoid(
        margins[held_out], positives[held_out], totals[held_out]
    )
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for index, kind in enumerate(PII_KINDS):
        mask = held_out & (kind_indices == index)
        thresholds[kind] = _select_threshold(
            probabilities[mask], positives[mask], totals[mask], precision
        )
    return PiiDetector(trees, slope, intercept, thresholds)


def find_pii(
    documents: DataFrame,
    detector: PiiDetector,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and the ``spans`` (``kind``, ``start``, ``end``, ``base``) in each row's full text.

    Null or empty text has no spans. Duplicate rows are preserved, and other columns are ignored.
    """
    return documents.select(*keep, detector.spans(col(text_col)).alias("spans"))


def redact_pii(
    documents: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``, keeping all rows and columns. Null text stays null."""
    return documents.withColumn(
        text_col, redact(col(text_col), detector.spans(col(text_col)))
    )


def _select_threshold(
    probabilities: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    precision: float,
) -> float:
    """Return the lowest threshold that meets ``precision``, or infinity if none does.

    Tries 0.5, then the midpoints between adjacent probabilities above it.
    """
    distinct_scores = np.unique(probabilities[probabilities >= 0.5])
    for threshold in [0.5, *(distinct_scores[1:] + distinct_scores[:-1]) / 2]:
        accepted = probabilities >= threshold
        if (
            accepted.any()
            and positives[accepted].sum() >= precision * totals[accepted].sum()
        ):
            return float(threshold)
    return math.inf
