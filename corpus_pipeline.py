"""Turn raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cohort_release.llm.exact_dedup import drop_exact_duplicates
from cohort_release.llm.frames import unique_column_name
from cohort_release.llm.language_id import fit_language_model, keep_identified
from cohort_release.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    packing_plan,
    read_documents,
)
from cohort_release.llm.secret_scans import BlobLedger
from cohort_release.llm.simhash import drop_near_duplicates
from cohort_release.session import resolve_output_folder, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently identified as a labelled language."""
    return keep_identified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` if the length changes. No documents are dropped."""
    original_length_col = unique_column_name(docs, "length_before")
    ledger = BlobLedger(spark, resolve_output_folder(spark, None, "ledger"))
    redacted_df = ledger.redact(docs.withColumn(original_length_col, length("text")))
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and its offset in that sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
