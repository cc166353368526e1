"""Queries that apply each corpus operator to a full table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    size,
)

from cohort_release.llm.embedding_dedup import find_similar_vectors
from cohort_release.llm.exact_dedup import find_exact_duplicates
from cohort_release.llm.html_extraction import extract_main_texts
from cohort_release.llm.language_id import fit_language_model, identify_languages
from cohort_release.llm.packing import chunk_documents, pack_pieces
from cohort_release.llm.pii import find_pii, fit_detector
from cohort_release.llm.pii_examples import generate_synthetic_examples
from cohort_release.llm.secret_scans import BASE_RULES, BlobLedger
from cohort_release.llm.sentence_pieces import PieceModel, encode_and_decode
from cohort_release.llm.simhash import find_near_duplicates
from cohort_release.llm.spans import summary
from cohort_release.llm.token_ids import TextTokenizer
from cohort_release.llm.token_shards import write_token_shards
from cohort_release.session import resolve_output_folder
from cohort_release.sources.tables import Tables

SEQUENCE_TOKENS = 2048
PACKING_END_ID = 0
SHARD_END_ID = 2
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.9


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread("documents")


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_documents(spark, data_dir).withColumn(
        "original", sha2(coalesce("text", lit("")), 256)
    )
    tokenized = encode_and_decode(documents, PieceModel(), ["doc_id", "original"])
    return tokenized.withColumn("decoded_sha256", sha2("decoded", 256)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (col("decoded_sha256") == col("original")).alias("round_trip"),
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = chunk_documents(
        documents,
        TextTokenizer(documents.sparkSession),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit decreasing."""
    return packing_plan(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 20% holdout set."""
    documents = read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_similar_vectors(
        Tables(spark, data_dir).read_as_stored("embeddings"), MIN_COSINE
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document."""
    documents = Tables(spark, data_dir).read_as_stored("documents")
    detections = find_pii(documents, fit_detector(generate_synthetic_examples(spark)))
    return detections.select(
        "doc_id", *summary(col("spans"), ("email", "ip", "card", "phone"))
    )


def leaked_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the secret spans in each document. Pass a previous run's ``ledger_dir`` to scan incrementally."""
    detections = BlobLedger(
        spark, resolve_output_folder(spark, ledger_dir, "ledger")
    ).scan(read_documents(spark, data_dir))
    return detections.select(
        "doc_id", *summary(col("spans"), [rule.kind for rule in BASE_RULES])
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_texts(Tables(spark, data_dir).read_as_stored("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_shard_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed shards of token ids, then read them back and summarize each document."""
    shard_dir = resolve_output_folder(spark, output_dir, "tokens")
    shards = write_token_shards(
        read_documents(spark, data_dir), shard_dir, TextTokenizer(spark), SHARD_END_ID
    )
    n_tokens = shiftright(length("ids"), 2).cast("long")
    return shards.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
