"""Language identification using unigram models that marginalize over all segmentations.

All languages share one public subword vocabulary and differ only in their piece probabilities.
A word's probability is the sum over all of its segmentations, computed by the forward algorithm on
the word's lattice. The probabilities are learned by expectation-maximization on the same lattices.
Only lowercased letters are scored, so digits, punctuation and capitalization do not affect predictions.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lower,
    row_number,
    shiftrightunsigned,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohort_release.llm.arrays import (
    WordBatch,
    to_ragged_bytes,
    run_starts,
    to_strings,
    text_batches,
)
from cohort_release.llm.frames import limit_arrow_batch_size, map_texts
from cohort_release.llm.lattice import Lattice, Vocabulary, build_lattices
from cohort_release.llm.sentence_pieces import SPACE, PieceModel
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint

UNDETERMINED = "und"
# Fraction of each language's probability mass that is spread uniformly over all pieces.
SMOOTHING = 0.01

_NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece id and one column per language."""

    languages: list[str]
    vocabulary: Vocabulary
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's most probable language and its posterior probability under a uniform prior."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letters.any():
            log_likelihoods = self.log_likelihoods(texts)[has_letters]
            predictions[has_letters] = log_likelihoods.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return [
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            pa.array(scores),
        ]

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (texts, languages). Each distinct word in the batch is scored once."""
        data, offsets = to_ragged_bytes(texts)
        tokens = WordBatch(data, offsets, data <= ord(" "))
        lowercased = pa.array(
            map(str.lower, to_strings(tokens.distinct)), pa.large_string()
        )
        token_words = pc.split_pattern_regex(lowercased, _NOT_LETTERS)
        is_nonempty = pc.not_equal(token_words.flatten(), "")
        words = token_words.flatten().filter(is_nonempty).dictionary_encode()
        token_indices = (
            pc.list_parent_indices(token_words).filter(is_nonempty).to_numpy()
        )

        word_scores = np.empty((len(words.dictionary), len(self.languages)))
        for chunk, lattice in build_lattices(
            _add_space_prefix(words.dictionary), self.vocabulary
        ):
            forward = _forward_log_probabilities(
                lattice,
                lambda edges: self.log_probabilities[lattice.piece[edges]],
                len(self.languages),
            )
            first_segments = np.searchsorted(lattice.cuts, lattice.word_offsets[:-1])
            word_scores[chunk] = np.add.reduceat(
                forward[lattice.cuts[1:]], first_segments
            )
        word_indices = words.indices.to_numpy()
        token_scores = (
            np.bincount(token_indices, column[word_indices], len(token_words))
            for column in word_scores.T
        )
        return np.column_stack([tokens.add_up(column) for column in token_scores])


def fit_language_model(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    documents_per_language: int = 1000,
    iterations: int = 3,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities on the full texts of at most ``documents_per_language`` rows.

    The rows with the smallest ``key`` hashes are sampled. Rows with a null key or label are ignored, as are labels
    whose sample contains no letters. The vocabulary is loaded from a SentencePiece model file. Expected counts
    are computed on the executors; only their sums, at most one per piece and language, are collected.
    """
    piece_model = PieceModel(vocabulary_path)
    vocabulary = Vocabulary(piece_model.pieces, piece_model.unknown)
    examples = labelled.select(
        col(key).alias("key"), col(label).alias("language"), col(text).alias("text")
    )
    word_counts = checkpoint(
        _word_counts(_sample_per_language(examples, documents_per_language))
    )
    languages = sorted(
        row.language for row in word_counts.select("language").distinct().collect()
    )

    vocab_size = len(piece_model.names)
    model = LanguageModel(
        languages,
        vocabulary,
        np.full((vocab_size, len(languages)), -np.log(vocab_size)),
    )
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(word_counts, model)
        probabilities = (1 - SMOOTHING) * counts / counts.sum(
            axis=0
        ) + SMOOTHING / vocab_size
        model = LanguageModel(languages, vocabulary, np.log(probabilities))
    return model


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    keep_columns: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each row's ``keep_columns``, ``lang_pred`` and its probability ``score``, based only on the full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows are preserved, and other columns are ignored.
    """
    return map_texts(
        documents, keep_columns, text, model.predict, "lang_pred string, score double"
    )


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: the model's) with at least ``min_score``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed_languages = pa.array(
            model.languages if languages is None else languages, pa.string()
        )
        for batch in text_batches(batches):
            predicted, scores = model.predict(batch.columns[-1])
            yield batch.filter(
                pc.and_(
                    pc.is_in(predicted, allowed_languages),
                    pc.greater_equal(scores, min_score),
                )
            )

    reordered = documents.to(
        StructType(sorted(documents.schema, key=lambda field: field.name == text))
    )
    return (
        limit_arrow_batch_size(reordered)
        .mapInArrow(filter_batches, reordered.schema)
        .to(documents.schema)
    )


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample the smallest key hashes per language. A count-based hash threshold leaves only a few rows to rank."""
    keys = examples.select("key", "language").dropna()
    key_hash = shiftrightunsigned(xxhash64("key"), 11) / 2**53
    keys_with_counts = join_lookup(
        keys, checkpoint(keys.groupBy("language").count()), "language"
    )
    candidates = (
        keys_with_counts.filter(key_hash * col("count") < 2 * sample_size + 100)
        .drop("count")
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank",
        row_number().over(Window.partitionBy("language").orderBy(key_hash, "key")),
    )
    sampled_keys = checkpoint(ranked.filter(col("rank") <= sample_size).drop("rank"))
    return join_lookup(examples, sampled_keys, ["key", "language"], "left_semi")


def _word_counts(examples: DataFrame) -> DataFrame:
    words = examples.select(
        "language", explode(split(lower("text"), _NOT_LETTERS)).alias("word")
    )
    return words.filter(col("word") != "").groupBy("language", "word").count()


def _add_space_prefix(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(words, 0, 0, SPACE)


def _forward_log_probabilities(
    lattice: Lattice, get_weights: Callable[[slice], np.ndarray], num_columns: int
) -> np.ndarray:
    """Return, for each lattice position, the log of the total probability of all paths from the preceding cut."""
    forward = np.zeros((lattice.places, num_columns))
    for level in lattice.levels():
        edge_ends = lattice.end[level]
        offsets = run_starts(edge_ends)
        forward[edge_ends[offsets]] = np.logaddexp.reduceat(
            forward[lattice.source[level]] + get_weights(level), offsets
        )
    return forward


def _expected_edge_counts(
    lattice: Lattice, weights: np.ndarray, segment_counts: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each edge by propagating each segment's count backward from its end."""
    forward = _forward_log_probabilities(
        lattice, lambda edges: weights[edges, None], 1
    )[:, 0]
    edge_counts = np.exp(forward[lattice.source] + weights - forward[lattice.end])
    node_counts = np.zeros(lattice.places)
    node_counts[lattice.cuts[1:]] = segment_counts
    for level in lattice.levels_backwards():
        edge_counts[level] *= node_counts[lattice.end[level]]
        np.add.at(node_counts, lattice.source[level], edge_counts[level])
    return edge_counts


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    num_cells = model.log_probabilities.size

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells)
        for batch in batches:
            language_ids = pc.index_in(
                batch["language"], pa.array(model.languages)
            ).to_numpy()
            for chunk, lattice in build_lattices(
                _add_space_prefix(batch["word"]), model.vocabulary
            ):
                word_indices = np.repeat(
                    np.arange(chunk.start, chunk.stop), np.diff(lattice.word_offsets)
                )
                cell_ids = (
                    lattice.piece * len(model.languages)
                    + language_ids[word_indices[lattice.start]]
                )
                counts = batch["count"].to_numpy()[word_indices[lattice.cuts[:-1]]]
                totals += np.bincount(
                    cell_ids,
                    _expected_edge_counts(
                        lattice, model.log_probabilities.ravel()[cell_ids], counts
                    ),
                    num_cells,
                )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals != 0]], ["cell", "count"]
        )

    summed = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(summed[0].to_numpy(), summed[1].to_numpy(), num_cells).reshape(
        model.log_probabilities.shape
    )
