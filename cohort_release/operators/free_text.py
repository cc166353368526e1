"""Detect and mask original ids in the free-text ``detail`` column, which pseudonymization leaves unchanged.

A word is a leak if it equals an original id, ignoring ASCII case. ``ids`` is a table of ``entity`` and
``original_id``. It is as large as the population, so it is matched by joining on the distinct words.
Most texts come from templates, so they are deduplicated before they are scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cohort_release.functions.words import (
    ascii_lower,
    lowercase_words,
    split_words_and_separators,
)
from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint

MASK = "[id]"


def find_free_text_leaks(
    df: DataFrame, ids: DataFrame, by: Sequence[str] = (), column: str = "detail"
) -> DataFrame:
    """Count the occurrences (``mentions``) and affected rows (``row_count``) per ``entity`` and ``leaked_id``."""
    text, words = col(column), col("words")
    text_counts = (
        df.filter(text.isNotNull()).groupBy(*by, text).agg(count("*").alias("copies"))
    )
    texts = checkpoint(
        text_counts.select(*by, "copies", lowercase_words(text).alias("words"))
    )
    # Explode each text's words followed by its distinct words, to compute both counts in one pass.
    exploded = texts.withColumn("length", size(words)).select(
        *by,
        "copies",
        "length",
        posexplode(concat(words, array_distinct(words))).alias("position", "word")
    )
    is_mention = col("position") < col("length")
    return (
        join_lookup(exploded, _find_leaked_words(texts, ids), "word")
        .groupBy(*by, "entity", col("word").alias("leaked_id"))
        .agg(
            F.sum(when(is_mention, col("copies"))).alias("mentions"),
            F.sum(when(~is_mention, col("copies"))).alias("row_count"),
        )
    )


def mask_ids(df: DataFrame, ids: DataFrame, column: str = "detail") -> DataFrame:
    """Replace each leaked id with ``[id]``, preserving all other text, and add the replacement count as ``masked``."""
    text = col(column)
    with_text = df.filter(text.isNotNull())
    rewrites = _build_masked_texts(
        with_text.select(text.alias("text")).distinct(), ids
    ).withColumnRenamed("text", column)
    masked = join_lookup(with_text, rewrites, column, "left").withColumn(
        column, coalesce("rewritten", text)
    )
    # Most rows have null text and bypass the join.
    combined = masked.drop("rewritten").unionByName(
        df.filter(text.isNull()), allowMissingColumns=True
    )
    return combined.fillna(0, ["masked"])


def _build_masked_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``rewritten`` text and ``masked`` word count for each distinct ``text`` containing a leaked id."""
    text = col("text")
    # Key the exploded words by a digest of their text, since the text itself may be long.
    tokens = split_words_and_separators(ascii_lower(text)).alias("words")
    texts = checkpoint(texts.select(text, sha2(text, 256).alias("digest"), tokens))
    words = texts.select("digest", posexplode("words").alias("place", "word"))
    leaked_words = (
        _find_leaked_words(texts, ids)
        .select("word")
        .filter(size(lowercase_words(col("word"))) > 0)
    )
    matches = join_lookup(words, leaked_words, "word", "left_semi")
    leak_positions = matches.groupBy("digest").agg(
        sort_array(collect_list("place")).alias("places")
    )

    def segment_before(end: Column, index: Column) -> Column:
        start = coalesce(get("places", index - 1) + 1, lit(0))
        segment_tokens = transform(
            sequence(start, end - 1), lambda position: col("pieces")[position]
        )
        return when(start < end, array_join(segment_tokens, "")).otherwise("")

    segments = transform(array_append("places", size("pieces")), segment_before)
    return checkpoint(
        texts.join(leak_positions, "digest")
        .withColumn("pieces", split_words_and_separators(text))
        .select(
            text,
            array_join(segments, MASK).alias("rewritten"),
            size("places").cast("long").alias("masked"),
        )
    )


def _find_leaked_words(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the distinct ``(entity, word)`` pairs for the ids that appear in any text's ``words``."""
    vocabulary = texts.select(explode("words").alias("word")).distinct()
    normalized_ids = ids.select("entity", ascii_lower(col("original_id")).alias("word"))
    return checkpoint(normalized_ids.join(vocabulary, "word", "left_semi").distinct())
