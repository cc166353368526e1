"""DataFrame helpers shared by the corpus operators."""

import os
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohort_release.llm.arrays import text_batches

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024**2


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb"
    ) as file:
        return file.read()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path, for use inside a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def build_output_schema(rows: DataFrame, kept: Sequence[str], added: str) -> StructType:
    """Build a schema from the ``kept`` columns, made nullable, followed by the fields in the ``added`` DDL string."""
    return StructType(
        [*rows.select(*kept).schema.toNullable(), *StructType.fromDDL(added)]
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes for the whole session and return ``rows`` unchanged.

    Spark's default is much larger, and each task holds a batch in several off-heap buffers. An explicitly
    configured batch size is not overridden.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return rows


def map_texts(
    rows: DataFrame,
    kept: Sequence[str],
    text: str,
    transform: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
) -> DataFrame:
    """Return the ``kept`` columns plus those that ``transform`` derives from each batch of texts, without a shuffle."""
    schema = build_output_schema(rows, kept, added)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *transform(batch.columns[-1])], schema.names
            )

    texts = rows.select(*kept, col(text).alias(unique_column_name(rows, "text")))
    return limit_arrow_batch_size(texts).mapInArrow(transform_batches, schema)
