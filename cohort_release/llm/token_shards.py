"""Store a corpus as a single stream of token ids in grammar-compressed binary shards with random access.

    <folder>/shards/*.repair   token ids of consecutive whole documents; see ``grammar.py`` for the format
    <folder>/index/            Parquet, one row per shard: file name, start offset in the stream, documents

Tasks write shards directly to the folder under content-addressed names. Retries are safe: a retried task either
rewrites the same files or leaves unreferenced ones, and readers rely only on the index, which is committed last.
"""

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cohort_release.llm.arrays import (
    to_binary_array,
    chunk_slices,
    lengths_to_offsets,
    text_batches,
)
from cohort_release.llm.frames import resolve_filesystem
from cohort_release.llm.grammar import Grammar
from cohort_release.llm.token_ids import TextTokenizer
from cohort_release.operators.ordering import running_totals
from cohort_release.session import stored
from cohort_release.sources.files import Location, write_table

SHARD_TOKENS = 2 * 1024**2


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: TextTokenizer,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> "TokenShards":
    """Write each text's token ids followed by ``end_id``, sorted by ``key``. The folder must not have an index yet.

    Each shard holds about ``shard_tokens`` ids, or more if a single document is larger. Null or empty text is
    written as just ``end_id``. Null keys sort first, and ties on the key are broken by the text's hash.
    """
    root = Location(documents.sparkSession, folder)
    if (root / "index").exists():
        raise FileExistsError(folder)
    sorted_df = documents.select(
        col(key).alias("key"), col(text).alias("text")
    ).repartitionByRange("key")
    sorted_df = sorted_df.sortWithinPartitions("key", xxhash64("text"))
    write_partition = partial(
        _write_shards, (root / "shards").uri, tokenizer, end_id, shard_tokens
    )
    keys_ddl = f"keys array<{sorted_df.schema['key'].dataType.simpleString()}>"
    shards_df = sorted_df.mapInArrow(
        write_partition,
        f"file string, bytes long, tokens long, {keys_ddl}, lengths array<long>",
    )
    # The data is range-partitioned by key, so shard ids increase in key order.
    shards_df = stored(
        shards_df.withColumn("shard", monotonically_increasing_id()), "shards"
    )
    index_df = running_totals(shards_df, ["shard"], {"stop": col("tokens")})
    write_table(
        index_df.withColumn("start", col("stop") - col("tokens")).drop("shard"),
        (root / "index").path,
    )
    return TokenShards(root)


class TokenShards:
    """Reader for a folder of token shards. Ids are returned as binary values of little-endian 32-bit integers."""

    def __init__(self, root: Location):
        self.index = root.spark.read.parquet((root / "index").path)
        self._shards = (root / "shards").uri

    def documents(self, key: str = "doc_id") -> DataFrame:
        """Return each document's key, ``start`` offset in the stream and ``ids``. A corrupt shard fails the read."""
        key_type = self.index.schema["keys"].dataType.elementType.simpleString()
        read_partition = partial(_read_documents, self._shards)
        documents = self._spread(self.index).mapInArrow(
            read_partition, f"key {key_type}, start long, ids binary"
        )
        return documents.withColumnRenamed("key", key)

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the ``ids`` at offsets ``[start, stop)``, one row per shard, decompressing only that range."""
        overlapping_df = self.index.filter(
            greatest("start", lit(start)) < least("stop", lit(stop))
        )
        read_partition = partial(_read_window, self._shards, start, stop)
        return self._spread(overlapping_df.select("file", "start")).mapInArrow(
            read_partition, "start long, ids binary"
        )

    @staticmethod
    def _spread(shards_df: DataFrame) -> DataFrame:
        """Repartition explicitly, since each index row represents far more work than Spark infers from its size."""
        return shards_df.repartition(
            int(shards_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "start",
        )


def _file_name(content: bytes) -> str:
    return f"{hashlib.sha256(content).hexdigest()[:32]}.repair"


def _write_shards(
    uri: str,
    tokenizer: TextTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_filesystem(uri)
    fs.create_dir(folder)
    for batch in text_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        lengths = np.diff(offsets)
        for chunk in chunk_slices(lengths, shard_tokens):
            content = Grammar.compress(
                ids[offsets[chunk.start] : offsets[chunk.stop]]
            ).to_bytes()
            name = _file_name(content)
            temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, f"{folder}/{name}")
            list_columns = (
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in (batch["key"][chunk], lengths[chunk])
            )
            columns = [
                [name],
                [len(content)],
                [int(lengths[chunk].sum())],
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["file", "bytes", "tokens", "keys", "lengths"]
            )


def _load_shard(uri: str, name: str) -> Grammar:
    fs, folder = resolve_filesystem(uri)
    with fs.open_input_stream(f"{folder}/{name}") as stream:
        content = stream.read()
    if _file_name(content) != name:
        raise ValueError(f"shard {name} is damaged")
    return Grammar.from_bytes(content)


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start, keys, lengths in zip(
            *batch.select(["file", "start", "keys", "lengths"]).columns
        ):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = to_binary_array(
                _load_shard(uri, name.as_py()).expand(), offsets
            ).cast(pa.binary())
            yield pa.record_batch(
                [keys.values, start.as_py() + offsets[:-1], ids],
                ["key", "start", "ids"],
            )


def _read_window(
    uri: str, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            read_start = max(start, shard["start"])
            ids = _load_shard(uri, shard["file"]).expand(
                read_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch([[read_start], [ids.tobytes()]], ["start", "ids"])
