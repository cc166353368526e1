"""Communication-efficient exact deduplication that transfers only a few bytes per unique text.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems", 2013:

1. Each input partition sorts short fingerprints of its texts and sends them, Golomb-coded, to their owners.
   Each owner is responsible for one range of fingerprints.
2. The owner replies with a bitmap that flags the fingerprints it received more than once.
3. The partition rereads its texts. Unflagged texts are unique. Only the remaining duplicate candidates are shuffled
   and compared byte by byte, so a fingerprint collision adds a little work but never drops a document.

Messages and replies are written to shared storage, one subfolder per partition, where any executor can read them.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode, lower, size

from cohort_release.llm import golomb
from cohort_release.llm.arrays import lengths_to_offsets, run_starts, text_batches
from cohort_release.llm.frames import limit_arrow_batch_size, resolve_filesystem
from cohort_release.llm.survivors import deduplicate_documents
from cohort_release.operators.joins import join_salted
from cohort_release.session import resolve_output_folder, stored
from cohort_release.sources.files import Location

# Fingerprint bits beyond the bit length of the row count. Gives a false positive rate of about 1 in 2^10.
SPARE_BITS = 10
# Approximate maximum number of fingerprints per owner.
OWNER_ROWS = 2_000_000


def find_exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalized text.

    Texts are compared after ASCII lowercasing, with nulls treated as empty. Each duplicate group keeps the row with
    the largest key; null keys sort lowest. Repeated rows all count toward the group size and get the same result.
    """
    spark = documents.sparkSession
    texts = limit_arrow_batch_size(documents).select(
        col(key).alias("key"), col(text).alias("text")
    )
    num_rows = texts.count()
    exchange_dir = Location(spark, resolve_output_folder(spark, None, "fingerprints"))
    num_owners = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / OWNER_ROWS)
    )
    exchange = _FingerprintExchange(
        exchange_dir.uri,
        min(max(num_rows.bit_length() + SPARE_BITS, 1), 62),
        num_owners,
    )

    messages = texts.select("text").mapInArrow(
        exchange.send, "sender int, owner int, payload binary"
    )
    messages.write.partitionBy("sender").parquet((exchange_dir / "sent").path)
    sent = spark.read.schema(messages.schema).parquet((exchange_dir / "sent").path)
    replies = sent.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, messages.schema
    )
    replies.repartition("sender").write.partitionBy("sender").parquet(
        (exchange_dir / "replies").path
    )

    keys_ddl = f"keys array<{texts.schema['key'].dataType.simpleString()}>"
    groups = stored(
        texts.mapInArrow(
            exchange.sort_out, f"{keys_ddl}, digest binary, suspect binary"
        ),
        "suspects",
    )
    groups = groups.withColumns(
        {"keep_id": array_max("keys"), "group_size": size("keys").cast("long")}
    )
    unique = groups.filter(col("suspect").isNull()).drop("suspect")
    verified = _verify_candidates(groups.filter(col("suspect").isNotNull()))
    members = unique.unionByName(verified).withColumn("key", explode("keys"))
    return members.select(
        col("key").alias(key),
        "keep_id",
        "group_size",
        col("key").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one unchanged row with the largest key per text. See ``deduplicate_documents`` for key edge cases."""
    return deduplicate_documents(
        documents, lambda texts: find_exact_duplicates(texts, "key"), key, text
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Recompute ``keep_id`` and ``group_size`` across byte-identical candidates and drop their texts.

    Texts are shuffled once for the comparison. The results are joined back on the digest alone, unless a digest
    collision is detected, in which case the text is added to the join key.
    """
    aggregations = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    groups = candidates.groupBy("digest", "suspect").agg(*aggregations)
    join_keys = ["digest"]
    group_stats = stored(groups.drop("suspect"), "copies")
    if not group_stats.groupBy("digest").count().filter("count > 1").isEmpty():
        group_stats = stored(groups, "copies")
        join_keys = ["digest", "suspect"]
    return join_salted(
        candidates.select("keys", *join_keys), group_stats, join_keys
    ).drop("suspect")


@dataclass(frozen=True)
class _FingerprintExchange:
    """The sender side of the fingerprint exchange, run on each input partition."""

    uri: str
    bits: int
    owners: int

    @property
    def _range(self) -> int:
        return 2**self.bits // self.owners + 1

    def _fingerprints(self, texts: list[bytes]) -> np.ndarray:
        return (
            np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64)
            >> 64 - self.bits
        ).astype(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [
            self._fingerprints(_normalize_texts(batch["text"]).to_pylist())
            for batch in text_batches(batches)
        ]
        if hashes:
            # Two occurrences are enough to flag a duplicate, so cap the count to keep hot keys from skewing an owner.
            distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
            owner, range_offsets = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), self._range
            )
            starts = run_starts(owner)
            payloads = [
                golomb.encode(range_offsets[start:stop])
                for start, stop in pairwise([*starts, len(owner)])
            ]
            sender = np.full(len(payloads), TaskContext.get().partitionId(), np.int32)
            yield pa.record_batch(
                [sender, owner[starts].astype(np.int32), payloads],
                ["sender", "owner", "payload"],
            )

    def sort_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per distinct text in each batch: its keys, its digest and, for candidates, the text itself.

        A text skips verification only if a reply confirms that its exact fingerprint is unique. If rows are
        partitioned differently than in the first pass, more of them become candidates but the result is the same.
        """
        unique_fingerprints = self._cleared()
        for batch in text_batches(batches):
            encoded = _normalize_texts(batch["text"]).dictionary_encode()
            texts = encoded.dictionary.to_pylist()
            text_indices = encoded.indices.to_numpy()
            offsets = lengths_to_offsets(np.bincount(text_indices)).astype(np.int32)
            keys = pa.ListArray.from_arrays(
                offsets, batch["key"].take(np.argsort(text_indices))
            )
            fingerprints = self._fingerprints(texts)
            is_unique = (
                unique_fingerprints[np.searchsorted(unique_fingerprints, fingerprints)]
                == fingerprints
            )
            candidates = pa.array(texts, pa.binary(), mask=is_unique)
            yield pa.record_batch(
                [keys, list(map(_digest, texts)), candidates],
                ["keys", "digest", "suspect"],
            )

    def _cleared(self) -> np.ndarray:
        """Return this partition's globally unique fingerprints, sorted and followed by an upper-bound sentinel."""
        bitmaps = self._fetch("replies")
        unique_fingerprints = []
        for owner, payload in sorted(self._fetch("sent").items()):
            fingerprints = golomb.decode(payload) + owner * self._range
            duplicate_flags = np.unpackbits(
                np.frombuffer(bitmaps[owner], np.uint8), count=len(fingerprints)
            )
            unique_fingerprints.append(fingerprints[duplicate_flags == 0])
        return np.concatenate([*unique_fingerprints, [2**self.bits]])

    def _fetch(self, subfolder: str) -> dict[int, bytes]:
        filesystem, folder = resolve_filesystem(self.uri)
        selector = FileSelector(
            f"{folder}/{subfolder}/sender={TaskContext.get().partitionId()}",
            allow_not_found=True,
        )
        payloads = {}
        for file in filesystem.get_file_info(selector):
            if file.extension == "parquet":
                with filesystem.open_input_file(file.path) as stream:
                    table = pq.ParquetFile(stream).read(use_threads=False)
                payloads.update(
                    zip(table["owner"].to_pylist(), table["payload"].to_pylist())
                )
        return payloads


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build an owner's reply to each message: one bit per fingerprint, set if it was received more than once."""
    received = [golomb.decode(payload) for payload in messages["payload"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1,
        np.cumsum([len(hashes) for hashes in received[:-1]], dtype=np.int64),
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    return pa.table(
        [messages["sender"], messages["owner"], bitmaps], ["sender", "owner", "payload"]
    )


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
