"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact search by multi-index hashing."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, shiftright

from cohort_release.llm.components import UnionFind, label_components
from cohort_release.llm.frames import map_texts
from cohort_release.llm.hamming import TILE_KEYS, MultiIndex, replicate_to_tiles
from cohort_release.llm.survivors import deduplicate_documents
from cohort_release.operators.joins import join_salted
from cohort_release.session import stored

HASH_SEED = 42

_HASH_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum key).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 shingle hashes; a text shorter than ``shingle_words`` words is a single shingle. Null or
    blank text has fingerprint 0. Fingerprints are connected if their Hamming distance is at most ``max_distance``,
    with no false negatives.

    Fingerprints are deduplicated before the search. Rows with null or duplicate keys are matched like any other;
    a component with only null keys has a null id.
    """
    texts_df = documents.select(col(key).alias("key"), col(text).alias("text"))
    fingerprints_df = stored(
        map_texts(
            texts_df,
            ["key"],
            "text",
            partial(_fingerprints, shingle_words),
            "node long",
        ),
        "simhashes",
    )
    nodes_df = stored(
        fingerprints_df.groupBy("node").agg(F.min("key").alias("least_key")),
        "distinct-simhashes",
    )

    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    num_segments = next(
        count for count in (2, 4, 8, 16, 32) if max_distance < 3 * count
    )
    radii = [
        (max_distance - segment) // num_segments for segment in range(num_segments)
    ]
    width = 64 // num_segments
    segment_keys = [
        shiftright("node", width * segment).bitwiseAND(2**width - 1)
        for segment in range(num_segments)
    ]
    index = MultiIndex(width, [max(radius, 0) for radius in radii], nodes_df.count())

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        forest = UnionFind(len(tile))
        for left, right in index.matches(tile, max_distance):
            forest.link(left, right)
        edges = pa.table(
            [tile["node"], tile["node"].take(forest.root)], ["node", "root"]
        )
        return edges.filter(forest.root != np.arange(len(tile)))

    tiles_df = replicate_to_tiles(
        nodes_df.select("node", array(*segment_keys).alias("keys")), index
    )
    edges_df = stored(
        tiles_df.groupBy(*TILE_KEYS).applyInArrow(
            find_spanning_edges, "node long, root long"
        ),
        "simhash-edges",
    )
    labelled_df = nodes_df.join(label_components(nodes_df, edges_df), "node", "left")
    labels_df = labelled_df.select(
        "node", coalesce("component_id", "least_key").alias("component_id")
    )
    return join_salted(fingerprints_df, stored(labels_df, "components"), "node").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest key in each connected component, unchanged.

    See ``deduplicate_documents`` for how null and duplicate keys are handled.
    """

    def flag_rows_to_keep(texts_df: DataFrame) -> DataFrame:
        components_df = find_near_duplicates(
            texts_df, shingle_words, max_distance, "key"
        )
        return components_df.withColumn("kept", col("key") == col("component_id"))

    return deduplicate_documents(
        documents, flag_rows_to_keep, key, text, nulls_last=True
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> list[pa.Array]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # bytes.lower() and bytes.split() only recognize ASCII letters and whitespace.
        words = (text or b"").lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, shift, None) for shift in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return [pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))]
