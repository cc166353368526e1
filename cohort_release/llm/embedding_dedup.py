"""Near-duplicate embedding detection: generate candidates from learned binary codes, then verify the original vectors.

1. Deduplicate identical vectors, keeping the duplicate count as a weight.
2. Encode each vector using iterative quantization fitted on a bounded sample.
3. Run multi-index Hamming search on the codes alone to find the rows with a candidate in each tile.
4. Join vectors to those rows only, and rerank the candidates in each tile by exact cosine similarity.

Each tile emits a count and at most one edge per row, so large near-duplicate clusters are never materialized as pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    unhex,
    when,
)

from cohort_release.llm.components import UnionFind, label_components
from cohort_release.llm.hamming import TILE_KEYS, MultiIndex, replicate_to_tiles
from cohort_release.llm.quantizer import RADIUS, Quantizer, fit_quantizer, unit_vectors
from cohort_release.operators.joins import join_lookup, join_salted
from cohort_release.session import empty_table, stored

_LINKS_SCHEMA = "node long, root long, links long"
# Maximum number of vector elements per batch when computing cosine similarities.
_MAX_BATCH_ELEMENTS = 2**19


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 5000,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``key_col``, ``n_links``, ``component_id`` (the component's smallest key) and ``kept`` for each row.

    Pairs with cosine similarity below ``threshold`` are never linked. The index covers every row but is fitted on
    at most ``sample_rows`` vectors. It targets ``recall`` for pairs at the threshold, with higher recall for more
    similar pairs. Vectors that are null, empty or all zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Rows with null or duplicate keys are linked normally.
    """
    raw_vector = col(vector_col)
    is_finite = forall(
        raw_vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_vector = when(
        is_finite & exists(raw_vector, lambda value: value != 0), raw_vector
    )
    rows = embeddings.select(col(key_col).alias("key"), valid_vector.alias("vector"))
    rows = rows.withColumn("content", unhex(sha2(col("vector").cast("string"), 256)))
    distinct_vectors = rows.groupBy("content").agg(
        F.min("key").alias("least_key"),
        count("*").alias("weight"),
        first("vector").alias("vector"),
    )
    nodes = stored(
        distinct_vectors.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    link_dfs = [empty_table(embeddings.sparkSession, _LINKS_SCHEMA)]
    for dim, num_nodes in (
        nodes.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(size("vector") == dim)
        sample = _to_matrix(
            same_dim_nodes.orderBy("content")
            .limit(sample_rows)
            .select("vector")
            .toArrow()["vector"]
        )
        link_dfs.append(
            _find_similarity_links(
                same_dim_nodes,
                num_nodes,
                fit_quantizer(sample, num_nodes, threshold, recall),
                threshold,
            )
        )
    links = stored(reduce(DataFrame.unionByName, link_dfs), "vector-links")

    nodes_with_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    labels = nodes_with_counts.join(
        label_components(nodes, links), "node", "left"
    ).select(
        "content",
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce("component_id", "least_key").alias("component_id"),
    )
    digests = stored(rows.drop("vector"), "vector-digests")
    labeled_rows = join_salted(digests, stored(labels, "components"), "content").drop(
        "content"
    )
    invalid_rows = digests.filter(col("content").isNull()).select("key", lit(0), "key")
    result = labeled_rows.union(invalid_rows).withColumn(
        "kept", col("key").eqNullSafe(col("component_id"))
    )
    return result.withColumnRenamed("key", key_col)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _find_similarity_links(
    nodes: DataFrame, num_nodes: int, quantizer: Quantizer, threshold: float
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its local ``root`` and total neighbor weight as ``links``."""
    index = MultiIndex(quantizer.width, [RADIUS] * quantizer.tables, num_nodes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = quantizer.keys(unit_vectors(_to_matrix(batch["vector"])))
            key_lists = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, quantizer.tables, np.int32), keys.ravel()
            )
            yield pa.record_batch([batch["node"], key_lists], ["node", "keys"])

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for left, right in index.matches(tile, quantizer.max_distance):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(has_candidate)

    def rerank(tile: pa.Table) -> pa.Table:
        normalized = unit_vectors(_to_matrix(tile["vector"]))
        weights = tile["weight"].to_numpy()
        union_find = UnionFind(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in index.matches(tile, quantizer.max_distance):
            is_similar = _cosine_similarities(normalized, left, right) >= threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            union_find.link(left, right)
        tile_links = pa.table(
            [tile["node"], tile["node"].take(union_find.root), link_counts],
            ["node", "root", "links"],
        )
        return tile_links.filter(link_counts > 0)

    codes = stored(
        nodes.select("node", "vector").mapInArrow(
            encode, "node long, keys array<long>"
        ),
        "codes",
    )
    tiles = replicate_to_tiles(codes, index)
    candidates = stored(
        tiles.groupBy(*TILE_KEYS).applyInArrow(filter_candidates, tiles.schema),
        "candidates",
    )
    candidate_vectors = join_lookup(
        nodes.select("node", "weight", "vector"), candidates, "node"
    )
    return candidate_vectors.groupBy(*TILE_KEYS).applyInArrow(rerank, _LINKS_SCHEMA)


def _cosine_similarities(
    normalized: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    batch_size = max(_MAX_BATCH_ELEMENTS // normalized.shape[1], 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", normalized[left[batch]], normalized[right[batch]])
            for batch in batches
        ]
    )
