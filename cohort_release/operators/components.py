"""Group organizations that are linked through shared professionals.

Computes connected components by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The edge count never grows, a long chain converges in a
roughly logarithmic number of iterations, and no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from cohort_release.operators.joins import join_lookup
from cohort_release.session import checkpoint, resolve_output_folder
from cohort_release.sources.store import BatchStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` edges, with ``high > low``, to one edge from each node to its component's minimum."""
    edge_store = BatchStore(
        edges.sparkSession, resolve_output_folder(edges.sparkSession, None, "edges")
    )
    while True:
        # Unlike a checkpoint, writing a table also resets Spark's size estimate, which each iteration would square.
        edge_store.commit(edges=edges.distinct())
        edge_store.discard_own_earlier_batches()
        edges = edge_store.latest("edges")
        nodes = checkpoint(_neighbourhoods(edges))
        # Converged once the graph is a star forest: every node is either a root or a leaf of degree 1.
        if nodes.filter((col("least") != col("node")) & (col("degree") > 1)).isEmpty():
            return edges
        edges = _small_star(_large_star(edges, nodes))


def linked_organizations(events: DataFrame) -> DataFrame:
    """Return each organization's ``group_id`` (the group's minimum id), ``group_size`` and ``group_professionals``.

    Null and empty ids are treated as missing and create no links.
    """
    org_id = col("organization_id")
    professional_id = col("professional_id")
    memberships = checkpoint(
        events.filter(org_id != "").select(org_id, professional_id).distinct()
    )
    # Link each professional's organizations to the one with the smallest id, and count the professional only there.
    min_orgs = memberships.filter(professional_id != "").groupBy(professional_id)
    min_orgs = checkpoint(
        min_orgs.agg(F.min(org_id).alias("home"), count("*").alias("organizations"))
    )
    links = join_lookup(
        memberships, min_orgs.filter("organizations > 1"), "professional_id"
    )
    edges = links.filter(org_id != col("home")).select(
        org_id.alias("high"), col("home").alias("low")
    )
    labels = connected_components(edges).select(
        col("high").alias("organization_id"), col("low").alias("group_id")
    )

    professional_counts = min_orgs.select(
        col("home").alias("organization_id"), lit(1).alias("residents")
    )
    organizations = checkpoint(
        memberships.select(org_id, lit(0).alias("residents"))
        .unionByName(professional_counts)
        .groupBy(org_id)
        .agg(F.sum("residents").alias("residents"))
        .join(labels, "organization_id", "left")
        .withColumn("group_id", coalesce("group_id", org_id))
    )
    groups = organizations.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("residents").alias("group_professionals")
    )
    return join_lookup(organizations.drop("residents"), groups, "group_id")


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the minimum of itself and its neighbours (``least``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("low").alias("least")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = nodes.select(col("node").alias("low"), "least")
    return checkpoint(
        join_lookup(edges, min_neighbours, "low").select(
            "high", col("least").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return join_lookup(edges, min_neighbours, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )
