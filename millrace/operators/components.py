"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Every edge points from a ``node`` to a smaller ``label``. Each step only redirects edges to smaller nodes, so the edge
count never grows. The algorithm converges when every component is a star around its minimum node. Each step uses a
map-side partial minimum and a join that supports skew splitting, so no task holds all neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.session import materialize, new_scratch_path
from millrace.sources.filesystem import FileSystem


def group_linked_nodes(memberships: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared link keys.

    Args:
        memberships: Rows with a non-null bigint ``node`` and a link key made up of the remaining
            columns. Link keys that contain a null create no edges.

    Returns:
        One row per ``node`` with ``group_id``, the minimum node in its group, and ``group_size``.
    """
    link_cols = [name for name in memberships.columns if name != "node"]
    links = memberships.dropna(subset=link_cols)
    node_ranges = links.groupBy(*link_cols).agg(
        F.min("node").alias("hub"), F.max("node").alias("highest")
    )
    hubs = node_ranges.filter(F.col("hub") < F.col("highest")).select(*link_cols, "hub")
    # Connecting each node to the minimum node for its link key takes n - 1 edges instead of n² / 2 for all pairs.
    labels = find_connected_components(
        join_lookup(links, hubs, link_cols, "inner").select("hub", "node")
    )

    sizes = labels.groupBy(F.col("label").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    nodes = memberships.select("node").distinct().join(labels, "node", "left")
    members = nodes.select("node", F.coalesce("label", "node").alias("group_id"))
    return join_lookup(members, sizes, "group_id").select(
        "node", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node as ``label``, omitting the minimum nodes themselves.

    ``edges`` is a two-column undirected edge list. Each iteration is written to the shared checkpoint directory,
    so losing an executor only requires recomputing part of one iteration.
    """
    fs = FileSystem(edges.sparkSession)
    checkpoint_dir = fs.new_folder(new_scratch_path(edges.sparkSession, "components"))
    directed = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("label")
    )
    edges = materialize(
        directed.filter(F.col("node") != F.col("label")).distinct(),
        f"{checkpoint_dir}/0",
    )
    iteration = 0
    while True:
        iteration += 1
        edges = materialize(
            _small_star(_large_star(edges)), f"{checkpoint_dir}/{iteration}"
        )
        fs.discard(f"{checkpoint_dir}/{iteration - 1}")
        if edges.filter("moved").isEmpty():
            return edges.select("node", "label")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("label").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "label")
    return join_lookup(edges, min_neighbours, "label").select(
        "node",
        F.coalesce("lowest", "label").alias("label"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    should_move = F.col("label") != F.col("lowest")
    reconnected = join_lookup(edges, _get_min_neighbours(edges), "node").select(
        F.when(should_move, F.col("label")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("label"),
        (should_move | F.col("moved")).alias("moved"),
    )
    return reconnected.groupBy("node", "label").agg(F.bool_or("moved").alias("moved"))
