"""Connected components via the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.scaling import salted_join
from replenish.sources.folders import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its component's smallest node, ``root``.

    Roots themselves are omitted. A chain converges in a logarithmic number of iterations, and the
    edge count never grows. Each iteration is materialized to the shared folder, so losing an
    executor recomputes at most one.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = materialize(
        pairs.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(), "links"
    )
    has_changes = not edges.isEmpty()
    while has_changes:
        edges = materialize(
            _small_star(_large_star(edges.select("node", "root"))), "links"
        )
        has_changes = not edges.filter("moved").isEmpty()
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller.

    The join is salted to handle skew from high-degree roots.
    """
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return salted_join(edges, min_neighbours, ["root"], "node", "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    with_min_neighbour = edges.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    is_reassigned = F.col("root") != F.col("lowest")
    node = F.when(is_reassigned, F.col("root")).otherwise(F.col("node"))
    grouped_edges = with_min_neighbour.groupBy(
        node.alias("node"), F.col("lowest").alias("root")
    )
    return grouped_edges.agg(F.max(F.col("moved") | is_reassigned).alias("moved"))
