"""Connected components of an edge list, and an aggregation helper for skew-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from adfunnel.session import materialize


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(agg_exprs)` for an aggregate that is joined back to rows with hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Grouping by a
    struct stops the join from reusing the aggregate's partitioning, which would prevent that optimization.
    """
    return (
        df.groupBy(struct(*keys).alias("_keys"))
        .agg(*agg_exprs)
        .select("_keys.*", "*")
        .drop("_keys")
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each node's `id` and `component` (the minimum reachable ID), omitting each component's minimum node.

    `raw_edges` has two ID columns, `a` and `b`. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes few
    iterations even for long chains. Each step is a min aggregation and a join, so no task holds an adjacency list.
    """
    edges = raw_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("id"), col("low").alias("component"))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column by joining on `id`. An unmatched ID is its own component."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one."""
    joined_df = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_find_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter((col("points_down") == 1) & (col("degree") > 1)).isEmpty()
