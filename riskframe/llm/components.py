"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import salted_join
from riskframe.session import materialize


def connected_components(
    pairs: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Given a two-column edge list, map each non-root ``id`` to ``root``, the smallest id in its component.

    Neighbours are aggregated to their minimum rather than collected, so nodes may have any degree.
    ``store`` persists each iteration's edges to shared storage.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = store(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        large_star = salted_join(
            edges, _min_neighbours(edges).toDF("low", "least"), ["low"], "left"
        )
        edges = store(
            large_star.select("high", F.coalesce("least", "low").alias("low"))
        )
        small_star = salted_join(edges, _min_neighbours(edges), ["high"], "inner")
        edges = store(
            small_star.selectExpr(
                "IF(low = least, high, low) AS high", "least AS low"
            ).distinct()
        )
    return edges.toDF("id", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller id has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, links_down)")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("links_down").alias("links_down"), F.count("*").alias("degree")
    )
    return degrees.where("links_down AND degree > 1").count() == 0
