"""Quantile binning of features, computed once before training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.model.forest import Forest
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.vectors import (
    to_feature_matrix,
    map_vectors,
    to_single_precision,
)
from riskframe.training.growth import MISSING_BIN, log_loss_derivatives
from riskframe.training.settings import MAX_BINS


@dataclass(frozen=True, eq=False)
class Binning:
    """Ascending upper bin edges for each feature. Bin 0 holds missing values, and bin k ends at edge k."""

    edges: Sequence[np.ndarray]

    @classmethod
    def exact(
        cls, vectors: DataFrame, n_features: int, max_bins: int = MAX_BINS
    ) -> Binning:
        """Compute exact quantile edges at ranks ``ceil(k * m / max_bins)`` of each feature's ``m`` values.

        Unlike approximate quantiles, these do not depend on partitioning, so training is reproducible.
        """
        return cls(exact_quantiles(vectors, n_features, max_bins))

    @classmethod
    def tolerant(cls, vectors: DataFrame, n_features: int) -> Binning:
        """Compute exact edges in single precision and shift each to the upper bound of its rounding interval.

        Floating-point averages can differ in the last digit between runs. If an edge fell exactly on such a
        value, the same applicant could land on different sides of a split in training and scoring.
        """
        edges = cls.exact(to_single_precision(vectors), n_features).edges
        return cls(
            [
                (edge + np.nextafter(edge.astype(np.float32), np.float32(np.inf))) / 2
                for edge in edges
            ]
        )

    @classmethod
    def of_thresholds(cls, forest: Forest, n_features: int) -> Binning:
        """Build bin edges from a forest's distinct split thresholds."""
        feature_indices = forest.nodes["place"]
        thresholds = forest.nodes["threshold"]
        return cls(
            [
                np.unique(thresholds[feature_indices == idx]).astype(np.float64)
                for idx in range(n_features)
            ]
        )

    def bin_numbers(self, columns: np.ndarray) -> np.ndarray:
        """Map a features-by-rows matrix to bin indices. Values above the last edge go to an overflow bin."""
        bins = np.empty(columns.shape, np.int32)
        for feature_idx, edges in enumerate(self.edges):
            bins[feature_idx] = np.searchsorted(edges, columns[feature_idx]) + 1
        bins[np.isnan(columns)] = MISSING_BIN
        return bins

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``bins``."""
        return map_vectors(
            vectors, lambda columns, _: self.bin_numbers(columns), "bins array<int>"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per edge, with columns ``place`` (feature index), ``bin_no`` and ``upper_edge``."""
        edge_counts = [len(edges) for edges in self.edges]
        columns = {
            "place": np.repeat(
                np.arange(len(edge_counts), dtype=np.int32), edge_counts
            ),
            "bin_no": np.concatenate(
                [np.arange(1, n_edges + 1, dtype=np.int32) for n_edges in edge_counts]
            ),
            "upper_edge": np.concatenate(self.edges),
        }
        return spark.createDataFrame(pa.table(columns))


def gradient_histogram(
    vectors: DataFrame, label: str, model: Forest, binning: Binning
) -> DataFrame:
    """Return the row count and the model's gradient and hessian sums for each feature's non-empty bins."""
    sizes = [len(edges) + 2 for edges in binning.edges]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = [np.zeros((3, size)) for size in sizes]
        for batch in batches:
            columns = to_feature_matrix(batch)
            derivatives = log_loss_derivatives(
                model.margins(columns), batch.column(label).to_numpy()
            )
            for histogram, bins, size in zip(
                histograms, binning.bin_numbers(columns), sizes, strict=True
            ):
                histogram += [
                    np.bincount(bins, weights, size) for weights in (None, *derivatives)
                ]
        feature_indices = np.repeat(range(len(sizes)), sizes)
        bin_nos = np.concatenate([range(size) for size in sizes])
        arrays = [
            feature_indices.astype(np.int32),
            bin_nos.astype(np.int32),
            *np.hstack(histograms),
        ]
        yield pa.record_batch(arrays, ["place", "bin_no", "n", "gradient", "hessian"])

    partials = vectors.mapInArrow(
        aggregate_partition,
        "place int, bin_no int, n double, gradient double, hessian double",
    )
    return (
        partials.where("n > 0")
        .groupBy("place", "bin_no")
        .agg(
            F.expr("sum(CAST(n AS BIGINT)) AS n_rows"),
            F.expr("sum(gradient) AS sum_gradient"),
            F.expr("sum(hessian) AS sum_hessian"),
        )
    )
