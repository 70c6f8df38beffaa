"""Check that the number of histograms built during training depends on the data, not its partitioning."""

import numpy as np

from riskframe.training import blocks, growth
from riskframe.training.binning import Binning
from riskframe.training.boosting import Booster, ModelSpec, fit_models
from riskframe.training.settings import BoostingSettings
from tests import samples


def test_small_partitions_are_aggregated_by_one_task_per_core(spark, monkeypatch):
    matrix, labels = samples.generate_labelled_matrix(600)
    df = samples.create_vectors_df(spark, matrix, labels)
    n_cores = spark.sparkContext.defaultParallelism
    binning = Binning.exact(df, matrix.shape[1])
    specs = [ModelSpec(BoostingSettings(rounds=1, max_leaves=2))]
    (expected,) = fit_models(df, "target", binning, specs)
    n_tasks = spark.sparkContext.accumulator(0)
    summarize = blocks._summarize

    def summarize_spy(*args):
        n_tasks.add(1)
        return summarize(*args)

    monkeypatch.setattr("riskframe.training.frontier.SMALL_NODE_ROWS", 0)
    monkeypatch.setattr(blocks, "_summarize", summarize_spy)
    (model,) = fit_models(df.repartition(3 * n_cores), "target", binning, specs)
    assert model.trees == expected.trees and n_tasks.value == n_cores


def test_coalescing_blocks_preserves_all_rows(monkeypatch):
    def create_block(rows):
        return blocks.Block(np.array([rows, -rows]), rows, rows, rows, rows[None])

    monkeypatch.setattr(blocks, "SUMMED_ROWS", 5)
    coalesced = blocks._coalesce_blocks(map(create_block, np.arange(14).reshape(7, 2)))
    for actual, rows in zip(coalesced, np.split(np.arange(14), [6, 12]), strict=True):
        assert all(map(np.array_equal, actual, create_block(rows)))


def test_training_pass_prunes_unused_features_and_folds(spark, monkeypatch):
    matrix, labels = samples.generate_labelled_matrix(600)
    df = samples.create_vectors_df(spark, matrix, labels)
    settings = BoostingSettings(
        rounds=2, max_depth=2, min_leaf_rows=15, feature_fraction=1, row_fraction=0.8
    )
    binning = Binning.exact(df, 7)
    specs = [ModelSpec(settings, 3, (3, 1)), ModelSpec(settings, 3, (2, 3))]
    *expected, _ = fit_models(df, "target", binning, [*specs, ModelSpec(settings)])
    n_values = spark.sparkContext.accumulator(0)
    summarize = blocks._summarize

    def summarize_spy(requests, derive, batches):
        batches = list(batches)
        n_values.add(
            sum(len(bins) for batch in batches for bins in batch["bins"].to_pylist())
        )
        return summarize(requests, derive, iter(batches))

    monkeypatch.setattr(blocks, "_summarize", summarize_spy)
    with Booster(df, "target", binning, specs) as booster:
        booster.grow(until=1)
        assert n_values.value == 3 * 400
        assert [model.trees for model in booster.grow()] == [
            model.trees for model in expected
        ]


def test_model_has_no_splits_when_all_rows_are_held_out(spark):
    df = samples.create_vectors_df(spark, *samples.generate_labelled_matrix(30)).where(
        "fold = 1"
    )
    (model,) = fit_models(
        df,
        "target",
        Binning.exact(df, 7),
        [ModelSpec(BoostingSettings(rounds=1), held_out=1)],
    )
    assert model.trees == [((0, 0, 0), {})]


def test_large_blocks_are_sent_in_separate_arrow_batches(spark, monkeypatch):
    sc = spark.sparkContext
    summarize = blocks._summarize
    n_blocks = 2 * max(sc.defaultParallelism, 2)
    n_batches = sc.accumulator(0)
    ids_df = spark.range(n_blocks * 10_000, numPartitions=n_blocks)
    df = ids_df.selectExpr("id % 2 AS target", "array(DOUBLE(id % 2)) AS features")

    def summarize_spy(requests, derive, batches):
        batches = list(batches)
        n_batches.add(len(batches))
        return summarize(requests, derive, iter(batches))

    monkeypatch.setattr(blocks, "_summarize", summarize_spy)
    fit_models(
        df,
        "target",
        Binning([np.array([0.0, 1.0])]),
        [ModelSpec(BoostingSettings(rounds=1, max_leaves=2))] * 16,
    )
    assert n_batches.value == n_blocks
    assert sc.getLocalProperty("spark.sql.execution.arrow.maxBytesPerBatch") is None


def test_sparse_feature_histogram_aggregates_only_non_missing_values(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(1, 256, (3, 1000), np.uint8)
    bins[0, 900:] = bins[1, 100:] = bins[2] = growth.MISSING_BIN
    gradients, hessians = rng.integers(-1000, 1000, (2, 1000)) / 1024
    expected = [
        [np.bincount(column, weights, 256) for column in bins]
        for weights in (None, gradients, hessians)
    ]
    input_sizes, bincount = [], np.bincount

    def bincount_spy(bin_indices, **kwargs):
        input_sizes.append(len(bin_indices))
        return bincount(bin_indices, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    assert np.array_equal(
        growth.build_histogram(bins, gradients + 1j * hessians), expected
    )
    assert input_sizes == [1000, 100, 0]
