import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators import quantiles
from riskframe.operators.quantiles import exact_quantiles

N_ROWS = 3000
RNG = np.random.default_rng(7)
COLUMNS = np.array(
    [
        RNG.normal(size=N_ROWS),
        RNG.standard_cauchy(N_ROWS) ** 9,
        1 + RNG.integers(0, 900, N_ROWS) * 2.0**-52,
        np.where(RNG.random(N_ROWS) < 0.4, -999, RNG.random(N_ROWS)),
        RNG.choice([-np.inf, -1e308, -0.0, 0.0, 5e-324, np.inf, np.nan], N_ROWS),
        np.where(np.arange(N_ROWS) < 3, np.arange(N_ROWS), np.nan),
        np.full(N_ROWS, 4.0),
        np.full(N_ROWS, np.nan),
    ]
)


def compute_expected_quantiles(column, n_quantiles):
    values = np.sort(column[~np.isnan(column)]).tolist()
    return sorted(
        {
            values[math.ceil(k * len(values) / n_quantiles) - 1]
            for k in range(1, n_quantiles + 1)
            if values
        }
    )


@pytest.fixture(scope="module")
def vectors(spark):
    return (
        spark.createDataFrame(pa.table({"features": list(COLUMNS.T)}))
        .repartition(3)
        .cache()
    )


@pytest.mark.parametrize(
    ("sorted_values", "n_parts"), [(N_ROWS, 255), (0, 255), (500, 7)]
)
def test_bucket_counting_and_sorting_return_same_quantiles(
    vectors, monkeypatch, sorted_values, n_parts
):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)
    actual = exact_quantiles(vectors, len(COLUMNS), n_parts)
    assert [values.tolist() for values in actual] == [
        compute_expected_quantiles(column, n_parts) for column in COLUMNS
    ]


def test_empty_table_has_no_quantiles(vectors):
    assert [
        len(values) for values in exact_quantiles(vectors.limit(0), len(COLUMNS), 4)
    ] == [0] * len(COLUMNS)


def test_task_emits_one_bucket_count_row_per_feature_across_batches():
    search = quantiles._QuantileSearch.of(
        np.array([-np.inf]), np.array([np.inf]), 10**9, None
    )
    batches = pa.table({"features": list(COLUMNS.T)}).to_batches(100)
    assert (
        sum(
            map(
                len,
                quantiles._compute_bucket_counts(
                    dict.fromkeys(range(4), search), iter(batches)
                ),
            )
        )
        == 4
    )


def test_counts_are_aggregated_across_batches_and_task_groups(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 500)
    monkeypatch.setattr(quantiles, "FAN_IN", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        actual = exact_quantiles(vectors, len(COLUMNS), 7)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [values.tolist() for values in actual] == [
        compute_expected_quantiles(column, 7) for column in COLUMNS
    ]
