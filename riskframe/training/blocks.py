"""Cached blocks of binned training rows, and distributed histogram aggregation over them.

Each pass handles requests for many tree nodes across multiple models. Every task builds a partial
histogram per node; these are shuffled by node and merged, using tree aggregation when there are many tasks.
Empty bins are never shuffled, and only node statistics and splits are collected to the driver. Large passes
persist their histograms to shared storage, so a later pass only needs to scan the smaller of two children.

Bins are written and cached once. Margins and derivatives change during training and are stored in narrow
tables co-partitioned with the bins, so joins never shuffle the bins.

For a small node, the rows take less space than the partial histograms would. As in PLANET
(Panda et al. 2009), those rows are shuffled instead, and the reducer explores several levels of the
subtree locally. Both strategies produce the same tree.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.model.forest import Forest
from riskframe.operators.folds import FOLD
from riskframe.operators.vectors import FEATURES, to_feature_matrix, non_feature_columns
from riskframe.sources.folders import ScratchFolder
from riskframe.training import growth
from riskframe.training.binning import Binning
from riskframe.training.growth import Split, NodeStats, Tree
from riskframe.training.settings import BoostingSettings

# Maximum number of partial results that one task merges per node.
FAN_IN = 64
# Up to this many rows per task, scanning both children of each node is cheaper than persisting parent histograms.
REREAD_ROWS = 2**18
# Histograms have a high fixed cost, so a task takes up to ROWS_PER_TASK rows and aggregates SUMMED_ROWS at a time.
ROWS_PER_TASK = 2**19
SUMMED_ROWS = 2**16

_FIXED_TYPES = {
    "bins": np.uint8,
    "labels": np.int8,
    "folds": np.int32,
    "hashes": np.uint64,
}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in (*_FIXED_TYPES, "state"))
_BLOCK_KEY = ["task", "block"]
# Each block is a multi-megabyte row, whereas Parquet's defaults are tuned for small rows.
_BLOCK_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**24,
}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTIAL_SCHEMA = "request int, payload binary"
_RESULT_SCHEMA = (
    f"{_PARTIAL_SCHEMA}, model long, node long, totals array<double>, splits string"
)


class Block(NamedTuple):
    """A few thousand rows. ``bins`` is features by rows; ``state`` holds margins or derivatives, models by rows."""

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    hashes: np.ndarray
    state: np.ndarray


@dataclass(frozen=True, eq=False)
class ModelState:
    """Model state sent to executors. ``recent`` holds the trees not yet included in the stored margins.

    ``stored_places`` lists the indices of the features stored in the blocks, in ascending order.
    """

    number: int
    held_out: int | None
    settings: BoostingSettings
    recent: Sequence[Tree]
    stored_places: Sequence[int]

    def bins_by_place(self, block: Block) -> dict[int, np.ndarray]:
        """Return each stored feature's bins, keyed by feature index."""
        return dict(zip(self.stored_places, block.bins, strict=True))

    def margins(self, block: Block) -> np.ndarray:
        """Return the block's stored margins plus the contributions of the recent trees."""
        margins = block.state[self.number].copy()
        row_indices = np.arange(len(block.labels))
        bins = self.bins_by_place(block)
        for tree in self.recent:
            leaf_values = tree.leaf_values(self.settings)
            for leaf, leaf_rows in growth.assign_rows_to_leaves(
                bins, row_indices, tree.splits
            ).items():
                margins[leaf_rows] += leaf_values[leaf]
        return margins


@dataclass(frozen=True, eq=False)
class PartialTree:
    """A tree being grown on feature indices ``places``. ``draw`` is a random odd hash multiplier for row sampling."""

    model: ModelState
    places: np.ndarray
    draw: np.uint64
    splits: Mapping[int, Split]

    def training_rows(self, block: Block) -> np.ndarray:
        """Return the indices of the block's rows sampled for this tree, excluding the held-out fold."""
        mask = np.ones(len(block.labels), bool)
        if self.model.settings.row_fraction < 1:
            mask &= (
                block.hashes * self.draw
            ) / 2.0**64 <= self.model.settings.row_fraction
        if self.model.held_out is not None:
            mask &= block.folds != self.model.held_out
        return np.flatnonzero(mask)

    @property
    def row_type(self) -> np.dtype:
        """The structured dtype used to shuffle a small node's rows."""
        return np.dtype(
            [("derivatives", complex), ("bins", np.uint8, (len(self.places),))]
        )


class NodeRequest(NamedTuple):
    """A request for a leaf's best split. A nonzero ``look_ahead`` split budget shuffles rows instead of histograms.

    If ``parent_folder`` points to the parent's histogram, the sibling is also evaluated and counted in ``n_rows``.
    """

    tree: PartialTree
    node: int
    n_rows: float
    look_ahead: int
    parent_folder: str | None = None


class NodeResult(NamedTuple):
    """A leaf's statistics, the best split (or None) of each evaluated node, and each persisted histogram's path."""

    totals: NodeStats
    splits: Mapping[int, Split | None]
    folders: Mapping[int, str]


class BlockTable:
    """Binned rows with one margin per model, written to shared storage and cached from there.

    If an executor is lost, only its cached partitions need to be reloaded.
    """

    def __init__(
        self,
        vectors: DataFrame,
        label: str,
        binning: Binning,
        places: Sequence[int],
        starts: Sequence[float | Forest],
        n_rows: int,
    ):
        """Bin and store the features at indices ``places``. ``n_rows`` is an upper bound on the row count.

        Each model is initialized with a constant margin or the margins of an existing forest.
        """
        # Quantize derivatives so that any sum of up to ``n_rows`` values is exact. This makes sums
        # independent of aggregation order, so the same rows always produce the same trees.
        self._grid = 2.0 ** (52 - n_rows.bit_length())
        hash_cols = ", ".join(
            [*non_feature_columns(vectors), f"CAST({FEATURES} AS ARRAY<FLOAT>)"]
        )
        rows = vectors.selectExpr(
            FEATURES,
            f"CAST({quote_identifier(label)} AS INT)",
            FOLD,
            f"xxhash64({hash_cols})",
        )
        blocks = rows.mapInArrow(
            partial(_to_blocks, binning, places, starts), _BLOCK_SCHEMA
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        max_tasks = parallelism * math.ceil(n_rows / (parallelism * ROWS_PER_TASK))
        # The low bits of a block ID are its index within the partition; use them to assign tasks round-robin.
        task_expr = f"CAST((task + (block & {2**32 - 1})) % {max_tasks} AS INT)"
        indexed = blocks.selectExpr(
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS block",
            "*",
        )
        self._folders: list[ScratchFolder] = []
        stored = self._write(indexed.withColumn("task", F.expr(task_expr)))
        self._n_tasks = stored.agg(F.max("task")).first()[0] + 1
        self._bins, self._margins = self._cache(stored.drop("state")), self._cache(
            stored.select(*_BLOCK_KEY, "state")
        )

    def store_margins(self, models: Sequence[ModelState]) -> None:
        """Update the margins with each model's recent trees and persist them."""
        stale_margins = self._margins
        margins_col = _build_state_column(
            lambda block: [model.margins(block) for model in models]
        )
        self._margins = self._cache(
            self._write(self._with_bins(stale_margins).select(*_BLOCK_KEY, margins_col))
        )
        stale_margins.unpersist()
        if len(self._folders) > 2:
            self._folders.pop(1).discard()

    @contextmanager
    def next_trees(
        self, models: Sequence[ModelState], single_pass: bool
    ) -> Iterator[Callable[[Sequence[NodeRequest]], list[NodeResult]]]:
        """Yield a function that evaluates node requests for the models' next trees, scanning the blocks once per call.

        Derivatives are computed once and cached, unless only a single pass is expected.
        """
        derive = partial(_derivatives, models, self._grid)
        with_margins = self._with_bins(self._margins)
        spark = with_margins.sparkSession
        with ScratchFolder(spark, "histograms") as scratch, _limit_arrow_batch_size(
            spark
        ):
            if single_pass:
                yield partial(self._aggregate, with_margins, derive, scratch)
                return
            derivatives = self._cache(
                with_margins.select(*_BLOCK_KEY, _build_state_column(derive))
            )
            try:
                yield partial(
                    self._aggregate, self._with_bins(derivatives), None, scratch
                )
            finally:
                derivatives.unpersist()

    def close(self) -> None:
        """Unpersist the cached DataFrames and delete the stored blocks."""
        for cached_df in (self._bins, self._margins):
            cached_df.unpersist()
        for folder in self._folders:
            folder.discard()

    def _aggregate(
        self,
        blocks: DataFrame,
        derive: Callable[[Block], np.ndarray] | None,
        scratch: ScratchFolder,
        requests: Sequence[NodeRequest],
    ) -> list[NodeResult]:
        partials = blocks.drop(*_BLOCK_KEY).mapInArrow(
            partial(_summarize, requests, derive), _PARTIAL_SCHEMA
        )
        n_partials = self._n_tasks
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            salted = partials.withColumn(
                "team", F.spark_partition_id() % n_partials
            ).groupBy("request", "team")
            partials = salted.applyInArrow(
                lambda group: _merge_partials(requests, group), _PARTIAL_SCHEMA
            )

        spark = partials.sparkSession
        is_large = (
            sum(request.n_rows for request in requests) > REREAD_ROWS * self._n_tasks
        )
        n_reducers = min(len(requests), spark.sparkContext.defaultParallelism)
        per_node = (
            _with_parent_histograms(partials, requests)
            .repartitionById(n_reducers, "request")
            .groupBy("request")
        )
        results = per_node.applyInArrow(
            lambda group: _compute_node_results(requests, is_large, group),
            _RESULT_SCHEMA,
        )
        output_path = f"{scratch.path}/{uuid.uuid4().hex}"
        if is_large:
            results.write.options(**_BLOCK_OPTIONS).parquet(output_path)
            results = spark.read.schema(_RESULT_SCHEMA).parquet(output_path)

        stats = {}
        splits = defaultdict(dict)
        paths = defaultdict(dict)
        for row in results.drop("payload").collect():
            stats[row.request, row.node] = NodeStats(*row.totals)
            splits[row.request] |= growth.splits_from_json(row.splits)
            if is_large:
                paths[row.request][row.node] = output_path
        return [
            NodeResult(stats[idx, request.node], splits[idx], paths[idx])
            for idx, request in enumerate(requests)
        ]

    def _write(self, blocks: DataFrame) -> DataFrame:
        self._folders.append(folder := ScratchFolder(blocks.sparkSession, "blocks"))
        blocks.write.options(**_BLOCK_OPTIONS).parquet(folder.path)
        return blocks.sparkSession.read.schema(blocks.schema).parquet(folder.path)

    def _cache(self, df: DataFrame) -> DataFrame:
        """Repartition by task and cache eagerly, so the planner knows the partitioning and avoids a shuffle."""
        cached_df = df.repartitionById(self._n_tasks, "task").cache()
        cached_df.write.format("noop").mode("append").save()
        return cached_df

    def _with_bins(self, state: DataFrame) -> DataFrame:
        return self._bins.join(state.hint("shuffle_hash"), _BLOCK_KEY)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for this thread's jobs so blocks stream to Python as they are read.

    By default, a task buffers 64 MB per batch while its Python worker is idle. A session-level limit takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_CONF)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, "1m")
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _unpack_blocks(columns: Sequence[pa.Array], state_dtype: type) -> Iterator[Block]:
    for values in zip(*columns):
        dtypes = (*_FIXED_TYPES.values(), state_dtype)
        block = Block(
            *(
                np.frombuffer(value.as_buffer(), dtype)
                for value, dtype in zip(values, dtypes, strict=True)
            )
        )
        shape = (-1, len(block.labels))
        yield block._replace(
            bins=block.bins.reshape(shape), state=block.state.reshape(shape)
        )


def _coalesce_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate consecutive blocks until they reach ``SUMMED_ROWS`` rows or the input is exhausted."""
    for first in blocks:
        buffered, n_rows = [first], len(first.labels)
        while n_rows < SUMMED_ROWS and (block := next(blocks, None)):
            buffered.append(block)
            n_rows += len(block.labels)
        yield Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*buffered)))


def _to_blocks(
    binning: Binning,
    places: Sequence[int],
    starts: Sequence[float | Forest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    binner = Binning([binning.edges[feature_idx] for feature_idx in places])
    for batch in batches:
        matrix = to_feature_matrix(batch)
        fixed = [
            binner.bin_numbers(matrix.take(places, axis=0)),
            *(column.to_numpy() for column in batch.columns[1:]),
        ]
        margins = [
            np.full(len(batch), start) if np.isscalar(start) else start.margins(matrix)
            for start in starts
        ]
        arrays = [
            *(
                values.astype(dtype)
                for values, dtype in zip(fixed, _FIXED_TYPES.values())
            ),
            np.array(margins),
        ]
        yield pa.record_batch(
            [[values.tobytes()] for values in arrays], [*_FIXED_TYPES, "state"]
        )


def _build_state_column(
    compute_state: Callable[[Block], Sequence[np.ndarray]],
) -> Column:
    """Build a new ``state`` column by applying ``compute_state`` to each block, whose state must hold margins."""

    @F.arrow_udf("binary")
    def state_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(compute_state(block)).tobytes()
                for block in _unpack_blocks(columns, float)
            ],
            pa.binary(),
        )

    return state_udf(*_FIXED_TYPES, "state").alias("state")


def _derivatives(models: Sequence[ModelState], grid: float, block: Block) -> np.ndarray:
    margins = np.array([model.margins(block) for model in models])
    gradients, hessians = growth.log_loss_derivatives(margins, block.labels)
    return np.rint(gradients * grid) / grid + 1j * (np.rint(hessians * grid) / grid)


def _summarize(
    requests: Sequence[NodeRequest],
    derive: Callable[[Block], np.ndarray] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial result for each request: a histogram, or the rows of a small node.

    The blocks hold either derivatives or margins, which ``derive`` converts to derivatives.
    """
    requests_by_tree = defaultdict(list)
    for request_idx, request in enumerate(requests):
        requests_by_tree[request.tree].append((request_idx, request))

    histograms = defaultdict(float)
    row_buffers = defaultdict(bytearray)
    blocks = (
        block
        for batch in batches
        for block in _unpack_blocks(batch.columns, float if derive else complex)
    )
    for block in _coalesce_blocks(blocks):
        derivatives_by_model = derive(block) if derive else block.state
        for tree, tree_requests in requests_by_tree.items():
            derivatives, bins_by_feature = derivatives_by_model[
                tree.model.number
            ], tree.model.bins_by_place(block)
            rows_by_leaf = growth.assign_rows_to_leaves(
                bins_by_feature, tree.training_rows(block), tree.splits
            )
            sampled_columns = [
                bins_by_feature[feature_idx] for feature_idx in tree.places.tolist()
            ]
            for request_idx, request in tree_requests:
                node_rows = rows_by_leaf[request.node]
                bins = np.empty((len(sampled_columns), len(node_rows)), np.uint8)
                for column, out_bins in zip(sampled_columns, bins):
                    # Row indices are always in range, and clipping is faster than bounds checking.
                    column.take(node_rows, out=out_bins, mode="clip")
                if request.look_ahead:
                    records = np.empty(len(node_rows), tree.row_type)
                    records["derivatives"], records["bins"] = (
                        derivatives[node_rows],
                        bins.T,
                    )
                    row_buffers[request_idx] += records.tobytes()
                else:
                    histograms[request_idx] += growth.build_histogram(
                        bins, derivatives[node_rows]
                    )
    for request_idx, payload in (
        {idx: growth.serialize_histogram(hist) for idx, hist in histograms.items()}
        | row_buffers
    ).items():
        yield pa.record_batch(_build_payload_columns(request_idx, bytes(payload)))


def _merge_partials(requests: Sequence[NodeRequest], partials: pa.Table) -> pa.Table:
    idx = partials["request"][0].as_py()
    merged = _merge_histograms(requests[idx], partials)
    return pa.table(
        _build_payload_columns(
            idx,
            (
                merged.tobytes()
                if requests[idx].look_ahead
                else growth.serialize_histogram(merged)
            ),
        )
    )


def _with_parent_histograms(
    partials: DataFrame, requests: Sequence[NodeRequest]
) -> DataFrame:
    """Union the partial results with the requests' persisted parent histograms, flagged by ``is_parent``."""
    partials = partials.withColumn("is_parent", F.lit(False))
    with_parent = {
        idx: request for idx, request in enumerate(requests) if request.parent_folder
    }
    if not with_parent:
        return partials
    paths = {request.parent_folder for request in with_parent.values()}
    map_args = ", ".join(
        f"'{tree.model.number}:{node // 2}', {idx}"
        for idx, (tree, node, *_) in with_parent.items()
    )
    parent_histograms = partials.sparkSession.read.schema(_RESULT_SCHEMA).parquet(
        *paths
    )
    request_expr = (
        f"try_element_at(map({map_args}), concat(model, ':', node)) AS request"
    )
    return partials.union(
        parent_histograms.selectExpr(request_expr, "payload", "true").where(
            "request IS NOT NULL"
        )
    )


def _compute_node_results(
    requests: Sequence[NodeRequest], include_histograms: bool, partials: pa.Table
) -> pa.Table:
    """Return a row for the requested node and, if the parent is stored, for its sibling via histogram subtraction."""
    request_idx = partials["request"][0].as_py()
    is_parent = partials["is_parent"].to_numpy()
    tree, node, _, look_ahead, parent_folder = requests[request_idx]
    merged = _merge_histograms(requests[request_idx], partials.filter(~is_parent))
    settings = tree.model.settings
    if look_ahead:
        bins = np.ascontiguousarray(merged["bins"].T)
        derivatives = merged["derivatives"].copy()
        hist, splits = growth.explore_subtree(
            node, bins, derivatives, tree.places, look_ahead, settings
        )
    else:
        hist, splits = merged, {
            node: growth.find_best_split(merged, tree.places, settings)
        }
    results = [(node, hist, splits)]
    if parent_folder:
        sibling_hist = (
            growth.deserialize_histogram(
                partials.filter(is_parent)["payload"][0].as_py()
            )
            - hist
        )
        results.append(
            (
                node ^ 1,
                sibling_hist,
                {node ^ 1: growth.find_best_split(sibling_hist, tree.places, settings)},
            )
        )
    return pa.concat_tables(
        pa.table(
            _build_payload_columns(
                request_idx,
                growth.serialize_histogram(hist) if include_histograms else b"",
            )
            | {"model": [tree.model.number], "node": [node]}
            | {
                "totals": [list(growth.compute_node_stats(hist))],
                "splits": [growth.splits_to_json(splits)],
            }
        )
        for node, hist, splits in results
    )


def _merge_histograms(request: NodeRequest, partials: pa.Table) -> np.ndarray:
    payloads = (payload.as_py() for payload in partials["payload"])
    if request.look_ahead:
        return np.frombuffer(b"".join(payloads), request.tree.row_type)
    return sum(map(growth.deserialize_histogram, payloads))


def _build_payload_columns(request_idx: int, payload: bytes) -> dict[str, pa.Array]:
    return {
        "request": pa.array([request_idx], pa.int32()),
        "payload": pa.array([payload], pa.binary()),
    }
