"""Export a model as a single SQL statement for scoring without this library.

The portable statement uses only ``CASE``, comparisons, ``+`` and ``exp``. It reads a relation that has
one column per feature, with null for missing values, and adds ``margin`` and ``probability``.

Spark would have to plan and compile every node of that statement, which does not scale beyond a few
hundred trees. The Spark statement instead traverses nodes stored in constant arrays, so its plan size
is independent of the model.
"""

from __future__ import annotations

import math
import re
import textwrap
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskframe.model.forest import LEAF, Forest
from riskframe.operators.vectors import FEATURES

INPUT_RELATION = "model_input"
_INPUT_CLAUSE = re.compile(rf"^  FROM {INPUT_RELATION}$", re.MULTILINE)
_TERMS_PER_SUM = 10


def to_sql(model: Forest, feature_names: Sequence[str], quote: str = "`") -> str:
    """Generate portable SQL for a single-fold model. ``quote`` is the target engine's identifier quote."""
    model.require_single_fold()
    quoted_names = [
        quote + name.replace(quote, 2 * quote) + quote for name in feature_names
    ]
    header = f"Boosted-tree model of {model.n_trees} trees. Columns of {INPUT_RELATION}: {', '.join(feature_names)}"
    return _build_statement(
        header, _nested_sum([_tree_sql(tree, quoted_names) for tree in model.trees()])
    )


def to_spark_sql(model: Forest, feature_names: Sequence[str]) -> str:
    """Generate Spark SQL that reads the ordered feature values from the array column ``features``.

    Each node has three successors: for values at or below its threshold, above it, and missing. A leaf
    is its own successor, so every row can take as many steps as the deepest path requires.
    """
    model.require_single_fold()
    nodes = model.nodes
    node_indices = np.arange(len(model.nodes))
    roots = np.flatnonzero(nodes["node_no"] == 0)
    tree_start = np.repeat(roots, np.diff(roots, append=len(nodes)))
    left, right = (
        np.where(nodes["place"] == LEAF, node_indices, tree_start + nodes[side])
        for side in ("left", "right")
    )
    successors = np.column_stack(
        [left, right, np.where(nodes["missing_left"], left, right)]
    )
    n_steps, level = 1, successors[roots]
    while (nodes["place"][level] != LEAF).any():
        n_steps = n_steps + 1
        level = successors[np.unique(level)]

    value = f"vector[{_array_literal(np.maximum(nodes['place'], 0))}[node]]"
    side = f"coalesce(CAST({value} > {_array_literal(nodes['threshold'])}[node] AS INT), 2)"
    next_node = f"{_array_literal(successors.ravel())}[3 * node + {side}]"
    leaf = f"aggregate(array_repeat(0, {n_steps}), root, (node, step) -> {next_node})"
    margin = f"aggregate({_array_literal(roots)}, 0D, (total, root) -> total + {_array_literal(nodes['leaf_value'])}[{leaf}])"
    # Bind the vector to a variable so it is built once. Spark would otherwise inline its expression into every step.
    margin = f"transform(array({FEATURES}), vector -> {margin})[0]"
    return _build_statement(
        f"Boosted-tree model of {model.n_trees} trees. Features: {', '.join(feature_names)}",
        margin,
    )


def score_with_sql(df: DataFrame, statement: str) -> DataFrame:
    """Run an exported statement with ``df`` as its input relation. No Python runs on the executors."""
    template = _INPUT_CLAUSE.sub(
        "  FROM {rows}", statement.replace("{", "{{").replace("}", "}}")
    )
    return df.sparkSession.sql(template, rows=df)


def _array_literal(values: np.ndarray) -> str:
    """Build an array expression that is parsed as a single string and constant-folded by the optimizer."""
    element_type = "DOUBLE" if values.dtype.kind == "f" else "INT"
    return f"CAST(split('{','.join(map(repr, values.tolist()))}', ',') AS ARRAY<{element_type}>)"


def _build_statement(header: str, margin: str) -> str:
    lines = [
        *textwrap.wrap(
            header,
            100,
            initial_indent="-- ",
            subsequent_indent="-- ",
            break_long_words=False,
        ),
        "SELECT *, 1 / (1 + exp(-margin)) AS probability",
        "FROM (",
        "  SELECT *,",
        f"    {margin} AS margin",
        f"  FROM {INPUT_RELATION}",
        ") AS margins",
    ]
    return "\n".join(lines)


def _tree_sql(tree: np.ndarray, quoted_names: Sequence[str], index: int = 0) -> str:
    """Render a tree as SQL. Comparisons with null are never true, so nulls fall through to the default branch."""
    node, branches = tree[index], []
    while node["place"] != LEAF:
        operator, tested_side, default_side = (
            (">", "right", "left") if node["missing_left"] else ("<=", "left", "right")
        )
        condition = f"{quoted_names[node['place']]} {operator} {_format_double(node['threshold'])}"
        branches.append(
            f"WHEN {condition} THEN {_tree_sql(tree, quoted_names, node[tested_side])}"
        )
        node = tree[node[default_side]]
    leaf = _format_double(node["leaf_value"])
    return f"CASE {' '.join(branches)} ELSE {leaf} END" if branches else leaf


def _format_double(value: float) -> str:
    """Format a double at full precision. The exponent prevents engines from parsing it as a decimal."""
    text = repr(float(value))
    if not math.isfinite(value):
        return f"CAST('{text}' AS DOUBLE)"
    return text if "e" in text else f"{text}e0"


def _nested_sum(terms: Sequence[str]) -> str:
    """Sum the terms in nested groups to keep the parse tree shallow."""
    if len(terms) <= _TERMS_PER_SUM:
        return "\n    + ".join(terms)
    return _nested_sum(
        [
            f"({_nested_sum(terms[start : start + _TERMS_PER_SUM])})"
            for start in range(0, len(terms), _TERMS_PER_SUM)
        ]
    )
