"""Brute-force reference implementations used to verify the library's results."""

import hashlib
import math
import statistics
from collections import defaultdict

import numpy as np


def ranks(texts):
    categories = sorted({"nan" if text is None else text for text in texts})
    return [categories.index("nan" if text is None else text) for text in texts]


def compute_summary_stats(values):
    values = [value for value in values if value is not None and not math.isnan(value)]
    if not values:
        return [None, 0, None, None]
    return [
        statistics.fmean(values),
        len(values),
        float(statistics.median(values)),
        float(max(values)),
    ]


def profile(rows, n_keys):
    """Compute summary statistics for numeric rows, grouped by their first ``n_keys`` fields."""
    groups = defaultdict(list)
    for row in rows:
        if None not in row[:n_keys]:
            groups[row[:n_keys]].append(row[n_keys:])
    return [
        (
            *key,
            *(
                value
                for column in zip(*group)
                for value in compute_summary_stats(column)
            ),
        )
        for key, group in groups.items()
    ]


def nested_profile(rows):
    """Average per-loan statistics by applicant. Each row holds a loan key, an applicant key and numeric values."""
    groups = defaultdict(list)
    for _, applicant, *loan_stats in profile(rows, 2):
        groups[applicant].append(loan_stats)
    return [
        (key, *(compute_summary_stats(column)[0] for column in zip(*group)))
        for key, group in groups.items()
    ]


def folds(keys, n_folds=5):
    shuffled = sorted(
        keys, key=lambda key: hashlib.md5(f"123456:{key}".encode()).hexdigest()
    )
    return {
        key: fold
        for fold, fold_keys in enumerate(np.array_split(shuffled, n_folds), 1)
        for key in fold_keys.tolist()
    }


def edges(column):
    values = np.sort(column[~np.isnan(column)])
    return (
        sorted({values[math.ceil(k * len(values) / 255) - 1] for k in range(1, 256)})
        if len(values)
        else []
    )


def grow_tree(matrix, gradients, hessians, settings):
    """Grow a tree best-first, evaluating every threshold on the raw rows. Return the splits and leaves."""
    thresholds = [edges(column) for column in matrix.T]

    def soft_threshold(rows):
        gradient_sum = gradients[rows].sum()
        return np.sign(gradient_sum) * max(abs(gradient_sum) - settings.l1, 0)

    def compute_leaf_gain(rows):
        return soft_threshold(rows) ** 2 / (hessians[rows].sum() + settings.l2)

    def is_valid_leaf(rows):
        return (
            len(rows) >= settings.min_leaf_rows
            and hessians[rows].sum() >= settings.min_leaf_hessian
        )

    def iter_candidate_splits(node, rows):
        if node >= 2**settings.max_depth:
            return
        parent_gain = compute_leaf_gain(rows)
        for feature_index, column in enumerate(matrix[rows].T):
            for threshold in thresholds[feature_index]:
                for missing_left in (False, True):
                    goes_left = (column <= threshold) | (
                        np.isnan(column) & missing_left
                    )
                    left, right = rows[goes_left], rows[~goes_left]
                    if is_valid_leaf(left) and is_valid_leaf(right):
                        gain = (
                            compute_leaf_gain(left)
                            + compute_leaf_gain(right)
                            - parent_gain
                        )
                        if gain > settings.min_gain:
                            yield gain, node, (
                                feature_index,
                                threshold,
                                missing_left,
                            ), left, right

    def select_best(candidates):
        max_gain = max((candidate[0] for candidate in candidates), default=None)
        return [
            candidate for candidate in candidates if candidate[0] >= max_gain - 1e-9
        ][:1]

    leaves, splits = {1: np.arange(len(matrix))}, {}
    best_splits = {1: select_best(list(iter_candidate_splits(1, leaves[1])))}
    while len(leaves) < settings.max_leaves and any(best_splits.values()):
        node_order = sorted(
            best_splits,
            key=lambda node: (
                node / 2 ** node.bit_length() if settings.leftmost_first else node
            ),
        )
        ((_, node, splits[node], *child_rows),) = select_best(
            [candidate for node in node_order for candidate in best_splits[node]]
        )
        del leaves[node], best_splits[node]
        for child, rows in zip((2 * node, 2 * node + 1), child_rows):
            leaves[child], best_splits[child] = rows, select_best(
                list(iter_candidate_splits(child, rows))
            )
    leaf_values = {
        node: -settings.learning_rate
        * soft_threshold(rows)
        / (hessians[rows].sum() + settings.l2)
        for node, rows in leaves.items()
    }
    return splits, {node: (leaves[node], value) for node, value in leaf_values.items()}


def boost(matrix, labels, settings):
    """Train a boosted model and return its trees and each row's final predicted probability."""
    margins = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    trees = []
    for _ in range(settings.rounds):
        p = 1 / (1 + np.exp(-margins))
        trees.append(grow_tree(matrix, p - labels, p * (1 - p), settings))
        for rows, value in trees[-1][1].values():
            margins[rows] += value
    return trees, 1 / (1 + np.exp(-margins))


def split_record(text):
    """Parse an RFC 4180 record character by character. Return its fields, or None if the quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields
