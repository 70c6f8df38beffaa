"""Convert models to and from PMML 4.4, an interchange format for scoring engines.

The document describes a sum of regression trees with the outputs ``margin`` and ``probability``. Its
inputs are the named features, already encoded and imputed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from xml.etree.ElementTree import Element, SubElement, fromstring, tostring

import numpy as np
import pandas as pd

from riskframe.model.forest import LEAF, NODE_COLUMNS, Forest

_NAMESPACE = "http://www.dmg.org/PMML-4_4"
_NUMERIC_FIELD_ATTRIBUTES = {"optype": "continuous", "dataType": "double"}
_LOGISTIC = (
    '<Apply function="/"><Constant>1.0</Constant><Apply function="+"><Constant>1.0</Constant>'
    '<Apply function="exp"><Apply function="*"><Constant>-1.0</Constant><FieldRef field="margin"/></Apply></Apply>'
    "</Apply></Apply>"
)


def to_pmml(model: Forest, feature_names: Sequence[str]) -> str:
    """Serialize a single-fold model to PMML, preserving full numeric precision."""
    model.require_single_fold()
    document = Element("PMML", xmlns=_NAMESPACE, version="4.4")
    SubElement(
        document, "Header", description=f"Boosted-tree model of {model.n_trees} trees"
    )
    SubElement(document, "DataDictionary").extend(
        [
            Element("DataField", _NUMERIC_FIELD_ATTRIBUTES, name=name)
            for name in feature_names
        ]
    )

    ensemble = _add_model_element(document, "MiningModel", feature_names)
    output = SubElement(ensemble, "Output")
    SubElement(
        output,
        "OutputField",
        _NUMERIC_FIELD_ATTRIBUTES,
        name="margin",
        feature="predictedValue",
    )
    probability = SubElement(
        output,
        "OutputField",
        _NUMERIC_FIELD_ATTRIBUTES,
        name="probability",
        feature="transformedValue",
    )
    probability.append(fromstring(_LOGISTIC))

    segments = SubElement(ensemble, "Segmentation", multipleModelMethod="sum")
    for tree in model.trees():
        segment = SubElement(segments, "Segment", id=str(tree[0]["tree_no"]))
        segment.tail = "\n"
        SubElement(segment, "True")
        used_features = [
            feature_names[index] for index in np.unique(tree["place"]) if index != LEAF
        ]
        tree_model = _add_model_element(
            segment, "TreeModel", used_features, missingValueStrategy="defaultChild"
        )
        tree_model.append(_build_node_element(tree, 0, Element("True"), feature_names))
    return tostring(document, encoding="unicode")


def from_pmml(text: str, feature_names: Sequence[str]) -> Forest:
    """Parse a document written by ``to_pmml`` into a forest, using ``feature_names`` as the vector order."""
    rows = [
        row
        for segment in fromstring(text).iter(_qualified_tag("Segment"))
        for row in _parse_node_rows(segment)
    ]
    return Forest.from_frame(pd.DataFrame(rows, columns=NODE_COLUMNS), feature_names)


def _add_model_element(
    parent: Element, tag: str, feature_names: Iterable[str], **attributes: str
) -> Element:
    model = SubElement(parent, tag, attributes, functionName="regression")
    SubElement(model, "MiningSchema").extend(
        [Element("MiningField", name=name) for name in feature_names]
    )
    return model


def _build_node_element(
    tree: np.ndarray, index: int, predicate: Element, feature_names: Sequence[str]
) -> Element:
    """Build a ``Node`` element and its subtree. In PMML, each node holds the predicate that selects it."""
    record = tree[index]
    node = Element("Node", id=str(record["node_no"]))
    node.append(predicate)
    if record["place"] == LEAF:
        node.set("score", repr(float(record["leaf_value"])))
        return node
    node.set(
        "defaultChild",
        str(tree[record["left" if record["missing_left"] else "right"]]["node_no"]),
    )
    split = {
        "field": feature_names[record["place"]],
        "value": repr(float(record["threshold"])),
    }
    for side, operator in (("left", "lessOrEqual"), ("right", "greaterThan")):
        node.append(
            _build_node_element(
                tree,
                record[side],
                Element("SimplePredicate", split, operator=operator),
                feature_names,
            )
        )
    return node


def _parse_node_rows(segment: Element) -> Iterator[tuple]:
    for node in segment.iter(_qualified_tag("Node")):
        key = (1, int(segment.get("id")), int(node.get("id")))
        if children := node.findall(_qualified_tag("Node")):
            predicate = children[0].find(_qualified_tag("SimplePredicate"))
            left, right = (int(child.get("id")) for child in children)
            missing_left = int(node.get("defaultChild")) == left
            yield *key, False, predicate.get("field"), float(
                predicate.get("value")
            ), missing_left, left, right, 0.0
        else:
            yield *key, True, "", 0.0, False, -1, -1, float(node.get("score"))


def _qualified_tag(name: str) -> str:
    return f"{{{_NAMESPACE}}}{name}"
