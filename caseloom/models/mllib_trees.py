"""Convert MLlib trees to this library's tree format so they can be stored and scored like any saved model."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml import Model as MLlibModel

from caseloom.models.trees import Split, Tree

# A model's ``toDebugString`` lists its nodes in preorder, with all numbers at full precision.
NODE_PATTERN = re.compile(
    r"If \(feature (?P<slot>\d+) <= (?P<threshold>[^)]+)\)|Predict: (?P<value>\S+)"
)


def _parse_node(
    node: re.Match,
    remaining_nodes: Iterator[re.Match],
    slots: Sequence[Split],
    tree: Tree,
) -> int:
    """Add a node and its descendants to ``tree``. Return its split index, or a negative reference for a leaf."""
    if node["value"]:
        tree.leaf_values.append(float(node["value"]))
        return -len(tree.leaf_values)
    split = slots[int(node["slot"])]
    split_idx = len(tree.splits)
    tree.splits.append(
        split._replace(threshold=float(node["threshold"]))
        if split.category is None
        else split
    )
    tree.branches.extend([0, 0])
    for branch in (0, 1):
        tree.branches[2 * split_idx + branch] = _parse_node(
            next(remaining_nodes), remaining_nodes, slots, tree
        )
    return split_idx


def export_trees(model: MLlibModel, slots: Sequence[Split]) -> list[Tree]:
    """Export the unweighted trees of a regression ensemble trained on ``vectors.indicator_vector``."""
    trees = []
    nodes = NODE_PATTERN.finditer(model.toDebugString)
    for root in nodes:
        trees.append(Tree(len(trees), [], [], []))
        _parse_node(root, nodes, slots, trees[-1])
    return trees
