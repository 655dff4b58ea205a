"""Weighted ensembles of binary decision trees, scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.functions import sql


@dataclass(frozen=True)
class Node:
    """A leaf, or a split that goes left if the feature at index ``slot`` is <= ``threshold``."""

    slot: int | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left_node is None


@dataclass(frozen=True)
class Tree:
    """A decision tree whose nodes reference their children by index. The root is node 0."""

    weight: float
    nodes: tuple[Node, ...]

    def descend(
        self, features_col: str, leaf_exprs: Sequence[str], node_index: int = 0
    ) -> str:
        """Build SQL that traverses the tree and returns the leaf's entry in ``leaf_exprs``."""
        node = self.nodes[node_index]
        if node.is_leaf:
            return leaf_exprs[node_index]
        left = self.descend(features_col, leaf_exprs, node.left_node)
        right = self.descend(features_col, leaf_exprs, node.right_node)
        return f"IF(get({features_col}, {node.slot}) <= {sql.double(node.threshold)}, {left}, {right})"

    def weighted_leaf(self, features_col: str) -> str:
        """Build SQL for the tree's prediction multiplied by its weight."""
        leaf_exprs = [
            sql.double(self.weight * (node.leaf_value or 0.0)) for node in self.nodes
        ]
        return self.descend(features_col, leaf_exprs)


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose weighted predictions sum to a probability, or to half its log-odds if boosted."""

    trees: tuple[Tree, ...]
    boosted: bool = False

    def score(self, features_col: str = "features") -> Column:
        """Return the probability of class 1 for the array column ``features_col``."""
        total = sql.without_codegen(
            " + ".join(t.weighted_leaf(features_col) for t in self.trees)
        )
        return F.expr(f"1 / (1 + exp(-2 * {total}))" if self.boosted else total)
