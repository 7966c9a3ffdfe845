"""Array-based regression trees with vectorized batch prediction."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

LEAF = -1
# Below this batch size, the overhead of one NumPy call per node outweighs the per-row cost.
SMALL_BATCH_ROWS = 1000


class Tree(NamedTuple):
    """A regression tree rooted at node 0. A row goes to ``low_child`` if its input is below the node's threshold."""

    input_pos: np.ndarray
    threshold: np.ndarray
    low_child: np.ndarray
    high_child: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Sequence[dict]) -> "Tree":
        """Build a tree from serialized nodes; a node without ``input_pos`` is a leaf."""

        def extract_field(name: str, default: float) -> np.ndarray:
            return np.array(
                [default if node.get(name) is None else node[name] for node in nodes],
                type(default),
            )

        return cls(*map(extract_field, cls._fields, (LEAF, 0.0, LEAF, LEAF, 0.0)))

    def to_nodes(self) -> list[dict]:
        """Serialize the tree to a list of node dicts."""
        return [
            (
                {"leaf_value": value}
                if split[0] == LEAF
                else dict(zip(self._fields, split))
            )
            for *split, value in zip(*(column.tolist() for column in self))
        ]

    def leaves(self) -> np.ndarray:
        """Return the indices of the leaf nodes."""
        return np.flatnonzero(self.input_pos == LEAF)

    def route(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf as an index into :meth:`leaves`. ``inputs`` has shape (n_inputs, n_rows)."""
        input_pos, threshold, low_child, high_child = (
            column.tolist() for column in self[:4]
        )
        is_leaf = self.input_pos == LEAF
        leaf_index = (np.cumsum(is_leaf) - is_leaf).astype(
            np.min_scalar_type(is_leaf.sum())
        )
        n_rows = inputs.shape[1]

        def traverse(node: int) -> np.ndarray:
            if input_pos[node] == LEAF:
                return leaf_index[node]
            is_below = inputs[input_pos[node]] < threshold[node]
            n_below = np.count_nonzero(is_below)
            if n_below in (0, n_rows):
                return traverse(low_child[node] if n_below else high_child[node])
            low = traverse(low_child[node])
            high = traverse(high_child[node])
            # Branchless equivalent of np.where(is_below, low, high), which makes it several times faster.
            return high ^ (is_below.view(np.uint8) * (low ^ high))

        return np.broadcast_to(traverse(0), n_rows)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. ``inputs`` has shape (n_inputs, n_rows)."""
        return self.leaf_value[self.leaves()].take(self.route(inputs))


def merge_trees_with_same_splits(trees: Iterable[Tree]) -> list[Tree]:
    """Merge trees with identical splits by summing their leaf values, preserving the total prediction."""
    merged: dict[bytes, Tree] = {}
    for tree in trees:
        splits_key = b"".join(column.tobytes() for column in tree[:4])
        accumulated_values = (
            merged[splits_key].leaf_value if splits_key in merged else 0.0
        )
        merged[splits_key] = tree._replace(
            leaf_value=accumulated_values + tree.leaf_value
        )
    return list(merged.values())


class Ensemble:
    """An additive ensemble of regression trees."""

    def __init__(self, trees: Iterable[Tree]):
        self.trees = merge_trees_with_same_splits(trees)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' leaf values for each row. ``inputs`` has shape (n_inputs, n_rows)."""
        n_rows = inputs.shape[1]
        if n_rows >= SMALL_BATCH_ROWS or not self.trees:
            return sum((tree.predict(inputs) for tree in self.trees), np.zeros(n_rows))
        roots, nodes = self._as_one_tree
        node_idx = np.repeat(roots[:, None], n_rows, axis=1)
        row_idx = np.arange(n_rows)
        while (input_pos := nodes.input_pos[node_idx]).max(initial=LEAF) != LEAF:
            node_idx = np.where(
                inputs[input_pos, row_idx] < nodes.threshold[node_idx],
                nodes.low_child[node_idx],
                nodes.high_child[node_idx],
            )
        return nodes.leaf_value[node_idx].cumsum(axis=0)[-1]

    @cached_property
    def _as_one_tree(self) -> tuple[np.ndarray, Tree]:
        """The root indices and the concatenated, globally indexed nodes of all trees; each leaf points to itself."""
        sizes = [len(tree.input_pos) for tree in self.trees]
        roots = np.cumsum(sizes) - sizes
        nodes = Tree(*map(np.concatenate, zip(*self.trees)))
        low, high = (
            np.where(
                nodes.input_pos == LEAF,
                np.arange(sum(sizes)),
                children + np.repeat(roots, sizes),
            )
            for children in (nodes.low_child, nodes.high_child)
        )
        return roots, nodes._replace(low_child=low, high_child=high)
