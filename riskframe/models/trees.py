"""Decision trees over binned features, stored as node arrays. Multiple trees may share an array, roots first."""

from collections.abc import Iterable, Mapping

import numpy as np

# A row goes to node ``left`` if its bin for ``feature`` is at most ``cut``, otherwise to ``left + 1``.
# A leaf has the maximum cut and is its own left child, so rows that reach it stay there.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<u2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("left", "<i4"),
        ("weight", "<f4"),
        ("value", "<f4"),
        ("gain", "<f4"),
    ]
)
LEAF_CUT = 255
MAX_DEPTH = 255
# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_PASS = 6


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the bounds checks that dominate the cost of NumPy's default indexing."""
    return values.take(indices, mode="wrap")


def make_leaves(count: int, first_no: int = 0) -> np.ndarray:
    """Create leaves to be stored at consecutive node indices starting at ``first_no``."""
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["cut"] = LEAF_CUT
    nodes["left"] = np.arange(first_no, first_no + count)
    return nodes


def find_internal_nodes(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tree["cut"] != LEAF_CUT)


def get_parents(tree: np.ndarray) -> np.ndarray:
    """Return the parent index of each node. A root is its own parent."""
    internal_nodes = find_internal_nodes(tree)
    parents = np.arange(len(tree))
    parents[tree["left"][internal_nodes]] = parents[
        tree["left"][internal_nodes] + 1
    ] = internal_nodes
    return parents


def split(
    tree: np.ndarray, nodes: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return a copy of the tree with the given leaves split. Child pairs are appended in the order of ``nodes``."""
    children = make_leaves(2 * len(nodes), first_no=len(tree))
    children["depth"] = (tree["depth"][nodes] + 1).repeat(2)
    # Concatenate as bytes, because NumPy copies structured arrays field by field.
    new_tree = np.concatenate([tree.view(np.uint8), children.view(np.uint8)]).view(
        NODE_DTYPE
    )
    new_tree["feature"][nodes] = features
    new_tree["cut"][nodes] = cuts
    new_tree["left"][nodes] = children["left"][::2]
    return new_tree


def find_leaf_indices(tree: np.ndarray, codes: np.ndarray, n_roots: int) -> np.ndarray:
    """Return the leaf index each row reaches from each root. ``codes`` has shape (n_features, n_rows)."""
    roots = tree[:n_roots, None]
    node = roots["left"].astype(np.intp) + (
        codes[roots["feature"][:, 0]] > roots["cut"]
    )
    (feature_stride, row_stride), n_levels = codes.strides, int(tree["depth"].max()) - 1
    row_offsets = np.tile(np.arange(codes.shape[1]) * row_stride, n_roots)
    return (
        TreeTraverser(tree, feature_stride)
        .go_down(codes.ravel("K"), row_offsets, node.ravel(), n_levels)
        .reshape(node.shape)
    )


class TreeTraverser:
    """Vectorized tree traversal over a flat array in which a row's bin codes are ``feature_stride`` apart.

    If multiple features are packed into a byte, ``bits`` holds the bitmask each node applies to its byte.
    """

    def __init__(
        self, tree: np.ndarray, feature_stride: int = 1, bits: np.ndarray | None = None
    ):
        self.bits = bits
        self.feature_starts = tree["feature"] * np.intp(feature_stride)
        self.is_inner = tree["cut"] != LEAF_CUT
        # Adding a bin above the cut overflows the low byte, and the carry turns the left child index into the right.
        self.forks = (tree["left"].astype(np.intp) << 8) + (LEAF_CUT - tree["cut"])

    def go_down(
        self,
        codes: np.ndarray,
        row_offsets: np.ndarray,
        node: np.ndarray,
        n_levels: int,
    ) -> np.ndarray:
        """Return the node each row reaches after descending ``n_levels`` from its starting ``node``."""
        for _ in range(min(n_levels, _LEVELS_PER_PASS)):
            code_indices = gather(self.feature_starts, node)
            code_indices += row_offsets
            bins = gather(codes, code_indices)
            if self.bits is not None:
                bins &= gather(self.bits, node)
            node = gather(self.forks, node)
            node += bins
            node >>= 8
        if n_levels > _LEVELS_PER_PASS and len(
            active := np.flatnonzero(gather(self.is_inner, node))
        ):
            n_remaining = n_levels - _LEVELS_PER_PASS
            node[active] = self.go_down(
                codes, gather(row_offsets, active), gather(node, active), n_remaining
            )
        return node


def add_tree_predictions(
    margins: np.ndarray, trees: Iterable[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Return ``margins`` plus each tree's leaf predictions, where root ``i`` contributes to ``margins[i]``."""
    for tree in trees:
        margins = margins + gather(
            tree["value"], find_leaf_indices(tree, codes, len(margins))
        )
    return margins


def get_pruned_values(tree: np.ndarray, stop_mask: np.ndarray) -> np.ndarray:
    """Return, for each node, the value of the first node on its path marked in ``stop_mask``, or else its own.

    The children of a marked node must also be marked.
    """
    ancestors = np.arange(len(tree))
    pruned_nodes = np.flatnonzero(stop_mask & (tree["cut"] != LEAF_CUT))
    left = tree["left"][pruned_nodes]
    ancestors[left] = ancestors[left + 1] = pruned_nodes
    while len(pruned_nodes) and not np.array_equal(
        next_ancestors := gather(ancestors, ancestors), ancestors
    ):
        ancestors = next_ancestors
    return gather(tree["value"].astype(np.float64), ancestors)


def to_columns(tree: np.ndarray) -> dict[str, list]:
    """Convert a tree to a dict of plain lists for serialization."""
    return {name: tree[name].tolist() for name in NODE_DTYPE.names}


def from_columns(columns: Mapping[str, list]) -> np.ndarray:
    return np.array(
        list(zip(*(columns[name] for name in NODE_DTYPE.names), strict=True)),
        NODE_DTYPE,
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(np.minimum(-margin, 80)))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins of shape (n_classes, n_rows) to class probabilities."""
    odds = np.exp(margins - margins.max(axis=0))
    return odds / odds.sum(axis=0)
