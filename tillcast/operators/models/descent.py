"""Vectorised tree traversal over a batch of rows, used for both training and scoring."""

import math
from collections.abc import Callable

import numpy as np

# Maps a feature index and threshold to a packed bitmask of the rows that go to the right child.
SplitMaskFn = Callable[[int, float], np.ndarray]
# Maps each internal node to its feature index, threshold and left child; the right child is
# left + 1. The root is 0, and children have higher IDs than their parent.
Splits = dict[int, tuple[int, float, int]]


def find_leaf_indices(
    splits: Splits, get_right_mask: SplitMaskFn, n_rows: int
) -> np.ndarray:
    """Return the leaf index of each row, traversing the tree with bitmasks of one bit per row.

    Every row starts with the ID of the leftmost leaf. Branching right flips the bits that differ
    between the leftmost leaves of the two subtrees. IDs are 1-based during traversal so that
    sibling leaves differ in a single bit.
    """
    leftmost_leaf = list(range(1, 2 * len(splits) + 2))
    xor_masks = {}
    for node_id, (_, _, left_child) in sorted(splits.items(), reverse=True):
        leftmost_leaf[node_id], xor_masks[node_id] = (
            leftmost_leaf[left_child],
            leftmost_leaf[left_child] ^ leftmost_leaf[left_child + 1],
        )
    n_bytes = math.ceil(n_rows / 8)
    n_bits = max(xor_masks.values(), default=0).bit_length()
    bit_planes = list(np.zeros((n_bits, n_bytes), np.uint8))
    stack = [(0, np.full(n_bytes, 255, np.uint8))] if splits else []
    while stack:
        node_id, row_mask = stack.pop()
        feature_index, threshold, left_child = splits[node_id]
        right_mask = row_mask & get_right_mask(feature_index, threshold)
        for bit_index, bit_plane in enumerate(bit_planes):
            if xor_masks[node_id] >> bit_index & 1:
                bit_plane ^= right_mask
        if left_child in splits:
            stack.append(
                (left_child, np.bitwise_xor(row_mask, right_mask, out=row_mask))
            )
        if left_child + 1 in splits:
            stack.append((left_child + 1, right_mask))
    flipped_bits = np.zeros(n_rows, np.min_scalar_type(len(leftmost_leaf)))
    for bit_plane in reversed(bit_planes):
        flipped_bits += flipped_bits
        flipped_bits += np.unpackbits(bit_plane, count=n_rows)
    return (flipped_bits ^ leftmost_leaf[0]) - 1
