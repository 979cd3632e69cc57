"""Vectorized union-find that reduces a task's edges to at most one per node, so that no task emits all pairs."""

import numpy as np


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of nodes `a[i]` and `b[i]`. `roots` maps each node to the smallest node in its component."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        roots_differ = a != b
        if not roots_differ.any():
            return roots
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
