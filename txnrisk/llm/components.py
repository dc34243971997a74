"""Connected components of a graph that one task holds as arrays."""

from __future__ import annotations

import numpy as np


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each node once links a-b join those of ``root``.

    ``root`` begins as each node's own number, and is changed in place or replaced.
    """
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return root
