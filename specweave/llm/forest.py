"""Links found inside one block of rows, reduced to few enough to shuffle."""

from __future__ import annotations

import numpy as np


def chain_links(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``n`` items that connect the same items as the pairs (i, j) do.

    Each connected set becomes a chain, so ``k`` connected items cost ``k - 1`` links
    however many pairs joined them, and no item has more than two.
    """
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, before[i], low)
        np.minimum.at(label, before[j], low)
        label = np.minimum(label, label[label])
        if np.array_equal(label, before):
            break
    order = np.lexsort((np.arange(n), label))
    same = label[order[1:]] == label[order[:-1]]
    return order[:-1][same], order[1:][same]
