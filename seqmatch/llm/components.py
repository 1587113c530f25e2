"""Connected components of a distributed edge list, and of small edge arrays inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from seqmatch.llm.tables import save
from seqmatch.operators import components


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after joining ``a[i]`` with ``b[i]``; ``label`` points at each member's root.

    Labels are positions, and a component's root is its smallest member.
    """
    while True:
        ra, rb = label[a], label[b]
        apart = ra != rb
        if not apart.any():
            return label
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        label = label.copy()
        np.minimum.at(label, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:  # point every member at its root again
            up = label[label]
            if (up == label).all():
                break
            label = up


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the edges ``(a, b)``, with the edges of each round written as a table."""
    return components.connected_components(edges, lambda df: save(df, "edges"))
