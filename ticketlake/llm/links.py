"""Links between near-duplicates: compared in tiles, joined into components.

A *tile* is a pair of blocks of items that one task compares with each other.
It reports a count and one connecting edge per item, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.components import connected_components
from ticketlake.session import checkpointed

LINKS_SCHEMA = "id long, n_links long, root long"


def tile_links(linked: np.ndarray, ids: np.ndarray, copies: np.ndarray, split: int) -> pd.DataFrame:
    """What one tile found, as rows of ``LINKS_SCHEMA``.

    ``linked`` says which of the first ``split`` items (rows) are linked to
    which others (columns). With ``split`` equal to the number of items, all
    are compared with each other. ``copies`` weighs an item as a partner.
    ``root`` is the smallest id that the tile's links lead to.
    """
    n = len(ids)
    right = np.arange(0 if split == n else split, n)
    counts = np.zeros(n, np.int64)
    counts[:split] = linked @ copies[right]
    if split < n:
        counts[split:] = linked.T @ copies[:split]
    root, before = ids.copy(), None
    rows, columns = np.nonzero(linked)
    columns = right[columns]
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, rows, before[columns])
        np.minimum.at(root, columns, root[rows])
    found = counts > 0
    return pd.DataFrame({"id": ids[found], "n_links": counts[found], "root": root[found]})


def component_summary(links: DataFrame) -> DataFrame:
    """``id, n_links, component`` from the rows of all tiles."""
    links = checkpointed(links)
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(connected_components(links), "id", "left")
