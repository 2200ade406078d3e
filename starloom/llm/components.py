"""Comparing the rows of large groups block by block, and the links that come of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def block_pairs(block: Column, blocks: Column) -> Column:
    """For a row in one of a group's blocks, all pairs (first, second) of blocks that it belongs to.

    Comparing the rows of each pair compares every two rows of the group.
    ``half`` tells apart the rows of a pair's two blocks.
    """
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(other, block).alias("first"), F.greatest(other, block).alias("second"), (other < block).cast("int").alias("half")))


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Of the links in a symmetric matrix, just enough to connect what they connect."""
    apart = np.arange(len(ids))
    source, target = [], []
    while True:
        # Each group takes one link to another group, as long as there is any.
        outside = linked & (apart[:, None] != apart[None, :])
        rows = np.flatnonzero(outside.any(axis=1))
        if not len(rows):
            return pa.table({"src": pa.array(source, pa.int64()), "dst": pa.array(target, pa.int64())})
        for i, j in zip(rows, outside[rows].argmax(axis=1)):
            if apart[i] != apart[j]:
                source.append(int(ids[i]))
                target.append(int(ids[j]))
                apart[apart == apart[i]] = apart[j]
