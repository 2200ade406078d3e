"""Adding up tables of fixed size that many tasks have filled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A row of a table: its number and its values as bytes.
TABLE_ROWS = "row long, sums binary"

_WHOLE = {1: np.int8, 2: np.int16, 4: np.int32}


def table_rows(rows: np.ndarray, values: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a table, as ``TABLE_ROWS``."""
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array([v.tobytes() for v in values], pa.binary())], ["row", "sums"])


def add_tables(parts: DataFrame, width: int, kind: type = np.float64) -> dict[int, np.ndarray]:
    """The sum of each row over all tasks.

    ``parts`` has the columns ``TABLE_ROWS``, with ``width`` values a row: of
    the 8-byte ``kind``, or whole numbers of 1, 2 or 4 bytes.  Spark adds the
    rows up, each task for its share of the table, so the driver gets the
    table once.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(sums, _WHOLE.get(len(sums) // width, kind))
                if row in held:
                    held[row] += values
                else:
                    held[row] = values.astype(kind)
        yield table_rows(np.array(list(held), np.int64), list(held.values()))

    found = parts.repartition("row").mapInArrow(add, TABLE_ROWS).toArrow()
    return {r: np.frombuffer(s.as_buffer(), kind) for r, s in zip(found["row"].to_pylist(), found["sums"])}
