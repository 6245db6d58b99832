"""Arrow batches: reading rows that belong together when they are split over batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, yield tables that hold whole groups only.

    With each table come the places where its groups begin, and its length at
    the end. Only the group that a batch ends in is held back.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        cuts = _cuts(table, keys)
        if cuts[-1]:
            yield table.slice(0, cuts[-1]), cuts
        held = table.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _cuts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
