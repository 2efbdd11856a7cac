"""Handing complete groups of rows to code that works on many of them at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(t: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of each group in a table sorted by ``keys`` (never null)."""
    new = np.zeros(t.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= pc.not_equal(t.column(k)[1:], t.column(k)[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that split no group; the rows of a partition arrive sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for b in batches:
        if not b.num_rows:
            continue
        held.append(b)
        size += b.num_rows
        if size >= rows:
            t = pa.Table.from_batches(held).combine_chunks()
            # The last group may go on in the next batch.
            last = int(group_starts(t, keys)[-1])
            if last:
                yield t.slice(0, last).combine_chunks()
            held = t.slice(last).combine_chunks().to_batches()
            size = t.num_rows - last
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
