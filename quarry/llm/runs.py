"""Walking through streams of Arrow batches: in small pieces, or group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, none empty, so that few texts are unpacked at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def runs(batches: Iterable[pa.RecordBatch], keys: int, least: int = 1) -> Iterator[pa.Table]:
    """Each group of rows that agree in the first ``keys`` columns, if it has ``least`` rows or more.

    The stream is sorted by these integer columns.  A group may span batches; only one group is held at a time.
    """
    held: list[pa.RecordBatch] = []
    group: tuple | None = None
    for batch in batches:
        if not len(batch):
            continue
        key = np.column_stack([batch.column(i).to_numpy() for i in range(keys)])
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        stops = np.append(starts[1:], len(key))
        # The first run may continue a held group and the last may go on; small ones between are passed over.
        looked_at = stops - starts >= least
        looked_at[[0, -1]] = True
        for start, stop in zip(starts[looked_at].tolist(), stops[looked_at].tolist(), strict=True):
            name = tuple(key[start].tolist())
            if name != group:
                if held and sum(map(len, held)) >= least:
                    yield pa.Table.from_batches(held)
                held, group = [], name
            held.append(batch.slice(start, stop - start))
    if held and sum(map(len, held)) >= least:
        yield pa.Table.from_batches(held)
