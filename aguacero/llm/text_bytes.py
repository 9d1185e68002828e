"""Text columns of Arrow batches as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts, with the end of the last one."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_blocks(batch: pa.RecordBatch, text: str, rows: int, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``start, end, bytes, offsets`` for runs of up to ``rows`` texts and, unless one text is longer, ``size`` bytes."""
    data, offsets = flat_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), start + rows, batch.num_rows)
        yield start, end, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end
