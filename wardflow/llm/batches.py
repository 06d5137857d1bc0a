"""Split Arrow batches into slices to limit the size of each task's intermediate arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is within `limit`."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of about `limit` bytes. The array must not contain nulls."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)
