"""Helpers for working with Arrow string and list arrays as flat value buffers and offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Limit rows as well as bytes, since even an empty text produces output that takes memory.
MAX_BATCH_ROWS = 10_000


def utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` offsets that delimit the texts."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets without copying ``data``."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def batch_by_bytes(
    texts: pa.LargeStringArray, max_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive batches within ``max_bytes`` and ``MAX_BATCH_ROWS``. An oversized text gets its own batch."""
    offsets = utf8_buffers(texts)[1]
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + MAX_BATCH_ROWS)
        yield texts[start:stop]
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.LargeStringArray]:
    """Split or coalesce incoming batches of texts into batches of up to ``max_bytes``."""
    pending = pa.array([], pa.large_string())
    for texts in batches:
        pending = pa.concat_arrays([pending, texts.cast(pa.large_string())])
        if pending.nbytes > max_bytes:
            *full_batches, pending = batch_by_bytes(pending, max_bytes)
            yield from full_batches
    yield from batch_by_bytes(pending, max_bytes)
