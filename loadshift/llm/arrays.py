"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a slice has about ``size`` bytes in the column, or one longer row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in zip(*runs(ends // size)):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offset of each string followed by the total length."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the longest stretches over which none of the keys changes."""
    border = np.ones(len(keys[0]) + 1, bool)
    border[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    places = np.flatnonzero(border)
    return places[:-1], places[1:]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The values cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key, from 0 up, with the ascending indexes at which it occurs."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, stop in zip(*runs(keys[order])):
        yield int(keys[order[start]]), order[start:stop]


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts in a row, split at ASCII white space, and the number of words in each text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()))
    filled = pc.not_equal(split.values, "")
    rows = split.value_parent_indices().filter(filled).to_numpy()
    return split.values.filter(filled), np.bincount(rows, minlength=len(texts))
